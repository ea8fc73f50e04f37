"""Reproducible train/test splits of a ratings table.

The splits depend on file order, which a DataFrame does not keep, so every
split takes an explicit unique order column (``line_no``, the position in the
ratings file). Positions are computed from bucket counts and running offsets
(see ``number_rows`` and ``rank_within``), never from a window over the whole
table, so the work spreads over all tasks and a user with a huge share of the
rows is split across buckets too.

* k-fold: the row at global position p is in block floor((p-1)*k/N) + 1; fold
  i tests on block i and trains on the rest.
* holdout: each user's rows at positions start..stop (within the user) are
  test rows; an optional global cap keeps only the first ``max_test`` of them
  in file order.
* hashed k-fold: as k-fold, with blocks cut from a seeded hash order, so folds
  look random but are identical for the same seed on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.common import bucket_by_width, number_rows, position_buckets, rank_within
from tallyho.session import cut_lineage

# Bucket width, in positions of the order column, for per-user ranking: at
# most this many rows of one user are ranked in one task.
USER_BUCKET_WIDTH = 1 << 22

# Hash order is cut into 2**HASH_BUCKET_BITS buckets for global numbering.
HASH_BUCKET_BITS = 20


# Buckets of the quantile-balanced numbering.
QUANTILE_BUCKETS = 1 << 14


def file_positions(
    df: DataFrame, order: str = "line_no", position: str = "pos", balance: str = "range"
) -> DataFrame:
    """Add each row's 1-based position in the order of the unique numeric ``order``.

    ``balance="range"`` (default) buckets the key by value range, which suits
    dense keys such as file positions; ``balance="quantile"`` buckets it at
    approximate quantiles, which keeps buckets even for sparse or clustered
    keys at the cost of a sketch pass.
    """
    return _positions(df, order, position, balance)[0]


def _positions(
    df: DataFrame, order: str, position: str = "pos", balance: str = "range"
) -> tuple[DataFrame, int]:
    """Positions in ``order`` and the row count, from one statistics pass."""
    if balance == "quantile":
        return _quantile_positions(df, order, position)
    bucket, bound, rows = position_buckets(df, order, target_buckets=1 << 20, min_width=1 << 16)
    return number_rows(df, [order], bucket, bound, position), rows


def _quantile_positions(df: DataFrame, order: str, position: str) -> tuple[DataFrame, int]:
    """Number rows through buckets cut at approximate quantiles of ``order``.

    The boundaries come from a mergeable quantile sketch; the bucket of a row
    is found by the JVM's binary search over them (Spark ML ``Bucketizer``),
    and is non-decreasing in the key, as ``number_rows`` requires.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    rows = df.count()
    buckets = max(1, min(QUANTILE_BUCKETS, rows))
    keyed = df.withColumn("_key", F.col(order).cast("double"))
    discretizer = QuantileDiscretizer(
        numBuckets=buckets, inputCol="_key", outputCol="_qbucket", relativeError=0.25 / buckets
    )
    bucketed = discretizer.fit(keyed).transform(keyed).drop("_key")
    numbered = number_rows(bucketed, [order], F.col("_qbucket"), buckets + 1, position)
    return numbered.drop("_qbucket"), rows


def _block(position: Column, k: int, total: int) -> Column:
    return (F.call_function("div", (position - 1) * F.lit(k), F.lit(max(total, 1))) + 1).cast("int")


def _expand_folds(blocked: DataFrame, k: int, columns: list[str]) -> DataFrame:
    fold = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold")
    expanded = blocked.select(fold, "_block", *columns)
    role = F.when(F.col("_block") == F.col("fold"), F.lit("test")).otherwise(F.lit("train"))
    return expanded.select(F.col("fold").cast("int").alias("fold"), role.alias("role"), *columns)


def kfold(df: DataFrame, k: int = 5, order: str = "line_no", balance: str = "range") -> DataFrame:
    """All k folds at once: each row once per fold, role 'test' in its own block.

    The output has k * N rows: columns fold, role and the input columns.
    ``balance`` chooses how positions are bucketed (see ``file_positions``).
    """
    columns = df.columns
    positioned, total = _positions(df, order, balance=balance)
    blocked = positioned.select(*columns, _block(F.col("pos"), k, total).alias("_block"))
    return _expand_folds(blocked, k, columns)


def kfold_blocks(df: DataFrame, k: int = 5, order: str = "line_no") -> DataFrame:
    """The input with its k-fold test block number as ``block``."""
    positioned, total = _positions(df, order)
    return positioned.select(*df.columns, _block(F.col("pos"), k, total).alias("block"))


def kfold_hashed(df: DataFrame, k: int = 5, seed: int = 42, key: str = "line_no") -> DataFrame:
    """k folds cut from a seeded hash order of ``key`` (ties by ``key``)."""
    columns = df.columns
    total = df.count()
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    bucket = F.shiftright(F.col("_h"), 64 - HASH_BUCKET_BITS)
    positioned = number_rows(hashed, ["_h", key], bucket, 1 << HASH_BUCKET_BITS)
    blocked = positioned.select(*columns, _block(F.col("pos"), k, total).alias("_block"))
    return _expand_folds(blocked, k, columns)


def user_positions(
    df: DataFrame, key: str = "user_id", order: str = "line_no", width: int = USER_BUCKET_WIDTH
) -> DataFrame:
    """Add ``pos``, each row's 1-based position among its key's rows in ``order``.

    Rows are ranked per (key, run of ``width`` order values), so one key's
    rows spread over many tasks when it holds a large share of the table.
    """
    return rank_within(df, [key], [order], bucket_by_width(F.col(order), width))


def nth_smallest(df: DataFrame, order: str, n: int) -> int | None:
    """The n-th smallest value of the unique integer column ``order``; None with under n + 1 rows.

    Rows are counted per run of values first, and only the run that holds the
    wanted one is put in order.
    """
    bucket, _, rows = position_buckets(df, order, target_buckets=1 << 20, min_width=1 << 16)
    if rows <= n:
        return None
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    until = F.sum("n").over(Window.orderBy("bucket"))
    run = counts.withColumn("until", until).where(F.col("until") >= n).orderBy("bucket").first()
    within = df.where(bucket == run.bucket).select(order).orderBy(order)
    return within.limit(n - (run.until - run.n)).agg(F.max(order)).first()[0]


def holdout_role(
    ranked: DataFrame, start: int, stop: int, max_test: int = 0, order: str = "line_no"
) -> Column:
    """test or train for rows ranked by ``user_positions``; see ``holdout``."""
    test = F.col("pos").between(start, stop)
    last = nth_smallest(ranked.where(test), order, max_test) if max_test > 0 else None
    if last is not None:
        test &= F.col(order) <= last
    return F.when(test, F.lit("test")).otherwise(F.lit("train"))


def holdout(
    df: DataFrame,
    start: int,
    stop: int,
    max_test: int = 0,
    key: str = "user_id",
    order: str = "line_no",
    width: int = USER_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``role``: test for each key's rows at positions start..stop, else train.

    With ``max_test > 0`` only the first ``max_test`` eligible rows in file
    order become test rows; ``max_test <= 0`` means no cap. ``width`` bounds
    how many of one key's rows are ranked in one task. A capped split reads
    the ranked rows twice, and so keeps them in the checkpoint folder.
    """
    ranked = user_positions(df, key, order, width)
    if max_test > 0:
        ranked = cut_lineage(ranked)
    role = holdout_role(ranked, start, stop, max_test, order)
    return ranked.select(role.alias("role"), *df.columns)
