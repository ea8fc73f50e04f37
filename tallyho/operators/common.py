"""Generic operators shared by the survey, upset, similarity and split jobs.

Each is written so that a hot key (one key holding a large share of all rows)
never lands whole in one task:

* ``latest_per_key`` keeps the newest row per key with ``max_by``, an aggregate
  with a map-side partial step, so a key's rows are reduced before the shuffle.
* ``top_k_per_group`` ranks within (group, salt) first and merges at most
  ``k * salts`` survivors per group.
* ``number_rows`` and ``rank_within`` number rows in a global or per-key order
  from bucket counts and running offsets instead of an unpartitioned window.
* ``broadcast_if_small`` broadcasts a join side only after counting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side, in rows, that a checked join will broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, columns unchanged.

    Rows that tie on the whole order tuple must be identical for the result to
    be unique; callers pass an order that guarantees this.
    """
    columns = df.columns
    packed = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    latest = df.groupBy(*keys).agg(F.max_by(packed, rank).alias("_row"))
    return latest.select(*[F.col("_row")[c].alias(c) for c in columns])


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``side`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs one job over ``side``; callers use this for sides that are
    filtered down from a large table, whose size is not known in advance.
    Larger sides are returned unmarked and joined by a shuffle.
    """
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt: Column,
    salts: int = 1024,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k.

    ``order`` must be a total order within each group (end it with a unique
    column). ``salt`` is any column spread evenly over rows, for example a
    hash of a unique id; each group is first cut into ``salts`` parts ranked
    separately, so a group holding most rows still spreads over many tasks,
    and at most ``k * salts`` survivors per group reach the final ranking.
    Small groups pay nothing extra: the salt is only part of the shuffle key.
    """
    group_cols = _cols(group)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt), F.lit(salts)))
    first = Window.partitionBy(*group_cols, F.col("_salt")).orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        survivors.withColumn(rank_name, F.row_number().over(final))
        .where(F.col(rank_name) <= k)
        .drop("_salt", "_r")
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    max_buckets: int,
    position: str = "pos",
) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``bucket`` must be non-decreasing along ``order``, take at most
    ``max_buckets`` distinct values and should cut the rows into bounded runs
    (for example a unique integer key divided by a width). Rows are counted per
    bucket, running offsets over that small counts table are joined back, and
    each row adds its rank within its bucket. No step holds all rows in one
    partition; only the counts table (one row per bucket) is ordered as a whole.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    if max_buckets <= BROADCAST_MAX_ROWS:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy("_bucket").orderBy(*_cols(order))
    return (
        keyed.join(offsets, "_bucket")
        .withColumn(position, F.col("_offset") + F.row_number().over(within))
        .drop("_bucket", "_offset")
    )


def position_buckets(
    df: DataFrame, key: str, target_buckets: int, min_width: int = 1
) -> tuple[Column, int, int]:
    """Bucket a unique integer key into at most ``target_buckets + 1`` value ranges.

    Reads the key's minimum, maximum and the row count in one aggregate over
    one column and returns the bucket expression, its bound and the row count.
    Buckets span at least ``min_width`` key values. Because the key is unique,
    a bucket never holds more rows than its width.
    """
    low, high, rows = df.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    if low is None:
        return F.lit(0), 1, rows
    width = max(min_width, -(-(high - low + 1) // target_buckets))
    bound = (high - low) // width + 1
    return F.call_function("div", F.col(key) - F.lit(low), F.lit(width)), bound, rows


def rank_within(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    position: str = "pos",
) -> DataFrame:
    """Add each row's 1-based position among the rows of its key under ``order``.

    Like ``number_rows`` but per key: rows are ranked within (key, bucket) and
    offset by the rows of the same key in earlier buckets. A key holding a
    third of all rows is spread over its buckets rather than one task.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = (
        Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        *key, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*key, "_bucket").orderBy(*_cols(order))
    return (
        keyed.join(offsets, [*key, "_bucket"])
        .withColumn(position, F.col("_offset") + F.row_number().over(within))
        .drop("_bucket", "_offset")
    )


def bucket_by_width(value: Column, width: int) -> Column:
    """Bucket an integer column into runs of ``width`` consecutive values."""
    return F.call_function("div", value, F.lit(width))
