"""Keep all user-pair similarities current while ratings stream in.

Every batch stores its liked ratings and pairs them with each other and with
the earlier ones of the same items, so each two ratings meet exactly once. The
pairs are added up where they arise (``tallyho.operators.pair_sums``); neither
they nor copies of the ratings are kept in the stream's own state, which is
only how far it has read.

The sums per pair of users (sum xy, sum x^2, sum y^2, count) of each batch go
to its own folder; the maintained similarity adds the sums of all batches and
applies the cosine on read, so it equals the batch result. A batch repeated
after a failure meets the same earlier ratings and writes the same sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tallyho.functions.numbers import cosine_score
from tallyho.operators.common import broadcast_if_small
from tallyho.operators.pair_sums import sums_between, sums_within
from tallyho.operators.similarity import combinations, liked
from tallyho.session import fresh_folder
from tallyho.streaming.common import count_batches, read_batches, run_to_end, stream_table, write_batch

SUMS_SCHEMA = StructType(
    [
        StructField("user_a", LongType()),
        StructField("user_b", LongType()),
        StructField("xy", DoubleType()),
        StructField("xx", DoubleType()),
        StructField("yy", DoubleType()),
        StructField("n", LongType()),
    ]
)


def _batch_sums(ratings: DataFrame, batch_id: int, blocks: int) -> DataFrame:
    """Sums of the pairs that a batch adds: of two of its ratings, or of one and an earlier one."""
    new, earlier = ratings.where(F.col("batch") == batch_id), ratings.where(F.col("batch") < batch_id)
    per_item = ratings.where(F.col("batch") <= batch_id).groupBy("item_id").agg(
        F.count_if(F.col("batch") == batch_id).alias("new"), F.count_if(F.col("batch") < batch_id).alias("old")
    )
    totals = [F.sum("new"), F.sum("old"), F.sum(combinations(F.col("new"))), F.sum(F.col("new") * F.col("old"))]
    n_new, n_old, within, between = (n or 0 for n in per_item.where("new > 0").agg(*totals).first())
    sums = sums_within(new, within, n_new, least_blocks=blocks)
    if between:
        items = broadcast_if_small(new.select("item_id").distinct())
        met = earlier.join(items, "item_id", "left_semi")
        sums = sums.unionByName(sums_between(new, met, between, n_new + n_old, blocks))
    return sums


def maintain(ratings: DataFrame, state_dir: str, blocks: int = 4) -> None:
    """Add the pairs of everything available in the ``ratings`` stream to the sums.

    Users are cut into ``blocks`` blocks or more.
    """
    rows = liked(ratings).select("user_id", "item_id", "rating")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{state_dir}/liked", batch_id)
        stored = read_batches(batch.sparkSession, f"{state_dir}/liked", rows.schema)
        write_batch(_batch_sums(stored, batch_id, blocks), f"{state_dir}/pair_sums", batch_id)

    run_to_end(rows, sink, f"{state_dir}/checkpoint")


def maintain_pair_sums(left: DataFrame, right: DataFrame, state_dir: str, blocks: int = 4) -> None:
    """``maintain`` for callers with two readings of the same stream, of which one is enough."""
    maintain(left, state_dir, blocks)


def current_similarity(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained similarity: (user_a, user_b, score, n_common)."""
    folder = f"{state_dir}/pair_sums"
    sums = read_batches(spark, folder, SUMS_SCHEMA)
    # The first batch meets no earlier ratings and has one row for each two users.
    if count_batches(spark, folder) > 1:
        sums = sums.groupBy("user_a", "user_b").agg(*[F.sum(c).alias(c) for c in ("xy", "xx", "yy", "n")])
    return sums.select(
        "user_a",
        "user_b",
        cosine_score(F.col("xy"), F.col("xx"), F.col("yy")).alias("score"),
        F.col("n").alias("n_common"),
    )


def user_similarity_streaming(
    spark: SparkSession, folder: str, state_dir: str | None = None, blocks: int = 4
) -> DataFrame:
    """Stream ``ratings`` from ``folder`` and return the maintained pair similarities."""
    state_dir = state_dir or fresh_folder(spark, "similarity-stream")
    maintain(stream_table(spark, folder, "ratings"), state_dir, blocks)
    return current_similarity(spark, state_dir)
