"""Keep the age cross-tabulation current while survey submissions stream in.

The stream feeds a streaming aggregation of the per-age counts (rows and
matching answers); Spark keeps the running counts in its checkpointed state
store, so a restart resumes from the last committed batch without losing or
recounting a row. Each batch writes the groups it changed; the current
table is, per age, the row of the latest batch, turned into shares on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyho.operators import survey
from tallyho.session import fresh_folder
from tallyho.streaming.common import read_batches, run_to_end, stream_table, write_batch

COUNTS_SCHEMA = StructType(
    [StructField("age", StringType()), StructField("n", LongType())]
    + [StructField(name, LongType()) for name in survey.SHARE_COLUMNS]
)


def maintain_age_counts(stream: DataFrame, state_dir: str) -> None:
    """Run the per-age count aggregation over everything available in ``stream``."""
    counts = survey.answer_counts(stream, "age")
    root = f"{state_dir}/counts"
    run_to_end(
        counts,
        lambda batch, batch_id: write_batch(batch, root, batch_id),
        f"{state_dir}/checkpoint",
        output_mode="update",
    )


def current_age_shares(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained age shares: each age's counts from the latest batch that changed it."""
    written = read_batches(spark, f"{state_dir}/counts", COUNTS_SCHEMA)
    packed = F.struct(*[F.col(c) for c in COUNTS_SCHEMA.names])
    latest = written.groupBy("age").agg(F.max_by(packed, F.col("batch")).alias("_r"))
    counts = latest.select(*[F.col("_r")[c].alias(c) for c in COUNTS_SCHEMA.names])
    return survey.shares_from_counts(counts, "age")


def survey_by_age_streaming(
    spark: SparkSession, folder: str, state_dir: str | None = None
) -> DataFrame:
    """Stream ``survey_answers`` from ``folder`` and return the maintained age shares."""
    state_dir = state_dir or fresh_folder(spark, "survey-age-stream")
    maintain_age_counts(stream_table(spark, folder, "survey_answers"), state_dir)
    return current_age_shares(spark, state_dir)
