"""Ingest rating files as they land: parse once, store, quarantine, survive restarts.

Each micro-batch of raw lines is parsed with the batch parser and written
twice from one cached pass: valid rows to the ratings store and malformed
lines (file_name, line_no, reason) to the quarantine, each into the batch's
own folder. Replaying a batch rewrites the same folders, so every line lands
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyho.session import fresh_folder
from tallyho.sources import feeds
from tallyho.streaming.common import read_batches, run_to_end, stream_table, write_batch

STORE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("rated_at", LongType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
    ]
)


def ingest(lines: DataFrame, state_dir: str) -> None:
    """Parse every available line of the ``lines`` stream into the store."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_ratings(batch).persist()
        write_batch(parsed.where(F.col("valid")).select(*STORE_SCHEMA.names), f"{state_dir}/ratings", batch_id)
        write_batch(feeds.quarantine(parsed), f"{state_dir}/quarantine", batch_id)
        parsed.unpersist()

    run_to_end(lines, sink, f"{state_dir}/checkpoint")


def stored_ratings(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, f"{state_dir}/ratings", STORE_SCHEMA).drop("batch")


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, f"{state_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch")


def ratings_stream_ingest(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``rating_lines`` from ``folder`` into a ratings store and return its content."""
    state_dir = state_dir or fresh_folder(spark, "ratings-ingest")
    ingest(stream_table(spark, folder, "rating_lines"), state_dir)
    return stored_ratings(spark, state_dir)
