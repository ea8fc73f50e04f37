"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, runs.

Every streaming job writes through ``foreachBatch`` into a new folder per
micro-batch attempt (``<table>/batch=<id>/attempt=<uuid>``) and never deletes
anything. A batch replayed after a failure or restart computes the same rows
from the same input, so readers take exactly one complete attempt (one with a
``_SUCCESS`` marker) per batch id: together with the query's checkpoint the
sink is exactly-once. Readers combine the chosen attempts into the
maintained result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyho.sources.tables import is_dir, table_path


def stream_files(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``directory`` whose names match ``glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a stored table ``<folder>/<name>.parquet`` as a stream of its files."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    if is_dir(spark, path):
        return stream_files(spark, path, schema, "*.parquet", max_files_per_trigger)
    return stream_files(spark, folder, schema, f"{name}.parquet", max_files_per_trigger)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch attempt's rows to its own new folder under ``root``."""
    df.write.mode("errorifexists").parquet(f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}")


def _complete_attempts(spark: SparkSession, root: str) -> list[str]:
    """One complete attempt folder per batch id (the first by name), from file metadata."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/batch=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    chosen: dict[str, str] = {}
    for status in fs.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        batch = attempt.getParent().getName()
        name = attempt.toString()
        if batch not in chosen or name < chosen[batch]:
            chosen[batch] = name
    return sorted(chosen.values())


def count_batches(spark: SparkSession, root: str) -> int:
    """The number of batches with a complete attempt."""
    return len(_complete_attempts(spark, root)) if is_dir(spark, root) else 0


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All written micro-batches of a sink, one attempt each, with their ``batch`` id."""
    with_batch = StructType([*schema.fields, StructField("batch", LongType())])
    attempts = _complete_attempts(spark, root) if is_dir(spark, root) else []
    if not attempts:
        return spark.createDataFrame([], with_batch)
    full = StructType([*with_batch.fields, StructField("attempt", StringType())])
    return spark.read.schema(full).option("basePath", root).parquet(*attempts).drop("attempt")


def run_to_end(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
