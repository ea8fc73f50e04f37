"""Helpers shared by the text operators: words, running sums, stored tables, bounded filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.session import fresh_folder

# Words are runs of anything but the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 18
CHUNK = 256
ROWS_PER_TASK = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on executors that may
    be lost. ``rows`` is an upper bound where one is known; small tables are
    then written by few tasks, whatever the shuffle width.
    """
    folder = fresh_folder(df.sparkSession, name)
    if rows is not None:
        df = df.coalesce(1 + rows // ROWS_PER_TASK)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def words(text: Column) -> Column:
    """The text's words in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def bucket(value: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(buckets))


def with_possible_keys(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Drop most rows whose ``key`` is not among ``wanted``'s keys, without a shuffle.

    Only hash buckets of the wanted keys are broadcast, 2**18 numbers at most
    whatever the tables' sizes. Rows with a wanted key always stay; an exact
    join follows.
    """
    buckets = wanted.select(bucket(F.col(key)).alias("_bucket")).distinct()
    return rows.withColumn("_bucket", bucket(F.col(key))).join(F.broadcast(buckets), "_bucket", "left_semi").drop("_bucket")


def where_computed(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose ``flag``, a column made by costly expressions, is true.

    A plain filter would be moved below those expressions and repeat each of
    them for every use; it stays above a column of row numbers.
    """
    return df.withColumn("_row", F.monotonically_increasing_id()).where(F.col(flag) & (F.col("_row") >= 0)).drop("_row")


def running_sums(values: Column) -> Column:
    """Running sums of an array of bigints, each including its own element.

    Sums run within chunks first and over the chunks' totals next, so that the
    cost stays near linear for arrays of any length.
    """

    def sums(chunk: Column) -> Column:
        start = F.array().cast("array<bigint>")
        return F.aggregate(chunk, start, lambda done, x: F.array_append(done, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x))

    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / CHUNK).cast("int"))
    chunks = F.transform(starts, lambda k: sums(F.slice(values, k * CHUNK + 1, CHUNK)))
    totals = sums(F.transform(chunks, lambda c: F.element_at(c, -1)))
    shifted = F.zip_with(chunks, totals, lambda c, total: F.transform(c, lambda x: x + total - F.element_at(c, -1)))
    return F.when(F.size(values) > 0, F.flatten(shifted)).otherwise(F.array().cast("array<bigint>"))
