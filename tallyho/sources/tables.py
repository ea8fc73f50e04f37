"""Readers for the stored Parquet tables the jobs work on.

A table folder holds one ``<name>.parquet`` per table. Readers select the
columns by name so downstream plans keep a stable schema, and Spark prunes the
scan to the columns a query actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SURVEY_ANSWER_COLUMNS = [
    "respondent_id",
    "submitted_at",
    "comma_sentence",
    "seen_comma",
    "care_comma",
    "data_sentence",
    "data_considered",
    "care_data",
    "grammar_importance",
    "gender",
    "age",
    "household_income",
    "education",
    "location",
]

MATCH_COLUMNS = [
    "match_id",
    "loaded_at",
    "date",
    "league_id",
    "league",
    "team1",
    "team2",
    "spi1",
    "spi2",
    "prob1",
    "prob2",
    "probtie",
    "proj_score1",
    "proj_score2",
    "importance1",
    "importance2",
    "score1",
    "score2",
    "xg1",
    "xg2",
    "nsxg1",
    "nsxg2",
    "adj_score1",
    "adj_score2",
]

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "line_no"]

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]

TABLE_COLUMNS = {
    "survey_answers": SURVEY_ANSWER_COLUMNS,
    "match_results": MATCH_COLUMNS,
    "ratings": RATING_COLUMNS,
    "survey_lines": LINE_COLUMNS,
    "match_lines": LINE_COLUMNS,
    "rating_lines": LINE_COLUMNS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its known columns in a fixed order."""
    df = spark.read.parquet(table_path(folder, name))
    columns = TABLE_COLUMNS.get(name)
    return df.select(*columns) if columns else df


def survey_answers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_answers")


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_results")


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw text feed stored as one row per line: line_id, file_name, line_no, line."""
    return read_table(spark, folder, name)


def register(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``name``, optionally cached.

    Caching suits a parsed table that several queries read in one session;
    cached blocks are rebuilt from lineage if an executor is lost.
    """
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df
