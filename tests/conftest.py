"""Shared fixtures: one local Spark session and the folder of stored test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and ``odd``, a small copy with NULLs and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallyho-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyho-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tallyho-scratch-")


TABLES = ["survey_answers", "match_results", "ratings", "survey_lines", "match_lines", "rating_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables of ``folder`` as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def bag(rows) -> list:
    """Rows as a sorted list of tuples, floats rounded, for order-free comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
