"""Train/test split jobs over the stored ratings table, in file order (``line_no``).

The ``*_files`` jobs write each set as tab-separated text (user_id, item_id,
rating, rated_at), partitioned so one set can be read alone, sorted by user
then item, and return a manifest of the rows written, read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import splits
from tallyho.session import cut_lineage, fresh_folder
from tallyho.sources import sinks, tables

# Largest number of test rows per holdout split.
HOLDOUT_MAX_TEST = 100_000

# The two holdout splits: name, first and last position within each user.
HOLDOUT_SPLITS = [("ua", 1, 10), ("ub", 11, 20)]


def _file_columns() -> list:
    """The four written fields of a rating, as text."""
    return [
        F.col("user_id").cast("string"),
        F.col("item_id").cast("string"),
        sinks.rating_text(F.col("rating")),
        F.col("rated_at").cast("string"),
    ]


def kfold_split(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Every rating in each of k folds: 'test' in its contiguous block, else 'train'."""
    return splits.kfold(tables.ratings(spark, folder), k)


def kfold_split_hashed(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k folds cut from a seeded hash order instead of file order."""
    return splits.kfold_hashed(tables.ratings(spark, folder), k, seed)


def holdout_split(spark: SparkSession, folder: str, start: int = 11, stop: int = 20) -> DataFrame:
    """Each user's ratings at positions start..stop are test rows, the rest training rows."""
    return splits.holdout(tables.ratings(spark, folder), start, stop)


def holdout_split_capped(
    spark: SparkSession,
    folder: str,
    start: int = 1,
    stop: int = 10,
    max_test: int = HOLDOUT_MAX_TEST,
) -> DataFrame:
    """Per-user holdout where only the first ``max_test`` eligible rows become test rows."""
    return splits.holdout(tables.ratings(spark, folder), start, stop, max_test)


def write_kfold_files(spark: SparkSession, ratings: DataFrame, out: str, k: int = 5) -> DataFrame:
    """Write every fold's test and training set under ``out``/fold=i/role=r."""
    folds = splits.kfold(ratings, k)
    sinks.write_tsv_sets(folds, out, ["fold", "role"], ["user_id", "item_id", "line_no"], _file_columns())
    sizes = sinks.written_set_sizes(spark, out, ["fold", "role"])
    return sizes.select(F.col("fold").cast("int").alias("fold"), "role", "n_rows")


def write_holdout_files(
    spark: SparkSession, ratings: DataFrame, out: str, max_test: int = HOLDOUT_MAX_TEST
) -> DataFrame:
    """Write both holdout splits under ``out``/split=s/role=r; users' rows are ranked once for both."""
    ranked = cut_lineage(splits.user_positions(ratings))
    roles = [
        F.struct(
            F.lit(name).alias("split"),
            splits.holdout_role(ranked, start, stop, max_test).alias("role"),
        )
        for name, start, stop in HOLDOUT_SPLITS
    ]
    both = ranked.select(F.inline(F.array(*roles)), *ratings.columns)
    sinks.write_tsv_sets(both, out, ["split", "role"], ["user_id", "item_id", "line_no"], _file_columns())
    return sinks.written_set_sizes(spark, out, ["split", "role"])


def read_split_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read written split sets back as typed rows, with their partition columns."""
    schema = "user_id bigint, item_id bigint, rating double, rated_at bigint"
    return spark.read.option("sep", "\t").schema(schema).csv(path)


def split_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five k-fold sets and read them back: fold, role and the four fields."""
    out = fresh_folder(spark, "kfold-roundtrip")
    write_kfold_files(spark, tables.ratings(spark, folder), out, 5)
    back = read_split_sets(spark, out)
    return back.select(
        F.col("fold").cast("int").alias("fold"), "role", "user_id", "item_id", "rating", "rated_at"
    )


def kfold_split_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole k-fold job: write five folds' sets and return (fold, role, n_rows)."""
    out = fresh_folder(spark, "kfold-sets")
    return write_kfold_files(spark, tables.ratings(spark, folder), out, 5)


def holdout_split_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole holdout job: write the 'ua' and 'ub' splits and return (split, role, n_rows)."""
    out = fresh_folder(spark, "holdout-sets")
    return write_holdout_files(spark, tables.ratings(spark, folder), out)


_POSITIONS_SQL = """
pos AS (
  SELECT *, row_number() OVER (ORDER BY line_no) AS p, count(*) OVER () AS n,
    row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS up
  FROM ratings
)"""

KFOLD_SPLIT_SQL = f"""WITH {_POSITIONS_SQL},
folds AS (SELECT * FROM range(1, 6) AS t(fold))
SELECT CAST(f.fold AS INT) AS fold,
  CASE WHEN (p - 1) * 5 // n + 1 = f.fold THEN 'test' ELSE 'train' END AS role,
  user_id, item_id, rating, rated_at, line_no
FROM pos CROSS JOIN folds AS f"""

HOLDOUT_SPLIT_SQL = f"""WITH {_POSITIONS_SQL}
SELECT CASE WHEN up BETWEEN 11 AND 20 THEN 'test' ELSE 'train' END AS role,
  user_id, item_id, rating, rated_at, line_no
FROM pos"""

HOLDOUT_SPLIT_CAPPED_SQL = f"""WITH {_POSITIONS_SQL},
el AS (
  SELECT *, CASE WHEN up BETWEEN 1 AND 10
    THEN sum(CASE WHEN up BETWEEN 1 AND 10 THEN 1 ELSE 0 END) OVER (ORDER BY line_no) END AS k
  FROM pos
)
SELECT CASE WHEN k <= {HOLDOUT_MAX_TEST} THEN 'test' ELSE 'train' END AS role,
  user_id, item_id, rating, rated_at, line_no
FROM el"""

KFOLD_SPLIT_FILES_SQL = f"""WITH {_POSITIONS_SQL},
folds AS (SELECT * FROM range(1, 6) AS t(fold))
SELECT CAST(f.fold AS INT) AS fold,
  CASE WHEN (p - 1) * 5 // n + 1 = f.fold THEN 'test' ELSE 'train' END AS role,
  count(*) AS n_rows
FROM pos CROSS JOIN folds AS f GROUP BY ALL"""

HOLDOUT_SPLIT_FILES_SQL = f"""WITH {_POSITIONS_SQL},
splits AS (SELECT * FROM (VALUES ('ua', 1, 10), ('ub', 11, 20)) AS t(split, lo, hi)),
el AS (
  SELECT s.split, pos.line_no,
    CASE WHEN up BETWEEN lo AND hi THEN
      sum(CASE WHEN up BETWEEN lo AND hi THEN 1 ELSE 0 END)
        OVER (PARTITION BY s.split ORDER BY line_no) END AS k
  FROM pos CROSS JOIN splits AS s
)
SELECT split, CASE WHEN k <= {HOLDOUT_MAX_TEST} THEN 'test' ELSE 'train' END AS role,
  count(*) AS n_rows
FROM el GROUP BY ALL"""

SPLIT_ROUNDTRIP_SQL = f"""WITH {_POSITIONS_SQL},
folds AS (SELECT * FROM range(1, 6) AS t(fold))
SELECT CAST(f.fold AS INT) AS fold,
  CASE WHEN (p - 1) * 5 // n + 1 = f.fold THEN 'test' ELSE 'train' END AS role,
  user_id, item_id, rating, rated_at
FROM pos CROSS JOIN folds AS f"""
