"""Ratings table jobs: current ratings, validation counts and the fold model check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.operators import ratings as rating_ops
from tallyho.operators import sittings
from tallyho.session import fresh_folder
from tallyho.sources import sinks, tables


def latest_ratings(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert the ratings into a current-ratings table keyed by (user_id, item_id).

    ``table`` is the folder of the current-ratings table; a fresh one under the
    checkpoint location is used when none is given. Returns the new version.
    """
    target = table or fresh_folder(spark, "current-ratings")
    updates = tables.ratings(spark, folder)
    return sinks.upsert_latest(spark, target, updates, ["user_id", "item_id"], ["rated_at", "line_no"])


def ratings_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validation counts for the ratings table."""
    return rating_ops.quality_report(tables.ratings(spark, folder))


def fold_rating_model_eval(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Bias-model error against the training-mean error on every k-fold fold."""
    return rating_ops.fold_model_eval(tables.ratings(spark, folder), k)


def rating_sittings(spark: SparkSession, folder: str, gap: int = sittings.GAP) -> DataFrame:
    """Every user's ratings by sitting, a pause of over ``gap`` seconds ending one."""
    return sittings.sittings(tables.ratings(spark, folder), gap)


RATING_SITTINGS_SQL = f"""WITH marked AS (
  SELECT *, coalesce(rated_at - lag(rated_at) OVER w > {sittings.GAP}, true) AS new
  FROM ratings WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
), numbered AS (
  SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting FROM marked
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
  count(DISTINCT item_id) AS n_items, avg(rating) FILTER (WHERE rating IN (1, 2, 3, 4, 5)) AS mean_rating
FROM numbered GROUP BY user_id, sitting"""

LATEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, line_no FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, line_no DESC) = 1
"""

RATINGS_QUALITY_REPORT_SQL = """
SELECT 'rows' AS check, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM ratings
UNION ALL SELECT 'out_of_range', count(*) FILTER (
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating NOT IN (1, 2, 3, 4, 5)) FROM ratings
UNION ALL SELECT 'repeated_row', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM ratings GROUP BY user_id, item_id, rating, rated_at) AS g
UNION ALL SELECT 'rerated', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (
  SELECT count(*) AS n FROM ratings GROUP BY user_id, item_id) AS g
"""
