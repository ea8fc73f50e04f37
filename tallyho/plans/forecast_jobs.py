"""Jobs on match forecasts: calibration, forecasts before match day, team goal ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.operators import forecasts, goal_ratings, season
from tallyho.sources import tables


def forecast_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """How often outcomes given a certain probability came true."""
    return forecasts.calibration(tables.match_results(spark, folder))


def forecast_before_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every result beside the last forecast from before its match day."""
    return forecasts.before_match(tables.match_results(spark, folder))


def team_goal_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's attack and defence from all results."""
    return goal_ratings.goal_ratings(tables.match_results(spark, folder))


def season_title_odds(spark: SparkSession, folder: str, first: str = "2025-07-01", last: str = "2026-06-30") -> DataFrame:
    """Every team's expected points and chance to win its league in the season of these days."""
    return season.title_odds(tables.match_results(spark, folder), first, last)


_CURRENT = """SELECT * FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1"""
_OUTCOME = """CASE WHEN score1 > score2 THEN 'home' WHEN score2 > score1 THEN 'away'
    WHEN score1 = score2 THEN 'tie' END"""

FORECAST_CALIBRATION_SQL = f"""WITH played AS (
  SELECT {_OUTCOME} AS result, prob1, prob2, probtie FROM ({_CURRENT})
  WHERE score1 IS NOT NULL AND score2 IS NOT NULL
), f AS (
  SELECT 'home' AS outcome, prob1 AS p, result FROM played
  UNION ALL SELECT 'away', prob2, result FROM played
  UNION ALL SELECT 'tie', probtie, result FROM played
), t AS (
  SELECT outcome, p, CAST(outcome = result AS INT) AS t,
    {" + ".join(f"CAST(p >= 0.{k} AS INT)" for k in range(1, 10))} AS band
  FROM f WHERE p >= 0 AND p <= 1 AND NOT isnan(p)
)
SELECT outcome, band, count(*) AS n_forecasts, avg(p) AS mean_forecast, avg(t) AS share_true,
  avg((p - t) * (p - t)) AS brier
FROM t GROUP BY outcome, band"""

FORECAST_BEFORE_MATCH_SQL = f"""WITH r AS (
  SELECT match_id, TRY_CAST(date AS DATE) AS match_date, {_OUTCOME} AS outcome FROM ({_CURRENT})
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), f AS (
  SELECT m.* FROM match_results m JOIN r USING (match_id) WHERE m.loaded_at < r.match_date
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY m.loaded_at DESC) = 1
)
SELECT match_id, match_date, outcome, loaded_at AS forecast_at, prob1, prob2, probtie,
  importance1, importance2,
  CASE outcome WHEN 'home' THEN prob1 WHEN 'away' THEN prob2 ELSE probtie END AS prob_outcome
FROM r LEFT JOIN f USING (match_id)
WHERE match_date IS NOT NULL AND outcome IS NOT NULL"""
