"""Match forecasts against results: calibration, and what was known before match day."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.operators.upsets import current_matches

BANDS = 10
PROBABILITY = {"home": "prob1", "away": "prob2", "tie": "probtie"}
KNOWN_BEFORE = ["prob1", "prob2", "probtie", "importance1", "importance2"]


def outcome_of(score1: Column, score2: Column) -> Column:
    """home, away or tie by the goals; NULL without both."""
    return F.when(score1 > score2, "home").when(score2 > score1, "away").when(score1 == score2, "tie")


def band_of(probability: Column) -> Column:
    """Tenth of a probability, 0 to 9; its own edge counts up and 1 belongs to the last.

    Edges are compared as they are written: ten times 0.29999999999999993
    rounds up to 3, which would put it into the next band.
    """
    return reduce(add, [(probability >= k / BANDS).cast("int") for k in range(1, BANDS)])


def calibration(matches: DataFrame) -> DataFrame:
    """Per outcome and band of forecast probability, how often it came true.

    Over current matches with both scores; probabilities that are NULL, NaN or
    not between 0 and 1 are left out. Output: outcome, band, n_forecasts,
    mean_forecast, share_true and brier (the mean squared error).
    """
    played = current_matches(
        matches, ["match_id", "loaded_at", "score1", "score2", *PROBABILITY.values()]
    ).withColumn("result", outcome_of(F.col("score1"), F.col("score2")))
    forecasts = F.array(
        *[
            F.struct(F.lit(o).alias("outcome"), F.col(p).alias("forecast"))
            for o, p in PROBABILITY.items()
        ]
    )
    each = played.where("result is not null").select("result", F.inline(forecasts))
    came_true = (F.col("outcome") == F.col("result")).cast("double")
    return (
        each.where(F.col("forecast").between(0.0, 1.0))
        .groupBy("outcome", band_of(F.col("forecast")).alias("band"))
        .agg(
            F.count(F.lit(1)).alias("n_forecasts"),
            F.avg("forecast").alias("mean_forecast"),
            F.avg(came_true).alias("share_true"),
            F.avg((F.col("forecast") - came_true) ** 2).alias("brier"),
        )
    )


def match_day(date: Column) -> Column:
    """The date of 'YYYY-MM-DD' text; NULL where it is written otherwise or doesn't exist."""
    return F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date.try_cast("date"))


def before_match(matches: DataFrame) -> DataFrame:
    """Each current result beside the last forecast delivered before its match day.

    The newest delivery of a match tells its day and result. Among all its
    deliveries, the newest one from before that day holds the forecast; where
    there is none, the match stays with NULLs.
    """
    current = current_matches(matches, ["match_id", "loaded_at", "date", "score1", "score2"])
    results = current.select(
        "match_id",
        match_day(F.col("date")).alias("match_date"),
        outcome_of(F.col("score1"), F.col("score2")).alias("outcome"),
    ).where("match_date is not null and outcome is not null")
    early = F.col("loaded_at") < F.col("match_date").cast("timestamp_ntz")
    deliveries = matches.select("match_id", "loaded_at", *KNOWN_BEFORE).join(
        results.select("match_id", "match_date"), "match_id"
    )
    forecast = F.struct(F.col("loaded_at").alias("forecast_at"), *KNOWN_BEFORE)
    last = (
        deliveries.where(early).groupBy("match_id").agg(F.max_by(forecast, "loaded_at").alias("f"))
    )
    own = reduce(
        lambda rest, o: F.when(F.col("outcome") == o, F.col(PROBABILITY[o])).otherwise(rest),
        PROBABILITY,
        F.lit(None).cast("double"),
    )
    return (
        results.join(last, "match_id", "left")
        .select("match_id", "match_date", "outcome", "f.*")
        .withColumn("prob_outcome", own)
    )
