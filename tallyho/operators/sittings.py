"""Ratings given in one sitting: rows of a user without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.ratings import STARS

GAP = 1800


def sittings(ratings: DataFrame, gap: int = GAP) -> DataFrame:
    """One row per sitting: user_id, started_at, ended_at, n_ratings, n_items, mean_rating.

    A row more than ``gap`` seconds after the user's previous one starts a new
    sitting. Every row counts, repeats included; only ratings of 1 to 5 whole
    stars enter the mean.

    Rows within ``gap`` seconds always belong together, so they are first
    summed up per slot of that length. Only slots are put in order, and a
    user has no more of them than the table's time range allows, however many
    rows the user has.
    """
    if gap < 0:
        raise ValueError("the gap can't be negative")
    slot = F.col("rated_at") - F.pmod("rated_at", F.lit(gap + 1))
    valid = F.col("rating").isin(*STARS)
    items = ratings.groupBy("user_id", slot.alias("slot"), "item_id").agg(
        F.min("rated_at").alias("first"),
        F.max("rated_at").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(valid).alias("n_valid"),
        F.sum(F.when(valid, F.col("rating"))).alias("stars"),
    )
    slots = items.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    begins = F.when(pause.isNull() | (pause > gap), F.col("first"))
    starts = slots.withColumn("begins", begins).select(
        "user_id", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("started_at")
    )
    return (
        items.join(starts, ["user_id", "slot"])
        .groupBy("user_id", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("n").alias("n_ratings"),
            F.count_distinct("item_id").alias("n_items"),
            (F.sum("stars") / F.when(F.sum("n_valid") > 0, F.sum("n_valid"))).alias("mean_rating"),
        )
    )
