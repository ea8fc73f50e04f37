"""Ratings table upkeep and the rating model the splits are made for.

* ``latest_ratings``: one current rating per (user, item), the newest wins.
* ``quality_report``: counts of invalid, repeated and re-rated rows.
* ``fold_model_eval``: per k-fold fold, a baseline-plus-biases predictor fitted
  on the training rows and scored on the test rows.

The bias model predicts mu + b_user + b_item, with regularised means fitted in
a few alternating passes (Koren, "Factorization meets the neighborhood", KDD
2008, section 2.1). Every pass is a grouped aggregate over all folds at once,
so the cost is a handful of shuffles whatever the number of users and items.
The fold-blocked rows and each fitted bias table are checkpointed, which keeps
the plan of the next pass short, computes file positions once rather than once
per pass, and lets a lost executor cost one pass only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.operators.common import latest_per_key
from tallyho.operators.splits import kfold_blocks
from tallyho.session import cut_lineage

STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): greatest rated_at, then greatest line_no."""
    return latest_per_key(ratings, ["user_id", "item_id"], ["rated_at", "line_no"])


def quality_report(ratings: DataFrame) -> DataFrame:
    """Six validation counts over the ratings rows, zeros included.

    'repeated_row' counts rows equal in (user_id, item_id, rating, rated_at)
    to a row with a smaller line_no (grouping treats NaN as equal to NaN and
    NULL as equal to NULL); 'rerated' counts every row of a (user, item) that
    occurs on more than one row.
    """
    rating = F.col("rating")
    simple = ratings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rating.isNull()).alias("null_rating"),
        F.count_if(F.isnan(rating)).alias("nan_rating"),
        F.count_if(rating.isNotNull() & ~F.isnan(rating) & ~rating.isin(*STARS)).alias(
            "out_of_range"
        ),
    )
    names = ["rows", "null_rating", "nan_rating", "out_of_range"]
    stacked = simple.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("n_rows")) for n in names]
            )
        )
    )
    repeated = (
        ratings.groupBy("user_id", "item_id", "rating", "rated_at")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_rows"))
        .select(F.lit("repeated_row").alias("check"), "n_rows")
    )
    rerated = (
        ratings.groupBy("user_id", "item_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_rows"))
        .select(F.lit("rerated").alias("check"), "n_rows")
    )
    return stacked.unionByName(repeated).unionByName(rerated)


def _biases(train: DataFrame, mean: DataFrame, key: str, other: DataFrame | None, other_key: str | None,
            reg: float) -> DataFrame:
    """Regularised mean residual per (fold, key) after the mean and the other bias."""
    rows = train.join(F.broadcast(mean), "fold")
    residual = F.col("rating") - F.col("mu")
    if other is not None:
        rows = rows.join(other, ["fold", other_key], "left")
        residual = residual - F.coalesce(F.col(f"b_{other_key}"), F.lit(0.0))
    return rows.groupBy("fold", key).agg(
        (F.sum(residual) / (F.count(F.lit(1)) + F.lit(reg))).alias(f"b_{key}")
    )


def fold_model_eval(
    ratings: DataFrame,
    k: int = 5,
    passes: int = 3,
    user_reg: float = 5.0,
    item_reg: float = 10.0,
) -> DataFrame:
    """Per fold: n_test, rmse of the bias model and rmse of the training mean.

    Folds are the contiguous file-order blocks of ``kfold``. Only ratings of
    whole stars 1-5 are used; test rows count when their user and item both
    occur in the fold's training rows. Predictions are clipped to [1, 5].
    """
    blocked = kfold_blocks(ratings, k).where(F.col("rating").isin(*STARS))
    rows = cut_lineage(blocked.select("user_id", "item_id", "rating", "block"))
    folds = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold")
    train = rows.select(folds, "*").where(F.col("fold") != F.col("block")).drop("block")
    test = rows.select(F.col("block").cast("int").alias("fold"), "user_id", "item_id", "rating")
    mean = train.groupBy("fold").agg(F.avg("rating").alias("mu"))

    mean = cut_lineage(mean)
    item_bias = cut_lineage(_biases(train, mean, "item_id", None, None, item_reg))
    user_bias = cut_lineage(_biases(train, mean, "user_id", item_bias, "item_id", user_reg))
    for _ in range(passes - 1):
        item_bias = cut_lineage(_biases(train, mean, "item_id", user_bias, "user_id", item_reg))
        user_bias = cut_lineage(_biases(train, mean, "user_id", item_bias, "item_id", user_reg))

    scored = (
        test.join(F.broadcast(mean), "fold")
        .join(user_bias, ["fold", "user_id"])
        .join(item_bias, ["fold", "item_id"])
    )
    prediction = F.least(
        F.greatest(F.col("mu") + F.col("b_user_id") + F.col("b_item_id"), F.lit(1.0)), F.lit(5.0)
    )
    return (
        scored.groupBy("fold")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sqrt(F.avg((prediction - F.col("rating")) ** 2)).alias("rmse"),
            F.sqrt(F.avg((F.col("mu") - F.col("rating")) ** 2)).alias("baseline_rmse"),
        )
        .select(F.col("fold").cast("int").alias("fold"), "n_test", "rmse", "baseline_rmse")
    )
