"""Items whose likers overlap more than chance explains.

The strength of a pair is the log-likelihood ratio of its two-by-two table of
users (Dunning, "Accurate Methods for the Statistics of Surprise and
Coincidence", 1993), which, unlike a plain count or a cosine, ranks neither the
most popular items nor pairs seen once or twice first.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.common import top_k_per_group
from tallyho.operators.similarity import BLOCK_ROWS, both_directions, liked, totals_per_pair
from tallyho.session import cut_lineage


def surprise(both: Column, first: Column, second: Column, users: Column) -> Column:
    """Log-likelihood ratio of two items liked by ``first`` and ``second`` of ``users`` users, ``both`` by the same."""
    cells = [
        (both, first, second),
        (first - both, first, users - second),
        (second - both, users - first, second),
        (users - first - second + both, users - first, users - second),
    ]
    terms = [F.when(n > 0, n * F.ln(n * users / (row * column))).otherwise(0.0) for n, row, column in cells]
    return 2 * reduce(add, terms)


def liked_together(ratings: DataFrame, k: int = 10, min_rating: float = 4.0, block: int = BLOCK_ROWS) -> DataFrame:
    """(item_id, rank, other_id, n_both, strength): each item's ``k`` strongest partners.

    A user likes an item if any of their ratings of it reaches ``min_rating``.
    Only pairs that more users like than expected count; ties go to the smaller
    ``other_id``. Each like carries its item's number of likers into the
    self-join on the user, so the pairs, which outnumber the likes by far, are
    shuffled once at most, and users with very many likes are cut into blocks.
    """
    likes = liked(ratings, min_rating).select("user_id", "item_id").distinct()
    likes = cut_lineage(likes)
    users = float(likes.select("user_id").distinct().count())
    likers = likes.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    # The self-join pairs users of one item; with the roles swapped, it pairs items of one user.
    swapped = likes.join(likers, "item_id").select(
        F.col("item_id").alias("user_id"), F.col("user_id").alias("item_id"), F.col("n").alias("rating")
    )
    totals = [F.sum("times").alias("n_common"), F.max("x").alias("x"), F.max("y").alias("y")]
    pairs = totals_per_pair(swapped, totals, block).where(
        F.col("n_common") * F.lit(users) > F.col("x") * F.col("y")
    )
    strength = surprise(F.col("n_common").cast("double"), F.col("x"), F.col("y"), F.lit(users))
    cell = [c for c in pairs.columns if c == "cell"]
    scored = pairs.select(*cell, "user_a", "user_b", F.round(strength, 6).alias("score"), "n_common")
    partners = both_directions(scored, cell).select(
        *cell, F.col("user_id").alias("item_id"), F.col("mate_id").alias("other_id"), F.col("n_common").alias("n_both"), F.col("score").alias("strength")
    )
    order = [F.col("strength").desc(), F.col("other_id").asc()]
    if cell:
        # An item's best partners are among the best of each cell, which are found without a shuffle.
        best = F.row_number().over(Window.partitionBy("cell", "item_id").orderBy(*order))
        partners = partners.withColumn("best", best).where(F.col("best") <= k).drop("cell", "best")
    top = top_k_per_group(partners, ["item_id"], order, k, salt=F.col("other_id"))
    return top.select("item_id", F.col("rank").cast("int").alias("rank"), "other_id", "n_both", "strength")
