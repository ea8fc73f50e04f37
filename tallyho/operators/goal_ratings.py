"""Attack and defence of every team from all results, by regularised least squares.

Goals are explained by a common level, home advantage, the scorer's attack and
the opponent's defence. All matches of the same two teams at the same ground
share one equation, so the matches are summed up once and the solver only sees
one row per pairing. Its equations are never written out as a matrix: conjugate
gradients need nothing but products with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.operators.common import number_rows
from tallyho.operators.upsets import current_matches
from tallyho.session import cut_lineage

HOME = 0.5
# Pairings up to this number are multiplied where the solver runs, more of them by Spark's tasks.
LOCAL_PAIRINGS = 2_000_000
EXACT = 1e-13
PAIRING = ["i", "j", "n", "goals1", "goals2"]


def spread(i: np.ndarray, j: np.ndarray, home: np.ndarray, away: np.ndarray, teams: int) -> np.ndarray:
    """Add what each pairing says of the home and the away goals to its unknowns.

    The unknowns are all attacks, all defences, the level and the home advantage.
    """
    attack = np.bincount(i, home, teams) + np.bincount(j, away, teams)
    defence = -np.bincount(j, home, teams) - np.bincount(i, away, teams)
    return np.concatenate([attack, defence, [home.sum() + away.sum(), HOME * (home.sum() - away.sum())]])


def expected(i: np.ndarray, j: np.ndarray, unknowns: np.ndarray, teams: int) -> tuple[np.ndarray, np.ndarray]:
    """Home and away goals of each pairing by the unknowns."""
    level, advantage = unknowns[-2:]
    home = level + HOME * advantage + unknowns[i] - unknowns[teams + j]
    away = level - HOME * advantage + unknowns[j] - unknowns[teams + i]
    return home, away


def summed(pairings: DataFrame, values: Callable[..., np.ndarray]) -> np.ndarray:
    """Sum ``values`` of (i, j, n, goals1, goals2) over all pairings, task by task first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            new = values(*[batch.column(c).to_numpy() for c in PAIRING])
            total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "total": total})

    rows = pairings.mapInArrow(add, "place bigint, total double").groupBy("place")
    found = rows.agg(F.sum("total").alias("total")).toPandas().sort_values("place")
    return found["total"].to_numpy()


def solve(multiply: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Conjugate gradients, scaled by the diagonal."""
    x, rest = np.zeros_like(wanted), wanted.copy()
    way = scaled = rest / diagonal
    size = rest @ scaled
    for _ in range(20 * len(wanted)):
        if np.abs(rest).max() <= EXACT * np.abs(wanted).max():
            return x
        product = multiply(way)
        step = size / (way @ product)
        x, rest = x + step * way, rest - step * product
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    raise RuntimeError("the goal ratings did not converge")


def goal_ratings(matches: DataFrame, local_pairings: int = LOCAL_PAIRINGS) -> DataFrame:
    """(team, n_matches, off, def): goals expected for and against on neutral ground.

    Over current matches with both scores. ``off`` is what the team would score
    against an average one, ``def`` what it would concede. Differently spelled
    teams are different teams. The unknowns, two numbers a team, are held by
    the solver; matches and, beyond ``local_pairings``, pairings are not.
    """
    spark = matches.sparkSession
    played = current_matches(matches, ["match_id", "loaded_at", "team1", "team2", "score1", "score2"])
    pairs = cut_lineage(
        played.where("score1 is not null and score2 is not null")
        .groupBy("team1", "team2")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("score1").cast("double").alias("goals1"),
            F.sum("score2").cast("double").alias("goals2"),
        )
    )
    sides = F.array_distinct(F.array("team1", "team2"))
    seen = pairs.select(F.explode(sides).alias("team"), "n").groupBy("team").agg(F.sum("n").alias("n_matches"))
    # Numbered by hash, which cuts the teams into even parts.
    part = F.shiftright(F.xxhash64("team"), 52)
    teams = cut_lineage(number_rows(seen.withColumn("h", F.xxhash64("team")), ["h", "team"], part, 1 << 12, "id"))
    count = teams.count()
    if not count:
        return teams.select("team", "n_matches", F.lit(0.0).alias("off"), F.lit(0.0).alias("def"))

    for side, k in (("team1", "i"), ("team2", "j")):
        pairs = pairs.join(teams.select(F.col("team").alias(side), (F.col("id") - 1).alias(k)), side)
    pairings = cut_lineage(pairs.select(*PAIRING))
    local = pairings.count() <= local_pairings
    if local:
        held = pairings.toPandas()
        pairings_of = [held[c].to_numpy() for c in PAIRING]

    def total(values: Callable[..., np.ndarray]) -> np.ndarray:
        return values(*pairings_of) if local else summed(pairings, values)

    ridge = np.append(np.ones(2 * count), [0.0, 0.0])
    wanted = total(lambda i, j, n, goals1, goals2: spread(i, j, goals1, goals2, count))
    games = total(lambda i, j, n, *_: np.bincount(i, n, count) + np.bincount(j, n, count))
    diagonal = np.concatenate([games, games, [games.sum(), HOME**2 * games.sum()]]) + ridge

    def multiply(unknowns: np.ndarray) -> np.ndarray:
        def product(i, j, n, *_):
            home, away = expected(i, j, unknowns, count)
            return spread(i, j, n * home, n * away, count)

        return total(product) + ridge * unknowns

    found = solve(multiply, wanted, diagonal)
    level, attack, defence = found[-2], found[:count], found[count : 2 * count]
    rows = pa.table({"id": np.arange(1, count + 1), "off": level + attack, "def": level - defence})
    return teams.join(spark.createDataFrame(rows), "id").select("team", "n_matches", "off", "def")
