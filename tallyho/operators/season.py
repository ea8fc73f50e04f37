"""Play out the rest of a season by the match forecasts.

Expected points are sums. The chance to win a league is not: it depends on how
all its teams end together, so the open matches are drawn many times over.
Leagues and blocks of draws are separate tasks. Where two teams meet very often,
their matches are drawn as one sum, so a task's work is bounded by the league's
pairs of teams, however many matches the season has.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.operators.forecasts import match_day
from tallyho.operators.upsets import current_matches

# 16,384 draws leave a chance off by 0.004 at one standard deviation.
DRAWS = 2048
BLOCKS = 8
# Pairs of teams with more open matches than this have their sum of results drawn from a normal distribution.
SINGLE = 100

COLUMNS = ["match_id", "loaded_at", "date", "league_id", "league", "team1", "team2", "score1", "score2", "prob1", "prob2", "probtie"]


def season_matches(matches: DataFrame, first: str, last: str) -> DataFrame:
    """Current matches of the days from ``first`` to ``last``, with home points or the chances ``win`` and ``draw``.

    Open matches without usable forecasts are left out: a probability that is
    NULL, NaN, infinite or negative, or three zeros.
    """
    day = match_day(F.col("date"))
    current = current_matches(matches, COLUMNS).where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    chances = [F.col("prob1"), F.col("probtie"), F.col("prob2")]
    # NaN counts as greater than infinity, so one comparison excludes both.
    usable = reduce(lambda a, b: a & b, [(p >= 0) & (p < float("inf")) for p in chances]) & (F.greatest(*chances) > 0)
    # Divided by the largest first, the sum of huge chances stays finite.
    share = lambda p: p / F.greatest(*chances) / reduce(add, [q / F.greatest(*chances) for q in chances])
    played = F.col("score1").isNotNull() & F.col("score2").isNotNull()
    return current.where(played | usable).select(
        "match_id",
        "league_id",
        "league",
        "team1",
        "team2",
        played.alias("played"),
        F.when(played, F.signum(F.col("score1") - F.col("score2")).cast("int")).alias("result"),
        F.when(~played, share(chances[0])).alias("win"),
        F.when(~played, share(chances[1])).alias("draw"),
    )


def _points(result: Column) -> Column:
    return F.when(result > 0, 3).when(result == 0, 1).otherwise(0).cast("bigint")


def team_table(season: DataFrame) -> DataFrame:
    """Per league and team: played and open matches, points and expected points."""
    loss = F.greatest(1 - F.col("win") - F.col("draw"), F.lit(0.0))
    side = lambda team, result, win: F.struct(
        F.col(team).alias("team"),
        F.when(F.col("played"), _points(result)).otherwise(0).alias("points"),
        F.when(F.col("played"), 0.0).otherwise(3 * win + F.col("draw")).alias("to_come"),
    )
    sides = F.array(side("team1", F.col("result"), F.col("win")), side("team2", -F.col("result"), loss))
    return (
        season.select("league_id", "league", "played", F.inline(sides))
        .groupBy("league_id", "team")
        .agg(
            F.max("league").alias("league"),
            F.count_if("played").alias("played"),
            F.count_if(~F.col("played")).alias("open"),
            F.sum("points").alias("points"),
            (F.sum("points") + F.sum("to_come")).alias("expected_points"),
        )
    )


def _draw_titles(group: pa.Table) -> pa.Table:
    """How many of this block's draws each team of the league wins, shared ones in parts.

    Rows without ``team2`` give a team's points so far. The others hold the
    results to draw: ``n`` matches with the summed chances ``win`` and ``draw``
    and the (co)variances of wins and draws.
    """
    rows = group.sort_by([("team1", "ascending"), ("team2", "ascending"), ("match_id", "ascending")])
    column = {c: rows.column(c).to_numpy() for c in ("n", "points", "win", "draw", "var_win", "var_draw", "cov")}
    names = pa.chunked_array([*rows.column("team1").chunks, *rows.column("team2").chunks]).unique().drop_null()
    place = {name: k for k, name in enumerate(names.to_pylist())}
    home, away = ([place.get(t) for t in rows.column(c).to_pylist()] for c in ("team1", "team2"))
    random = np.random.default_rng([rows.column("seed")[0].as_py() % 2**64])
    points = np.zeros((len(place), DRAWS))
    for k, (i, j) in enumerate(zip(home, away)):
        n, win, draw = column["n"][k], column["win"][k], column["draw"][k]
        if j is None:
            points[i] += column["points"][k]
            continue
        if n == 1:
            u = random.random(DRAWS)
            wins, draws = u < win, (u >= win) & (u < win + draw)
        else:
            spread = [[column["var_win"][k], column["cov"][k]], [column["cov"][k], column["var_draw"][k]]]
            wins, draws = np.rint(random.multivariate_normal([win, draw], spread, DRAWS)).T
            wins = np.clip(wins, 0, n)
            draws = np.clip(draws, 0, n - wins)
        points[i] += 3 * wins + draws
        points[j] += 3 * (n - wins - draws) + draws
    best = points == points.max(axis=0)
    titles = (best / best.sum(axis=0)).sum(axis=1)
    return pa.table({"league_id": pa.array([rows.column("league_id")[0].as_py()] * len(place), pa.int64()), "team": names, "titles": titles})


def title_odds(matches: DataFrame, first: str, last: str) -> DataFrame:
    """(league_id, league, team, played, open, points, expected_points, title_chance) of a season.

    A win gives 3 points and a draw 1. Open matches end by their forecasts,
    independently of each other; teams with equally many points share a title.
    Differently spelled teams are different teams. Reruns draw the same results.
    """
    season = season_matches(matches, first, last)
    table = team_table(season)
    to_play = season.where(~F.col("played"))
    win, draw = F.col("win"), F.col("draw")
    pairing = ["league_id", "team1", "team2"]
    sums = to_play.groupBy(*pairing).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("win").alias("win"),
        F.sum("draw").alias("draw"),
        F.sum(win * (1 - win)).alias("var_win"),
        F.sum(draw * (1 - draw)).alias("var_draw"),
        (-F.sum(win * draw)).alias("cov"),
    )
    often = sums.where(F.col("n") > SINGLE)
    single = to_play.join(often.select(*pairing), pairing, "left_anti").select(*pairing, "match_id", F.lit(1).alias("n"), "win", "draw")
    so_far = table.select("league_id", F.col("team").alias("team1"), "points")
    drawn = (
        single.unionByName(often, allowMissingColumns=True)
        .unionByName(so_far, allowMissingColumns=True)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
        .withColumn("seed", F.xxhash64("league_id", "block"))
        .groupBy("league_id", "seed")
        .applyInArrow(_draw_titles, "league_id bigint, team string, titles double")
    )
    chances = drawn.groupBy("league_id", "team").agg((F.sum("titles") / (DRAWS * BLOCKS)).alias("title_chance"))
    return table.join(chances, ["league_id", "team"]).select(
        "league_id", "league", "team", "played", "open", "points", "expected_points", "title_chance"
    )
