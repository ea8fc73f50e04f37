"""Title chances against every way a small season can end, and against the stored feed."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import pytest

from tallyho.operators import season
from tallyho.plans import forecast_jobs

from conftest import duck

SCHEMA = (
    "match_id long, loaded_at timestamp_ntz, date string, league_id long, league string, team1 string, "
    "team2 string, score1 int, score2 int, prob1 double, prob2 double, probtie double"
)
DAYS = ("2025-07-01", "2026-06-30")


def match(k, home, away, chances=(0.5, 0.3, 0.2), score=(None, None), date="2026-01-02", league=1, day=1):
    return (k, dt.datetime(2025, 7, day), date, league, f"League {league}", home, away, *score, *chances)


def test_every_ending(spark):
    """A made-up season with played, open, corrected and unusable matches."""
    open_matches = [("A", "B", 1.0, 1.0, 2.0), ("B", "C", 0.2, 0.7, 0.1), ("C", "A", 0.4, 0.3, 0.3), ("C", "B", 0.9, 0.0, 0.1)]
    rows = [match(k, h, a, p) for k, (h, a, *p) in enumerate(open_matches)]
    rows += [
        match(10, "A", "C", score=(1, 1)),
        match(11, "B", "A", score=(0, 2)),
        match(11, "B", "A", score=(2, 0), day=2),
        match(12, "D", "A", (0.0, 0.0, 0.0)),
        match(13, "D", "A", (float("nan"), 0.5, 0.5)),
        match(14, "D", "A", (-0.1, 0.5, 0.6)),
        match(15, "D", "A", (float("inf"), 0.5, 0.6)),
        match(16, "D", "A", date="2025-06-30", score=(3, 0)),
        match(17, "D", "A", date="soon"),
        match(18, "E", "F", league=2),
    ]
    got = {r.team: r for r in season.title_odds(spark.createDataFrame(rows, SCHEMA), *DAYS).collect()}

    start = {"A": 1, "B": 3, "C": 1}
    expected, title = defaultdict(float), defaultdict(float)
    for results in itertools.product(range(3), repeat=len(open_matches)):
        chance, points = 1.0, dict(start)
        for (home, away, win, loss, draw), result in zip(open_matches, results):
            chance *= (win, draw, loss)[result] / (win + draw + loss)
            points[home] += (3, 1, 0)[result]
            points[away] += (0, 1, 3)[result]
        first = [t for t in points if points[t] == max(points.values())]
        for team in points:
            expected[team] += chance * points[team]
            title[team] += chance * (team in first) / len(first)
    assert set(got) == {"A", "B", "C", "E", "F"}
    for team, points in start.items():
        assert got[team].points == points
        assert got[team].expected_points == pytest.approx(expected[team])
        assert got[team].title_chance == pytest.approx(title[team], abs=0.02)
    assert (got["A"].played, got["A"].open, got["B"].played, got["B"].open) == (2, 2, 1, 3)
    assert got["E"].title_chance == pytest.approx(0.5 + 0.2 / 2, abs=0.02)


def test_pairs_that_meet_often(spark, monkeypatch):
    """Sums of many results give the same chances as single results."""
    rows = [match(k, *[("A", "B"), ("B", "A"), ("A", "C")][k % 3], (0.42, 0.33, 0.25)) for k in range(240)]
    df = spark.createDataFrame(rows, SCHEMA)
    single = {r.team: r for r in season.title_odds(df, *DAYS).collect()}
    monkeypatch.setattr(season, "SINGLE", 20)
    summed = {r.team: r for r in season.title_odds(df, *DAYS).collect()}
    for team in "ABC":
        assert summed[team].title_chance == pytest.approx(single[team].title_chance, abs=0.02)
        assert summed[team].expected_points == single[team].expected_points


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_feed(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    rows = forecast_jobs.season_title_odds(spark, folder).collect()
    want = duck(folder).sql(
        """WITH m AS (SELECT * FROM match_results QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1),
        s AS (SELECT league_id, team1, team2, score1, score2, prob1 / (prob1 + prob2 + probtie) AS w,
            prob2 / (prob1 + prob2 + probtie) AS l, score1 IS NOT NULL AND score2 IS NOT NULL AS done
          FROM m WHERE date BETWEEN '2025-07-01' AND '2026-06-30'
            AND ((score1 IS NOT NULL AND score2 IS NOT NULL) OR prob1 + prob2 + probtie > 0)),
        t AS (SELECT league_id, team1 AS team, done, score1 - score2 AS d, w, 1 - w - l AS tie FROM s
          UNION ALL SELECT league_id, team2, done, score2 - score1, l, 1 - w - l FROM s)
        SELECT league_id, team, count(*) FILTER (WHERE done), count(*) FILTER (WHERE NOT done),
          sum(CASE WHEN done THEN CASE WHEN d > 0 THEN 3 WHEN d = 0 THEN 1 ELSE 0 END ELSE 3 * w + tie END)
        FROM t GROUP BY league_id, team"""
    ).fetchall()
    got = {(r.league_id, r.team): (r.played, r.open, pytest.approx(r.expected_points)) for r in rows}
    assert got == {(league, team): tuple(rest) for league, team, *rest in want}
    chances = defaultdict(float)
    for r in rows:
        chances[r.league_id] += r.title_chance
    assert all(total == pytest.approx(1) for total in chances.values())


def test_no_matches(spark):
    assert season.title_odds(spark.createDataFrame([], SCHEMA), *DAYS).collect() == []
