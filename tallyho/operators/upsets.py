"""Match upsets: important matches a team failed to win, and the months they fall in.

A home upset is a match at least as important to the home side (team1) that
it lost or drew; an away upset is one at least as important to the away side
(team2) that it lost. Matches with a NULL importance, score or date never
qualify. ``strict=True`` with ``draws="away"`` gives the other reading of the
rule: strictly more important, lost at home, lost or drawn away.

The feed re-delivers matches (corrected scores, exact repeats), so the jobs
work on *current* matches: per match_id the delivery with the greatest
loaded_at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.text import field, to_int
from tallyho.operators.common import broadcast_if_small, latest_per_key, top_k_per_group

SIDES = ("home", "away")


# Columns the upset logic reads from a match delivery.
UPSET_INPUT_COLUMNS = [
    "match_id",
    "loaded_at",
    "date",
    "league_id",
    "league",
    "team1",
    "team2",
    "importance1",
    "importance2",
    "score1",
    "score2",
]


def current_matches(matches: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per match_id: the delivery with the greatest loaded_at.

    With ``columns``, only those are kept, and they are selected before the
    merge: the newest row travels through the shuffle as one packed value,
    which the optimizer cannot prune afterwards.
    """
    if columns is not None:
        matches = matches.select(*columns)
    return latest_per_key(matches, ["match_id"], ["loaded_at"])


def current_matches_of_team(matches: DataFrame, team: str) -> DataFrame:
    """Current matches, computed only for matches that ever list ``team``.

    A match whose current delivery names the team has at least one delivery
    naming it, so the deliveries of those match ids are enough. The id list is
    read with a pushed-down filter and broadcast when its size allows, so the
    merge shuffles only this team's deliveries instead of the whole feed.
    """
    named = (F.col("team1") == F.lit(team)) | (F.col("team2") == F.lit(team))
    ids = matches.where(named).select("match_id").distinct()
    deliveries = matches.join(broadcast_if_small(ids), "match_id", "left_semi")
    return current_matches(deliveries, UPSET_INPUT_COLUMNS)


def with_date_parts(matches: DataFrame) -> DataFrame:
    """Add match_year, match_month, match_day from the 'YYYY-MM-DD' date text."""
    parts = F.split(F.col("date"), "-", -1)
    whole = F.size(parts) == 3
    return matches.select(
        "*",
        F.when(whole, to_int(field(parts, 0))).alias("match_year"),
        F.when(whole, to_int(field(parts, 1))).alias("match_month"),
        F.when(whole, to_int(field(parts, 2))).alias("match_day"),
    )


def _dated() -> Column:
    return (
        F.col("match_year").isNotNull()
        & F.col("match_month").isNotNull()
        & F.col("match_day").isNotNull()
    )


def home_upset(strict: bool = False, draws: str = "home") -> Column:
    """Predicate on a dated match row: an upset for the home side."""
    more_important = (
        F.col("importance1") > F.col("importance2")
        if strict
        else F.col("importance1") >= F.col("importance2")
    )
    failed = (
        F.col("score1") <= F.col("score2") if draws == "home" else F.col("score1") < F.col("score2")
    )
    return F.coalesce(more_important & failed & _dated(), F.lit(False))


def away_upset(strict: bool = False, draws: str = "home") -> Column:
    """Predicate on a dated match row: an upset for the away side."""
    more_important = (
        F.col("importance2") > F.col("importance1")
        if strict
        else F.col("importance2") >= F.col("importance1")
    )
    failed = (
        F.col("score2") <= F.col("score1") if draws == "away" else F.col("score2") < F.col("score1")
    )
    return F.coalesce(more_important & failed & _dated(), F.lit(False))


def team_sides(matches: DataFrame, strict: bool = False, draws: str = "home") -> DataFrame:
    """Two rows per match, one for each side, with that side's view of it.

    Columns: match_id, team, side, opponent, importance (the side's own),
    league, match_year, match_month, match_day, played (dated with both
    scores), upset (boolean). Date parts
    come from the 'date' text unless the input already carries them.
    """
    dated = matches if "match_year" in matches.columns else with_date_parts(matches)
    played = F.col("score1").isNotNull() & F.col("score2").isNotNull() & _dated()
    common = [
        F.col("match_id"),
        F.col("league"),
        F.col("match_year"),
        F.col("match_month"),
        F.col("match_day"),
        played.alias("played"),
    ]
    home = F.struct(
        F.col("team1").alias("team"),
        F.lit("home").alias("side"),
        F.col("team2").alias("opponent"),
        F.col("importance1").alias("importance"),
        home_upset(strict, draws).alias("upset"),
    )
    away = F.struct(
        F.col("team2").alias("team"),
        F.lit("away").alias("side"),
        F.col("team1").alias("opponent"),
        F.col("importance2").alias("importance"),
        away_upset(strict, draws).alias("upset"),
    )
    return dated.select(*common, F.inline(F.array(home, away)))


UPSET_COLUMNS = [
    "match_id",
    "match_day",
    "match_month",
    "match_year",
    "opponent",
    "league",
    "importance",
]

# Deterministic order of one team's upsets within a side.
TIE_ORDER = ["match_year", "match_month", "match_day", "opponent", "league", "match_id"]


def upsets(
    current: DataFrame,
    team: str,
    side: str,
    strict: bool = False,
    draws: str = "home",
    limit: int | None = None,
) -> DataFrame:
    """A team's upsets on one side, most important first (ties in date order).

    ``limit`` keeps only the first rows of that order; by default all are kept.
    """
    rows = team_sides(current, strict, draws).where(
        (F.col("team") == F.lit(team)) & (F.col("side") == side) & F.col("upset")
    )
    ordered = rows.select(*UPSET_COLUMNS).orderBy(
        F.col("importance").desc(), *[F.col(c).asc() for c in TIE_ORDER]
    )
    return ordered.limit(limit) if limit is not None else ordered


def upset_months(current: DataFrame, team: str, side: str) -> DataFrame:
    """(match_month, n_upsets) for a team's upsets on one side, years pooled."""
    rows = team_sides(current).where(
        (F.col("team") == F.lit(team)) & (F.col("side") == side) & F.col("upset")
    )
    return (
        rows.groupBy("match_month")
        .agg(F.count(F.lit(1)).alias("n_upsets"))
        .orderBy(F.col("n_upsets").desc(), F.col("match_month").asc())
    )


def upsets_top(current: DataFrame, team: str, k: int = 10) -> DataFrame:
    """A team's ``k`` most important home and away upsets, ranked per side.

    Each side is a distributed top-k (partial top-k per partition, then a
    merge), so no task holds all of a team's upsets.
    """
    order = [F.col("importance").desc(), *[F.col(c).asc() for c in TIE_ORDER]]
    per_side = []
    for side in SIDES:
        top = upsets(current, team, side).limit(k)
        rank = F.row_number().over(Window.orderBy(*order))
        per_side.append(top.select(F.lit(side).alias("side"), rank.alias("rank"), *UPSET_COLUMNS))
    return per_side[0].unionByName(per_side[1])


def all_team_upsets_top(current: DataFrame, k: int = 10) -> DataFrame:
    """For every (team, side), its ``k`` most important upsets with their rank."""
    rows = team_sides(current).where(F.col("upset"))
    order = [F.col("importance").desc(), *[F.col(c).asc() for c in TIE_ORDER]]
    top = top_k_per_group(rows, ["team", "side"], order, k, salt=F.col("match_id"))
    return top.select("team", "side", F.col("rank").cast("int").alias("rank"), *UPSET_COLUMNS)


def team_upset_totals(current: DataFrame) -> DataFrame:
    """Per team named in current matches: its home and away upset counts, zeros kept."""
    return team_sides(current).groupBy("team").agg(
        F.count_if((F.col("side") == "home") & F.col("upset")).alias("home_upsets"),
        F.count_if((F.col("side") == "away") & F.col("upset")).alias("away_upsets"),
    )


def upset_months_all_teams(current: DataFrame) -> DataFrame:
    """(team, side, match_month, n_upsets) for every team and side at once."""
    return (
        team_sides(current)
        .where(F.col("upset"))
        .groupBy("team", "side", "match_month")
        .agg(F.count(F.lit(1)).alias("n_upsets"))
    )


def team_form_by_month(current: DataFrame) -> DataFrame:
    """Per team and calendar month (years pooled): matches played and upsets.

    Columns: team, match_month, n_played (dated matches with both scores, on
    either side), home_upsets, away_upsets, upset_share ((home + away) /
    n_played). Months in which the team played no dated result are absent.
    """
    return (
        team_sides(current)
        .where(F.col("played"))
        .groupBy("team", "match_month")
        .agg(
            F.count(F.lit(1)).alias("n_played"),
            F.count_if((F.col("side") == "home") & F.col("upset")).alias("home_upsets"),
            F.count_if((F.col("side") == "away") & F.col("upset")).alias("away_upsets"),
        )
        .select(
            "*",
            ((F.col("home_upsets") + F.col("away_upsets")) / F.col("n_played")).alias("upset_share"),
        )
    )


def league_upset_rates(current: DataFrame) -> DataFrame:
    """Per league: rated matches, home and away upsets, and their share."""
    dated = with_date_parts(current)
    rated = (
        F.col("date").isNotNull()
        & F.col("importance1").isNotNull()
        & F.col("importance2").isNotNull()
        & F.col("score1").isNotNull()
        & F.col("score2").isNotNull()
    )
    home = (F.col("importance1") >= F.col("importance2")) & (F.col("score1") <= F.col("score2"))
    away = (F.col("importance2") >= F.col("importance1")) & (F.col("score2") < F.col("score1"))
    counts = dated.groupBy("league_id").agg(
        F.max("league").alias("league"),
        F.count_if(rated).alias("n_rated"),
        F.count_if(rated & home).alias("home_upsets"),
        F.count_if(rated & away).alias("away_upsets"),
    )
    share = F.when(
        F.col("n_rated") > 0,
        (F.col("home_upsets") + F.col("away_upsets")) / F.col("n_rated"),
    )
    return counts.select("*", share.alias("upset_share"))


def upsets_both_sides(current: DataFrame, team: str, strict: bool, draws: str) -> DataFrame:
    """A team's upsets on both sides, with the side as a column."""
    rows = team_sides(current, strict, draws).where((F.col("team") == F.lit(team)) & F.col("upset"))
    return rows.select("side", *UPSET_COLUMNS)


# Text of a well-formed match date.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def match_quality(matches: DataFrame) -> DataFrame:
    """Validation counts over every delivery of the match feed.

    Eight checks, one row each, zeros included. All but 'repeated_row' come
    from one pass of conditional counts; repeated rows need one grouping by
    the whole row.
    """
    untrimmed = r"^\s|\s$"
    checks = matches.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.count_if(F.col("date").isNotNull() & ~F.col("date").rlike(DATE_PATTERN)).alias("bad_date"),
        F.count_if(F.col("importance1").isNull() | F.col("importance2").isNull()).alias(
            "null_importance"
        ),
        F.count_if(F.col("importance1") == F.col("importance2")).alias("equal_importance"),
        F.count_if(F.col("score1").isNull() | F.col("score2").isNull()).alias("null_score"),
        F.count_if(F.col("team1").rlike(untrimmed) | F.col("team2").rlike(untrimmed)).alias(
            "untrimmed_team"
        ),
    )
    repeated = (
        matches.groupBy(*matches.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_rows"))
        .select(F.lit("repeated_row").alias("check"), "n_rows")
    )
    names = [
        "rows",
        "null_date",
        "bad_date",
        "null_importance",
        "equal_importance",
        "null_score",
        "untrimmed_team",
    ]
    stacked = checks.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("n_rows"))
                    for n in names
                ]
            )
        )
    )
    return stacked.unionByName(repeated)


# Home upsets of one team over a registered view of parsed matches, with the
# team bound as a named parameter rather than spliced into the query text.
HOME_UPSETS_OVER_VIEW_SQL = """
SELECT match_day, match_month, match_year, team2 AS opponent, league, importance1 AS importance
FROM {view}
WHERE team1 = :team AND importance1 >= importance2 AND score1 <= score2
ORDER BY importance1 DESC
"""


def home_upsets_sql(spark, view: str, team: str) -> DataFrame:
    """A team's home upsets by SQL over a registered view; ``team`` is bound, never spliced."""
    if not view.replace("_", "").isalnum():
        raise ValueError(f"not a view name: {view}")
    return spark.sql(HOME_UPSETS_OVER_VIEW_SQL.format(view=view), args={"team": team})
