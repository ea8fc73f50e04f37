"""Edge cases on small invented inputs, with answers worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallyho.operators import splits, upsets

# Made-up survey export lines: quoted commas, a blank answer, a blank location,
# a line cut short and one with surplus trailing commas.
SURVEY_LINES = [
    '1,a,Yes,Some,a,a,A lot,a,Female,18-29,"$0 - $29,999",BA,North',
    '2,"a, b",No,A lot,a,a,Some,a,Male,18-29,$70k+,BA,North',
    "3,a,,Some,a,a,Not much,a,Female,18-29,,BA,South",
    "4,a,Yes,Not at all,a,a,Not at all,a,,,$70k+,BA,South",
    "5,a,Yes,Some,a,a,Some,a,Male,30-44,$70k+,BA,",
    "6,a,Yes",
    "7,a,No,Not much,a,a,Some,a,Male,30-44,$70k+,BA,North,,",
]


# A comma with an even number of double quotes behind it.
COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _lines(spark, texts):
    rows = [(i + 1, "made-up.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def _seen(df, group):
    return [(r[group], r["seen_yes"], r["seen_no"]) for r in df.collect()]


# Made-up matches for one team, "Reds": (id, date, home, away, imp1, imp2, s1, s2).
MATCHES = [
    (1, "2020-01-05", "Reds", "Blues", 80.0, 20.0, 0, 1),
    (2, "2020-01-12", "Reds", "Greens", 50.0, 50.0, 2, 2),
    (3, "2021-02-02", "Reds", "Blues", 90.0, 10.0, 1, 3),
    (4, "2020-02-09", "Reds", "Greens", 10.0, 60.0, 0, 4),
    (5, "2020-03-01", "Blues", "Reds", 20.0, 70.0, 1, 1),
    (6, "2020-03-08", "Greens", "Reds", 30.0, 30.0, 2, 0),
    (7, "2020-04-04", "Reds", "Blues", 70.0, 10.0, 2, 0),
    (8, "2021-01-09", "Reds", "Greens", 60.0, 40.0, 0, 2),
    (9, None, "Reds", "Blues", 99.0, 1.0, 0, 5),
    (10, "2020-05-05", "Reds", "Blues", None, 1.0, 0, 5),
]


def _matches(spark, rows, loaded="2024-01-01 00:00:00"):
    df = spark.createDataFrame(
        rows,
        "match_id bigint, date string, team1 string, team2 string, importance1 double, "
        "importance2 double, score1 int, score2 int",
    )
    return df.select(
        "*",
        F.lit(loaded).cast("timestamp_ntz").alias("loaded_at"),
        F.lit("League").alias("league"),
        F.lit(1).cast("bigint").alias("league_id"),
    )


def test_home_and_away_upsets(spark):
    current = _matches(spark, MATCHES)
    home = [r.match_id for r in upsets.upsets(current, "Reds", "home").collect()]
    assert home == [3, 1, 8, 2]
    away = [r.match_id for r in upsets.upsets(current, "Reds", "away").collect()]
    assert away == [6]
    months = [tuple(r) for r in upsets.upset_months(current, "Reds", "home").collect()]
    assert months == [(1, 3), (2, 1)]
    assert [tuple(r) for r in upsets.upset_months(current, "Reds", "away").collect()] == [(3, 1)]
    commented = {
        (r.side, r.match_id)
        for r in upsets.upsets_both_sides(current, "Reds", strict=True, draws="away").collect()
    }
    assert commented == {("home", 1), ("home", 3), ("home", 8), ("away", 5)}


def test_latest_delivery_wins_and_names_are_exact(spark):
    team = "Port Ellery St. Mary's"
    first = _matches(spark, [(1, "2020-01-05", team, "Blues", 80.0, 20.0, 0, 1)], "2024-01-01 00:00:00")
    fixed = _matches(spark, [(1, "2020-01-05", team, "Blues", 80.0, 20.0, 2, 1)], "2024-02-01 00:00:00")
    shout = _matches(spark, [(2, "2020-01-06", team.upper(), "Blues", 80.0, 20.0, 0, 1)])
    feed = first.unionByName(fixed).unionByName(shout)
    assert upsets.current_matches_of_team(feed, team).count() == 1
    assert upsets.upsets(upsets.current_matches_of_team(feed, team), team, "home").count() == 0
    older_last = fixed.unionByName(first)
    assert upsets.current_matches(older_last).first().score1 == 2


def test_top_ten_is_deterministic(spark):
    rows = [(i, f"2020-01-{i % 28 + 1:02d}", "Reds", f"Team {i % 3}", 50.0, 50.0, 0, 0) for i in range(1, 31)]
    current = _matches(spark, rows)
    top = upsets.upsets_top(current, "Reds", 10).collect()
    assert [r.rank for r in top if r.side == "home"] == list(range(1, 11))
    assert [r.match_id for r in top][:3] == [28, 1, 29]
    everyone = upsets.all_team_upsets_top(current, 10).where("team = 'Reds' AND side = 'home'")
    assert [r.match_id for r in everyone.orderBy("rank").collect()] == [r.match_id for r in top]


def _ratings(spark, rows):
    indexed = [(u, i, r, n) for n, (u, i, r) in enumerate(rows)]
    return spark.createDataFrame(indexed, "user_id bigint, item_id bigint, rating double, line_no bigint")


def _mate_fixture():
    # Made-up ratings: user 1 rates items 1-30 with 5; users 2..13 rate items
    # 1..(24 - u) with 4; user 14 shares only 10 items; user 15's ratings are
    # not liked; users 20 and 21 alternate 4 and 5 on items 101-112.
    rows = [(1, i, 5.0) for i in range(1, 31)]
    for u in range(2, 14):
        rows += [(u, i, 4.0) for i in range(1, 24 - u + 1)]
    rows += [(14, i, 4.0) for i in range(1, 11)]
    rows += [(15, i, 3.0) for i in range(1, 31)]
    rows += [(20, i, 4.0 if i % 2 == 0 else 5.0) for i in range(101, 113)]
    rows += [(21, i, 5.0 if i % 2 == 0 else 4.0) for i in range(101, 113)]
    return rows


# Made-up file order: ten rows at positions 1..10 by these users.
SPLIT_USERS = [1, 2, 1, 1, 2, 3, 1, 2, 3, 2]


def _split_rows(spark, partitions=3):
    rows = [(u, 100 + p, 4.0, 1000 + p, p) for p, u in enumerate(SPLIT_USERS, start=1)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, rated_at bigint, line_no bigint")
    return df.repartition(partitions)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_kfold_blocks_are_contiguous(spark, partitions):
    folds = splits.kfold(_split_rows(spark, partitions), 5)
    tests = {(r.fold, r.line_no) for r in folds.where("role = 'test'").collect()}
    assert tests == {(i, p) for i in range(1, 6) for p in (2 * i - 1, 2 * i)}
    assert folds.count() == 50


@pytest.mark.parametrize("partitions", [1, 4])
def test_holdout_positions_per_user(spark, partitions):
    rows = _split_rows(spark, partitions)
    test_rows = {r.line_no for r in splits.holdout(rows, 2, 3).where("role = 'test'").collect()}
    assert test_rows == {3, 4, 5, 8, 9}
    capped = {r.line_no for r in splits.holdout(rows, 2, 3, 3).where("role = 'test'").collect()}
    assert capped == {3, 4, 5}
    assert splits.holdout(rows, 2, 3, 3).count() == 10


def test_numbering_across_many_buckets(spark):
    from tallyho.operators.common import bucket_by_width, number_rows, rank_within

    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("line_no"), (F.col("id") % 3).alias("user_id"))
    numbered = number_rows(df, ["line_no"], bucket_by_width(F.col("line_no"), 97), 400)
    assert [r.pos for r in numbered.orderBy("line_no").collect()] == list(range(1, 5001))
    ranked = rank_within(df, ["user_id"], ["line_no"], bucket_by_width(F.col("line_no"), 50))
    for user in range(3):
        got = [r.pos for r in ranked.where(F.col("user_id") == user).orderBy("line_no").collect()]
        assert got == list(range(1, len(got) + 1))


def test_hashed_folds_are_balanced_and_stable(spark):
    df = spark.range(1, 1001).select(
        F.col("id").alias("user_id"), F.lit(1).cast("bigint").alias("item_id"),
        F.lit(4.0).alias("rating"), F.lit(0).cast("bigint").alias("rated_at"), F.col("id").alias("line_no"),
    )
    a = splits.kfold_hashed(df.repartition(5), 5, seed=7).where("role = 'test'")
    b = splits.kfold_hashed(df.repartition(2), 5, seed=7).where("role = 'test'")
    sizes = [r["count"] for r in a.groupBy("fold").count().collect()]
    assert sorted(sizes) == [200] * 5
    assert {(r.fold, r.line_no) for r in a.collect()} == {(r.fold, r.line_no) for r in b.collect()}
    c = splits.kfold_hashed(df, 5, seed=8).where("role = 'test'")
    assert {(r.fold, r.line_no) for r in a.collect()} != {(r.fold, r.line_no) for r in c.collect()}


# Made-up match feed lines: a header, a valid line, an empty importance, an
# empty last field, a team name with a comma, a '1.0' score and a '/' date.
def _match_line(date="2020-01-05", home="Reds", away="Blues", imp1="80", imp2="20", s1="0", s2="1", last="1"):
    fields = [date, "1", "League", home, away, "50", "50", "0.4", "0.3", "0.3", "1.2", "1.1",
              imp1, imp2, s1, s2, "1", "1", "1", "1", "1", last]
    return ",".join(fields)


def _jvm_split(line: str, pattern: str) -> list[str]:
    """String.split semantics of the JVM: trailing empty fields removed."""
    import re

    parts = re.split(pattern, line)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and line != "" else parts


def _rstrip_fields(line: str, sep: str) -> list[str]:
    return line.rstrip(sep).split(sep)


def _whole(text: str, bits: int) -> bool:
    import re

    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return False
    return -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


def _number(text: str) -> bool:
    import re

    return re.fullmatch(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)", text) is not None


def _match_reason(line: str):
    f = _rstrip_fields(line, ",")
    if len(f) != 22:
        return "field_count"
    if any(f[i] == "" for i in (0, 2, 3, 4, 12, 13, 14, 15)):
        return "empty_field"
    d = f[0].split("-")
    ok = len(d) == 3 and all(_whole(p, 32) for p in d)
    ok = ok and _number(f[12]) and _number(f[13]) and _whole(f[14], 32) and _whole(f[15], 32)
    return None if ok else "bad_number"


def _rating_reason(line: str):
    f = _rstrip_fields(line, "\t")
    if len(f) < 3:
        return "field_count"
    ok = _whole(f[0], 64) and _whole(f[1], 64) and _number(f[2])
    return None if ok else "bad_number"


def test_hot_user_is_ranked_across_buckets(spark):
    from pyspark.sql import Window

    # Made-up ratings: user 1 holds two thirds of 3,000 rows in file order.
    df = spark.range(1, 3001).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 7 + 2).otherwise(1).cast("bigint").alias("user_id"),
        (F.col("id") * 13 % 101).alias("item_id"),
        F.lit(4.0).alias("rating"),
        F.col("id").alias("rated_at"),
        F.col("id").alias("line_no"),
    ).repartition(6)
    got = splits.holdout(df, 5, 900, 0, width=64).where("role = 'test'")
    plain = df.withColumn("p", F.row_number().over(Window.partitionBy("user_id").orderBy("line_no")))
    want = plain.where(F.col("p").between(5, 900))
    assert sorted(r.line_no for r in got.collect()) == sorted(r.line_no for r in want.collect())


def test_salted_top_k_with_one_dominant_group(spark):
    from pyspark.sql import Window

    from tallyho.operators.common import top_k_per_group

    # Made-up scores: group 0 holds 9,000 of 10,000 rows.
    df = spark.range(0, 10000).select(
        F.when(F.col("id") < 9000, 0).otherwise(F.col("id") % 50 + 1).alias("g"),
        ((F.col("id") * 7919) % 10007).alias("score"),
        F.col("id"),
    )
    order = [F.col("score").desc(), F.col("id")]
    got = top_k_per_group(df, ["g"], order, 5, salt=F.col("id"), salts=16)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 5")
    assert sorted(map(tuple, got.select("g", "rank", "id").collect())) == sorted(
        map(tuple, want.select("g", "rank", "id").collect())
    )


def test_quantile_balanced_positions_on_a_clustered_key(spark):
    # Made-up order key: 3,000 keys packed near zero and a few far away.
    near = [(i,) for i in range(3000)]
    far = [(10**15 + i * 10**12,) for i in range(5)]
    df = spark.createDataFrame(near + far, "line_no bigint").repartition(4)
    got = splits.file_positions(df, balance="quantile").orderBy("line_no").collect()
    assert [r.pos for r in got] == list(range(1, 3006))
    assert [r.line_no for r in got] == sorted(x for (x,) in near + far)
    folds = splits.kfold(df, 5, balance="quantile").where("role = 'test'")
    assert sorted(r["count"] for r in folds.groupBy("fold").count().collect()) == [601] * 5


def test_capped_holdout_finds_its_last_row(spark):
    """Sparse file positions; the cap falls at any place among the eligible rows."""
    from tallyho.operators.splits import holdout, nth_smallest

    places = [k * k * 1000 - 5 for k in range(60)]
    df = spark.createDataFrame([(k % 3, p) for k, p in enumerate(places)], "user_id int, line_no bigint")
    for n in (1, 7, 59):
        assert nth_smallest(df, "line_no", n) == places[n - 1]
    assert nth_smallest(df, "line_no", 60) is None
    test = holdout(df, 2, 4, max_test=5).where("role = 'test'").collect()
    assert sorted(r.line_no for r in test) == places[3:8]
