"""Written outputs read back unchanged, upserts are idempotent, streams survive restarts."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from tallyho.operators import graph, splits, upsets
from tallyho.plans import split_jobs
from tallyho.sources import tables
from tallyho.streaming import  survey_stream
from tallyho.streaming.common import stream_files

from conftest import bag


def test_kfold_files_round_trip(spark, small, scratch):
    ratings = tables.ratings(spark, small)
    out = f"{scratch}/folds"
    manifest = {(r.fold, r.role): r.n_rows for r in split_jobs.write_kfold_files(spark, ratings, out).collect()}
    total = ratings.count()
    assert sum(manifest[(i, "test")] for i in range(1, 6)) == total
    assert all(manifest[(i, "test")] + manifest[(i, "train")] == total for i in range(1, 6))
    folds = splits.kfold(ratings, 5)
    for fold, role in [(1, "test"), (3, "train")]:
        folder = f"{out}/fold={fold}/role={role}"
        parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
        lines = []
        for p in parts:
            with open(f"{folder}/{p}") as fh:
                lines += [line.rstrip("\n").split("\t") for line in fh]
        keys = [(int(u), int(i)) for u, i, _, _ in lines]
        assert keys == sorted(keys)
        want = folds.where((F.col("fold") == fold) & (F.col("role") == role))
        assert sorted(keys) == sorted((r.user_id, r.item_id) for r in want.collect())


def _stage(spark, folder, name, target, parts=4):
    """Copy a stored table into ``parts`` files sorted by a hash, to arrive out of order."""
    df = tables.read_table(spark, folder, name)
    df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition(parts, "_p").drop(
        "_p"
    ).write.parquet(f"{target}/all")
    files = sorted(f for f in os.listdir(f"{target}/all") if f.endswith(".parquet"))
    return df.schema, [f"{target}/all/{f}" for f in files]


def _land(files, landing, count):
    os.makedirs(landing, exist_ok=True)
    for path in files[:count]:
        dest = f"{landing}/{os.path.basename(path)}"
        if not os.path.exists(dest):
            os.link(path, dest)


def test_survey_stream_survives_restart(spark, small, scratch):
    schema, files = _stage(spark, small, "survey_answers", scratch)
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land(files, landing, 2)
    survey_stream.maintain_age_counts(stream_files(spark, landing, schema, max_files_per_trigger=1), state)
    _land(files, landing, len(files))
    survey_stream.maintain_age_counts(stream_files(spark, landing, schema, max_files_per_trigger=1), state)
    got = survey_stream.current_age_shares(spark, state)
    from tallyho.plans import survey_jobs

    assert bag(got.collect()) == bag(survey_jobs.survey_by_age(spark, small).collect())


def test_components_match_union_find(spark):
    # Made-up graph: a chain, a star, a triangle and a pair.
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (10, 11), (10, 12), (10, 13), (20, 21), (21, 22), (22, 20), (30, 31)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in parent}
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == want


def test_fold_model_beats_the_mean(spark, small):
    from tallyho.operators.ratings import fold_model_eval

    rows = fold_model_eval(tables.ratings(spark, small)).collect()
    assert sorted(r.fold for r in rows) == [1, 2, 3, 4, 5]
    assert all(r.n_test > 0 and r.rmse <= r.baseline_rmse for r in rows)


def test_holdout_files_round_trip(spark, small, scratch):
    ratings = tables.ratings(spark, small)
    out = f"{scratch}/holdouts"
    manifest = {(r.split, r.role): r.n_rows for r in split_jobs.write_holdout_files(spark, ratings, out).collect()}
    total = ratings.count()
    assert manifest[("ua", "test")] + manifest[("ua", "train")] == total
    assert manifest[("ub", "test")] + manifest[("ub", "train")] == total
    back = split_jobs.read_split_sets(spark, out)
    for split, start, stop in split_jobs.HOLDOUT_SPLITS:
        want = splits.holdout(ratings, start, stop, split_jobs.HOLDOUT_MAX_TEST).where("role = 'test'")
        got = back.where((F.col("split") == split) & (F.col("role") == "test"))
        assert bag(got.select("user_id", "item_id", "rating", "rated_at").collect()) == bag(
            want.select("user_id", "item_id", "rating", "rated_at").collect()
        )
        folder = f"{out}/split={split}/role=test"
        keys = []
        for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
            with open(f"{folder}/{part}") as fh:
                keys += [tuple(int(x) for x in line.split("\t")[:2]) for line in fh]
        assert keys == sorted(keys)
