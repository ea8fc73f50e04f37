"""Totals per pair of users, added up in cells where the pairs are many."""

from __future__ import annotations

import pytest

from tallyho.operators import graph


@pytest.fixture()
def ratings(spark):
    # Made-up ratings: 40 users and 12 items, some rated twice or with the same stars again.
    rows = [(u, i, float((u * i) % 5 + 1)) for u in range(1, 41) for i in range(1, 13) if (u + i) % 3]
    rows += [(u, 1, 5.0) for u in (1, 2, 2, 2, 7)] + [(3, None, 5.0), (None, 1, 5.0), (4, 2, None)]
    return spark.createDataFrame(
        [(*row, n) for n, row in enumerate(rows)], "user_id bigint, item_id bigint, rating double, line_no bigint"
    )


def test_a_dense_graph_is_thinned_out_and_keeps_its_components(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_AT_ONCE", 50)
    clique = [(a, b) for a in range(1, 31) for b in range(a + 1, 31)]
    path = [(n + 1, n) for n in range(100, 140)]
    edges = spark.createDataFrame([*clique, *path, (7, 7), (None, 5)], "src bigint, dst bigint").repartition(2)
    thin = graph.thinned(edges)
    assert thin.count() <= 2 * (29 + 40)
    got = {tuple(row) for row in graph.connected_components(thin).collect()}
    assert got == {(n, 1) for n in range(1, 31)} | {(n, 100) for n in range(100, 141)}
