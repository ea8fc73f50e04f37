"""Document groups against all pairs compared one by one."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyho.llm import shingles, similar_documents
from tallyho.llm.common import read_table
from tallyho.llm.count_tree import CountTree, group_counts, large_may_share, odd_groups_of_large


def plain_groups(texts, width, percent):
    """All texts that share a shingle are compared."""
    sets = {}
    for i, t in texts.items():
        w = [x.translate({k: k + 32 for k in range(65, 91)}) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    parent, by = {i: i for i in texts}, {}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in sets.items():
        for x in s:
            by.setdefault(x, []).append(i)
    seen = set()
    for together in by.values():
        for k, a in enumerate(together):
            for b in together[:k]:
                if (a, b) not in seen:
                    seen.add((a, b))
                    n = len(sets[a] & sets[b])
                    if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
                        x, y = sorted((root(a), root(b)))
                        parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


def edited(words, rng, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def made_texts():
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    texts = [None, "", "one", "ONE", "one two", "one\ttwo ", "a b c d", "a b c d e"]
    texts += [edited(base, rng, rng.randrange(14)) for _ in range(150)]
    texts += [" ".join(base[:200]) + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(300)) for _ in range(40)]
    texts += [" ".join(f"x{rng.randrange(30)}" for _ in range(rng.randrange(3, 9))) for _ in range(100)]
    return texts + texts[20:40] + ["long " * 50000]


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_groups_of_made_texts(spark, width, percent, monkeypatch):
    monkeypatch.setattr(similar_documents, "BLOCK", 16)
    texts = dict(enumerate(made_texts()))
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component_id int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.group_similar(df, width, percent).collect()}
    assert got == plain_groups(texts, width, percent)


def test_groups_of_stored_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_documents(spark, folder).collect()}
    assert got == plain_groups(texts, 4, 85)


def test_no_documents(spark):
    assert similar_documents.group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_word_hashes_do_not_depend_on_chunks(monkeypatch):
    texts = pa.array(["Ab  cd\tab", None, "", " x", "ab", "q\n", "é  É a b c d e" * 40])
    words, firsts = shingles.word_hashes(texts)
    assert list(np.diff(firsts)[:6]) == [3, 0, 0, 1, 1, 1] and words[0] == words[2] == words[4]
    for chunk in (1, 5, 64):
        monkeypatch.setattr(shingles, "CHUNK", chunk)
        again, at = shingles.word_hashes(texts)
        assert (again == words).all() and (at == firsts).all()


def test_tree_finds_all_pairs_that_counts_allow():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 400, rng.integers(1, 300)).astype(np.uint64)) for _ in range(150)]
    points = np.stack([group_counts(s) for s in sets]).astype(np.int64)
    x, y = CountTree(points).pairs(CountTree(points), 60)
    shared, sizes = np.minimum(points[:, None], points[None]).sum(axis=2), points.sum(axis=1)
    want = np.argwhere(100 * shared >= 60 * (sizes[:, None] + sizes[None] - shared))
    assert sorted(zip(x.tolist(), y.tolist())) == [tuple(p) for p in want.tolist()]


def test_large_sets_are_told_apart_by_odd_groups():
    numbers = np.random.default_rng(5)
    for n, m in [(3000, 3000), (4090, 4100), (9000, 8000), (2000, 2100)]:
        for shared in (0, min(n, m) // 2, min(n, m) * 95 // 100, min(n, m)):
            hashes = numbers.integers(0, 1 << 63, n + m - shared, dtype=np.uint64)
            a, b = hashes[:n], hashes[n - shared :]
            may = large_may_share(odd_groups_of_large(a), odd_groups_of_large(b), n, m, 85)
            if 100 * shared >= 85 * (n + m - shared):
                assert may
            elif min(n, m) > 2048 and 2 * shared <= min(n, m):
                assert not may
