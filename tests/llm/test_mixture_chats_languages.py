"""Source mixing, chat collapse and language identification. All chats are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from tallyho.llm import chats, languages, mixture
from tallyho.llm.common import read_table


def shared(sizes):
    """Targets by handing the excess out again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    target, full = dict.fromkeys(names, 0.0), set()
    left = float(sum(sizes.values()))
    while left > 1e-9 and len(full) < len(names):
        free = [s for s in names if s not in full]
        unit, left = left / sum(weight[s] for s in free), 0.0
        for s in free:
            target[s] += unit * weight[s]
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                full.add(s)
    return target


@pytest.mark.parametrize("rows", ["odd cases", "table"])
def test_mix_meets_targets(spark, tmp_path, data_dir, rows):
    folder = f"{data_dir}/sf0.1" if rows == "table" else str(tmp_path)
    if rows != "table":
        made = [(i, "w " * (i % 7), [None, "a", "é", "Z", ""][i % 5], 1) for i in range(400)] + [(400, None, "empty", 1), (401, "x " * 5000, "tiny", 1), (401, "x " * 5000, "tiny", 1)]
        spark.createDataFrame(made, "doc_id long, text string, source string, size int").write.parquet(f"{folder}/documents.parquet")
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source").collect()
    got = mixture.source_mix(spark, folder).collect()
    assert len(got) == len(documents)
    source, size = {d.doc_id: d.source for d in documents}, {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in documents}
    sizes = {}
    for d in documents:
        sizes[d.source] = sizes.get(d.source, 0) + size[d.doc_id]
    want, taken = shared(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[s]) and r.target == pytest.approx(want[s])
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
        taken[s] += r.taken
    if rows == "table":
        assert all(abs(taken[s] - want[s]) < 0.03 * want[s] for s in sizes)
        assert {r.doc_id: r.taken for r in mixture.source_mix(spark, folder).collect()} == {r.doc_id: r.taken for r in got}


def test_mix_repeats_rows_and_takes_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b", "x", "more"), (2, "c", "y", None)], "doc_id long, text string, source string, extra string")
    mixed = mixture.mix(df)
    assert mixed.columns == df.columns and mixed.exceptAll(df.unionAll(df).unionAll(df)).count() == 0
    assert mixture.mix(df.limit(0)).count() == 0


def test_only_maximal_conversations_stay(spark):
    logs = {
        1: [("user", "hi")],
        2: [("user", "hi"), ("assistant", "hello")],
        3: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
        4: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
        5: [("assistant", "hello"), ("user", "hi")],
        6: [("user", None), (None, "x")],
        7: [("user", None)],
        8: [("user", "")],
    }
    rows = [(c, k, *t, "clash") for c, turns in logs.items() for k, t in enumerate(turns)]
    df = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string, chat string")
    got = {r.conv_id: r for r in chats.render(chats.maximal(df)).collect()}
    assert {c: r.n_logs for c, r in got.items()} == {3: 2, 5: 1, 6: 1, 8: 1}
    assert got[5].chat == "<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n"
    assert chats.maximal(df.limit(0)).count() == 0


def test_one_id_with_most_turns_is_spread_over_blocks(spark):
    # Made-up turns: id 0 holds most of them, id 1 begins like it, and some have no id.
    long = [(0, k // 3, "user", f"text {k:05}") for k in range(6000)]
    begun = [(1, *t[1:]) for t in long[:2500]]
    other = [(2, *t[1:]) for t in long[:2499]] + [(2, 900, "user", "end")]
    lost = [(None, k, "user", "no id") for k in range(50)]
    df = spark.createDataFrame(long + begun + other + lost, "conv_id long, turn long, role string, text string").repartition(8)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        by_turn = chats.prefixes(df.where("conv_id is not null"))
        blocks = by_turn.where("conv_id = 0").groupBy("block").count().collect()
        got = {r.conv_id: r for r in chats.maximal(df).collect()}
    finally:
        spark.conf.unset(coalesce)
    assert len(blocks) > 2 and sum(r["count"] for r in blocks) == 6000
    assert {c: (r.n_turns, r.n_logs) for c, r in got.items()} == {0: (6000, 1), 2: (2500, 1)}
    assert [t.text for t in got[0].turns] == [t[3] for t in long]


def test_stored_conversations_against_plain_prefixes(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    logs = {}
    for r in read_table(spark, folder, "conversations").collect():
        logs.setdefault(r.conv_id, set()).add((r.turn, r.role, r.text))
    plain = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in logs.items()}
    begun = {p[:k] for p in plain.values() for k in range(len(p))}
    want = {min(c for c in plain if plain[c] == p) for p in set(plain.values()) - begun}
    assert {r.conv_id for r in chats.formatted_chats(spark, folder).collect()} == want


def test_languages_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = languages.document_languages(spark, folder).join(read_table(spark, folder, "documents"), "doc_id").cache()
    right = got.where("held_out and lang is not null and n_chars >= 40").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert got.where("score < 0 or score > 1").count() == 0


def test_texts_without_letters_have_no_language(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- \n"), (4, "x" * 300_000), (5, "é")], "doc_id long, text string")
    prototypes = languages.learn(spark.createDataFrame([("the cat", "en"), ("é è x", "fr"), (None, "de"), ("a", None)], "text string, lang string"))
    assert set(prototypes) == {"en", "fr"}
    assert {r.doc_id for r in languages.predict(df, prototypes).where("lang_pred = 'und'").collect()} == {1, 2, 3}
    assert languages.predict(df, {}).where("lang_pred = 'und' and score = 0").count() == 5
