"""Quality measures against a plain count, and the verdicts on labelled documents."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tallyho.llm.common import read_table
from tallyho.llm.quality import judge, quality_verdicts

TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "a b c a b c",
    "a a a a a",
    "x\ny\nx\n\n x\n \nx",
    "# | <b> *$%& é\x0bñ\x85z",
    "the cat sat on the mat and the cat sat down the cat sat",
    " ".join(f"w{i % 700}" for i in range(3000)),
    " ".join(f"w{i * i}" for i in range(3000)),
]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def check(rows, texts):
    for r in rows:
        want = measured(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_measures_of_odd_texts(spark, tmp_path):
    made = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], 8)]
    spark.createDataFrame(made, "doc_id long, text string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality long").write.parquet(f"{tmp_path}/labels.parquet")
    rows = quality_verdicts(spark, str(tmp_path)).collect()
    assert len(rows) == len(made)
    check(rows, dict(enumerate(TEXTS)))


def test_verdicts_keep_good_documents_and_reject_most_bad_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    verdicts = quality_verdicts(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").cache()
    long = verdicts.where("n_words >= 50").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in long.collect()}
    assert kept[1] > 0.998 and kept[0] < 0.1
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").where("doc_id < 400").collect()}
    check(verdicts.where("doc_id < 400").collect(), texts)


def test_few_labels_reject_no_ordinary_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    good = labels.where("quality = 1")
    few = spark.createDataFrame(good.orderBy("doc_id").limit(10).collect(), labels.schema)
    ids = {r.doc_id for r in good.collect()}
    verdicts = judge(documents, few).select("doc_id", "base_failed", "kept").collect()
    kept = [r.kept for r in verdicts if r.doc_id in ids and not r.base_failed]
    assert sum(kept) > 0.98 * len(kept) > 0
