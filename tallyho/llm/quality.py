"""Quality rules and an n-gram likelihood ratio that keep or reject every document.

Two multinomials over hashed runs of one and two words are counted: one over
documents labelled good, one over the whole corpus. A document's score is the
mean log ratio of its runs, so its length does not matter. Documents under the
threshold, very short ones and very repetitive ones are rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read_table, words

# The ratios are part of the scoring expression, so their number is small and fixed.
NGRAM_BUCKETS = 1 << 14
# Runs with the corpus's own shares that are added to those of good documents.
# With few labels they outweigh chance, and all scores stay near 0.
SMOOTHING = 1 << 17
THRESHOLD = -0.08
# Labelled good documents that the trusted multinomial is fitted on, at most.
TRUSTED_MOST = 50_000
WINDOW = 3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bucket(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(NGRAM_BUCKETS)).cast("int")


def _repeat_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words that lie in a window of three found elsewhere in the text too.

    Each window's hash gives its low bits to the window's position, so that
    sorting plain numbers brings equal windows together; among neighbours that
    agree in the other bits, the whole hashes decide.
    """
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ceil(F.log2(F.size("_words") + 2)).cast("int")) - 1
    window = lambda w, k: F.xxhash64(w, F.get("_words", k + 1), F.get("_words", k + 2))
    whole = F.slice(F.transform("_words", window), F.lit(1), F.greatest(F.size("_words") - WINDOW + 1, F.lit(0)))
    out = df.withColumn("_hashes", whole).withColumn("_low", low)
    packed = F.transform("_hashes", lambda h, k: (h - F.pmod(h, F.col("_low") + 1)) + k)
    out = out.withColumn("_sorted", F.sort_array(packed))
    follower = lambda k: F.get("_sorted", k + 1)
    near = F.filter(
        F.transform("_sorted", lambda x, k: F.when(x.bitwiseXOR(follower(k)) <= F.col("_low"), k)),
        lambda k: k.isNotNull(),
    )
    place = lambda k: F.get("_sorted", k).bitwiseAND(F.col("_low")).cast("int")
    equal = F.filter(near, lambda k: F.get("_hashes", place(k)) == F.get("_hashes", place(k + 1)))
    places = F.flatten(F.transform(equal, lambda k: F.array(place(k), place(k + 1))))
    out = out.withColumn("_places", F.sort_array(F.array_distinct(places)))
    new = lambda p, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), p - F.get("_places", k - 1)))
    total = F.aggregate(F.transform("_places", new), F.lit(0), lambda done, n: done + n)
    return out.withColumn("n_repeat_words", total.cast("bigint")).drop("_hashes", "_low", "_sorted", "_places")


def with_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the text's words as ``_words`` and the counts named in MEASURES, all 0 for null and empty texts."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = df.drop(*MEASURES).withColumns({"_words": words(F.col(text)), "_lines": lines})
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_symbols": F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", "")).cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        }
    )
    return _repeat_words(out.drop("_lines"))


def log_ratios(documents: DataFrame, labels: DataFrame, text: str = "text") -> list[float]:
    """Per bucket, the log of its share in good documents over its share in all documents.

    All documents are counted. If there are more than TRUSTED_MOST good ones,
    those with the smallest hashed ids stand for them. The fewer there are, the
    nearer all ratios are to 0; without any, the score rejects nothing.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    trusted = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_MOST).withColumn("_good", F.lit(1))
    marked = documents.select("doc_id", words(F.col(text)).alias("_words")).join(F.broadcast(trusted), "doc_id", "left")
    one = F.transform("_words", lambda w: _bucket(w))
    two = F.transform("_words", lambda w, k: _bucket(w, F.get("_words", k + 1)))
    runs = marked.select(F.explode(F.concat(one, two)).alias("bucket"), "_good")
    counts = runs.groupBy("bucket").agg(F.count(F.lit(1)).alias("everywhere"), F.count("_good").alias("good"))
    rows = {r.bucket: r for r in counts.collect()}
    n_good, n_all = (sum(r[c] for r in rows.values()) for c in ("good", "everywhere"))
    ratio = lambda r: math.log((r["good"] * n_all / r["everywhere"] + SMOOTHING) / (n_good + SMOOTHING))
    return [round(ratio(rows[k]), 3) if k in rows else 0.0 for k in range(NGRAM_BUCKETS)]


def with_score(df: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``score``, the mean ratio of the runs in ``_words``; 0 for documents without words."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    ratio = lambda w, k: F.get(table, _bucket(w)) + F.get(table, _bucket(w, F.get("_words", k + 1)))
    total = F.aggregate(F.transform("_words", ratio), F.lit(0.0), lambda done, x: done + x)
    return df.withColumn("score", F.when(F.size("_words") > 0, total / (2 * F.size("_words"))).otherwise(0.0))


def judge(documents: DataFrame, labels: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Every document with its measures, ``score``, ``base_failed`` and ``kept``.

    ``base_failed`` holds for fewer than 50 words or when more than half of the
    words are repeated; such documents and those scoring under ``threshold``
    are not kept. Columns of those names are replaced. Repeated rows stay.
    """
    measured = with_score(with_measures(documents, text), log_ratios(documents, labels, text)).drop("_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = judge(documents, read_table(spark, folder, "labels"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "score")
