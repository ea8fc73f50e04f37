"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become tokens in which numbers, names and units turn into typed
placeholders. Windows of tokens that a document shares with a benchmark item
are lined up. Windows that agree word for word always count; for the others,
the values behind the placeholders must match one to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read_table, stored, with_possible_keys

WINDOW = 8
# Share of an item's windows that must be in a document.
COVERED = 0.5
NAME = "\x01"
NUMBER, NAMED, UNIT = "\x02number", "\x02name", "\x02unit"
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons gram grams kilogram kilograms ounce ounces "
    "pound pounds ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks month months "
    "year years percent dollar dollars cent cents euro euros meter meters metre metres kilometer kilometers degrees"
).split()


def tokens(text: Column) -> Column:
    """The text's words and numbers in lower case; a name begins with a mark.

    A name is a capitalised word that follows a word, a comma or a semicolon,
    so that sentences may begin in capitals.
    """
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"\p{Lu}(?<=[\p{L}\p{N},;] .)(?=\p{Ll})", NAME + "$0")
    return F.array_remove(F.split(F.lower(marked), rf"[^\p{{L}}\p{{N}}{NAME}]+"), "")


def canonical(words: str) -> Column:
    """The tokens with placeholders; a unit counts as one only behind a number."""
    is_number = lambda t: (t >= "0") & (t < ":")
    kind = lambda t, k: (
        F.when(is_number(t), NUMBER)
        .when(t < "\x02", NAMED)
        .when((k > 0) & is_number(F.get(words, k - 1)) & t.isin(*UNITS), UNIT)
        .otherwise(t)
    )
    return F.transform(words, kind)


def plain(words: str) -> Column:
    """The tokens without the marks of names."""
    return F.transform(words, lambda t: F.when(t < "\x02", F.substring(t, 2, 1 << 30)).otherwise(t))


def _window(kinds: str, k: Column, size: int = WINDOW) -> Column:
    return F.xxhash64(*[F.get(kinds, k + i) for i in range(size)])


def _places(kinds: str, size: int = WINDOW) -> Column:
    last = F.size(kinds) - size
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def _split(texts: DataFrame, key: str) -> DataFrame:
    """(key, _tokens, _kinds, _plain): the tokens as they are, with placeholders, and without marks."""
    split = texts.select(key, tokens(F.col("text")).alias("_tokens"))
    return split.withColumns({"_kinds": canonical("_tokens"), "_plain": plain("_tokens")})


def windows(texts: DataFrame, key: str) -> DataFrame:
    """(key, place, template, exact, values, window): each window's hashes and the values behind its placeholders.

    ``template`` is the hash with placeholders, ``exact`` the one of the plain
    tokens. ``window`` is either of them, in a row each where they differ.
    """
    split = _split(texts, key)
    part = lambda column, k: F.slice(column, k + 1, WINDOW)
    held = lambda k: F.filter(F.zip_with(part("_kinds", k), part("_tokens", k), lambda kind, t: F.when(kind.startswith("\x02"), t)), lambda t: t.isNotNull())
    each = lambda k: F.struct(
        k.alias("place"), _window("_kinds", k).alias("template"), _window("_plain", k).alias("exact"), held(k).alias("values")
    )
    # Only finished windows are exploded, so that no row carries a whole text
    # along, and straight from the expression: of a column, Spark would filter
    # out empty arrays first and compute each one twice.
    found = split.select(key, F.explode(F.transform(_places("_kinds"), each)).alias("w"))
    hashes = F.array_distinct(F.array("w.template", "w.exact"))
    return found.select(key, "w.place", "w.template", "w.exact", "w.values", F.explode(hashes).alias("window"))


def _short_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """(doc_id, item_id) for each item of fewer than WINDOW tokens that is in a document; None without such items."""
    split = lambda texts, key: texts.select(key, tokens(F.col("text")).alias("_tokens")).select(key, plain("_tokens").alias("_plain"))
    # Missing tokens leave a hash as it is, so this one covers just the item's own.
    whole = split(benchmark, "item_id").select("item_id", F.size("_plain").alias("size"), _window("_plain", F.lit(0)).alias("window"))
    short = stored(whole.where(F.col("size").between(1, WINDOW - 1)), "short-items")
    sizes = sorted(r["size"] for r in short.select("size").distinct().collect())
    if not sizes:
        return None
    runs_of = lambda n: F.transform(_places("_plain", n), lambda k: _window("_plain", k, n))
    runs = F.concat(*[runs_of(n) for n in sizes])
    some = with_possible_keys(split(documents, "doc_id").select("doc_id", F.explode(F.array_distinct(runs)).alias("window")), "window", short)
    return some.join(short, "window").select("doc_id", "item_id").distinct()


def find_items(documents: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """(doc_id, item_id, n_windows, share, same_values) for each benchmark item found in a document.

    An item is found where at least ``covered`` of its windows lie in the
    document, each counted once. Windows that agree only with placeholders count if
    each placeholder's value in the item always meets the same value in the
    document and the other way round; windows with the same words, in capitals
    or not, always count. ``same_values`` tells that no value differs. An item with
    fewer than WINDOW tokens counts as one window and is found word for word
    only, as so few words with placeholders would fit unrelated texts. Items
    without tokens are never found. Both tables' other columns are ignored.
    """
    items = stored(windows(benchmark.select("item_id", "text").distinct(), "item_id"), "item-windows")
    hashes = F.concat(*[F.transform(_places("_kinds"), each) for each in (lambda k: _window("_kinds", k), lambda k: _window("_plain", k))])
    some = with_possible_keys(_split(documents, "doc_id").select("doc_id", F.explode(F.array_distinct(hashes)).alias("window")), "window", items)
    suspects = stored(some.join(items.select("window").distinct(), "window", "left_semi").select("doc_id").distinct(), "suspects")
    texts = with_possible_keys(documents.select("doc_id", "text"), "doc_id", suspects).join(suspects, "doc_id", "left_semi")

    theirs = items.select("item_id", "window", *[F.col(c).alias(f"item_{c}") for c in ("place", "template", "exact", "values")])
    met = windows(texts, "doc_id").join(theirs, "window").withColumn("shift", F.col("place") - F.col("item_place"))
    zipped = F.arrays_zip(F.col("item_values").alias("item"), F.col("values").alias("doc"))
    pairs = F.array_distinct(F.flatten(F.collect_set(F.when(F.col("template") == F.col("item_template"), zipped))))
    exact = F.when(F.col("exact") == F.col("item_exact"), F.col("item_place"))
    places = [F.collect_set("item_place").alias("all"), F.collect_set(exact).alias("exact")]
    lined = met.groupBy("doc_id", "item_id", "shift").agg(*places, pairs.alias("pairs"))
    values = lambda side: F.size(F.array_distinct(F.transform("pairs", lambda p: p[side])))
    steady = (values("item") == F.size("pairs")) & (values("doc") == F.size("pairs"))
    # A window counts once, however often the document repeats it.
    same = F.forall("pairs", lambda p: p["item"] == p["doc"]).alias("same")
    each = lined.select("doc_id", "item_id", same, F.explode(F.when(steady, F.col("all")).otherwise(F.col("exact"))).alias("place"))
    once = each.groupBy("doc_id", "item_id", "place").agg(F.min("same").alias("same"))
    best = once.groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n_windows"), F.min("same").alias("same_values"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("place").alias("_size"))
    shares = best.join(sizes, "item_id").withColumn("share", F.col("n_windows") / F.col("_size"))
    found = shares.where(F.col("share") >= covered).select("doc_id", "item_id", "n_windows", "share", "same_values")
    short = _short_items(documents, benchmark)
    if short is None:
        return found
    return found.unionByName(short.withColumns({"n_windows": F.lit(1).cast("bigint"), "share": F.lit(1.0), "same_values": F.lit(True)}))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
