"""Mix documents so that each source comes near a target share of all words.

Words are added up per source, targets follow from weights, and a source's
repetition rate is its target over its size. Each document is emitted as often
as the rate's whole part says, plus once more with the probability that is
left, drawn from a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import read_table, stored, words
from tallyho.session import cut_lineage

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
# Draws that are compared per source; the one that lands nearest its target counts.
SEEDS = 32


def with_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Sources get the weights in turn, by code point with null last, and share
    the sum of all sizes by weight. No target exceeds ``most`` times its
    source's size; what is cut off is shared again among the others by weight.
    Only this small table is ordered as a whole, never the documents.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = cut_lineage(sources.withColumn("_weight", weight))
    most_words = F.col("source_size") * float(most)
    total, level = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        full = F.col("_weight") * level >= most_words
        rest = sources.agg(
            F.sum(F.when(full, most_words).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).alias("weight"),
        ).first()
        if not rest.weight or (total - rest.taken) / rest.weight <= level:
            break
        level = (total - rest.taken) / rest.weight
    return sources.withColumn("target", F.least(F.col("_weight") * level, most_words)).drop("_weight")


def _extra(seed: Column, rate: Column) -> Column:
    """One more copy with the probability of the rate's fraction."""
    draw = F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 40)) / float(1 << 40)
    return (draw < rate - F.floor(rate)).cast("bigint")


def plan_copies(documents: DataFrame, text: str = "text", weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for each row of ``documents``, which has doc_id, source and text.

    Size is the number of words, 0 for null. Rows with the same id are drawn
    alike. Reruns over the same rows give the same copies.
    """
    sized = stored(documents.select("doc_id", "source", F.size(words(F.col(text))).cast("bigint").alias("size")), "sizes")
    sources = with_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    mixed = sized.join(sources.withColumn("rate", rate).withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    drawn = lambda k: F.sum(F.col("size") * (F.floor("rate") + _extra(F.lit(k), F.col("rate"))))
    misses = mixed.groupBy("source", "target").agg(*[drawn(k).alias(f"_{k}") for k in range(SEEDS)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("target")), F.lit(k).alias("seed")) for k in range(SEEDS)]))
    seeds = misses.select(F.col("source").alias("_source"), nearest["seed"].alias("seed"))
    chosen = mixed.join(seeds, F.col("source").eqNullSafe(F.col("_source")))
    copies = F.floor("rate") + _extra(F.col("seed"), F.col("rate"))
    return chosen.select("doc_id", "source", "size", "source_size", "target", copies.cast("bigint").alias("copies"))


def mix(documents: DataFrame, text: str = "text", weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``documents`` with each row as often as the mix takes it; ids must be unique or their rows alike."""
    copies = plan_copies(documents, text, weights).where("copies > 0").select("doc_id", "copies").distinct()
    repeated = documents.join(copies.withColumnRenamed("copies", "_copies"), "doc_id")
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(documents.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, its source's words and target, and the words that the mix takes."""
    planned = plan_copies(read_table(spark, folder, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
