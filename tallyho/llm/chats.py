"""Collapse logged chat snapshots and render the conversations that remain.

Chat logs often hold a conversation again after each turn. A hash over the
turns so far tells when one log is the beginning of a longer one; only the
longest stay and are written out in a chat template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import read_table, stored

TEMPLATE = ("<|im_start|>", "\n", "<|im_end|>\n")


PLACES = ("turn", "role", "text")
# Prefix hashes are two numbers below this one, so that a block's sums stay in range.
MODULUS = 1 << 40


def gather(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, n_turns and its turns in order.

    Turns sort by number, then role and text; null numbers come first. Repeated
    rows of one conversation count once.
    """
    ordered = F.sort_array(F.collect_set(F.struct(*PLACES)))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).withColumn("n_turns", F.size("turns"))


def _with_sums_before(blocks: DataFrame, *columns: str) -> DataFrame:
    """Replace each column by its sum over the conversation's earlier blocks."""
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumns({c: F.coalesce(F.sum(c).over(before), F.lit(0)) for c in columns})


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, block, n_turns, a, b, is_last): for each turn, a hash of all turns up to it.

    The hash adds up one number per turn that depends on place, role and text.
    Turns are sorted over all tasks and summed up in blocks, one per task that
    sorted them, so that a conversation of any length is spread.
    """
    keys = ["conv_id", *PLACES]
    unset = [F.col(c).isNull() for c in ("role", "text")]
    own = {"a": F.xxhash64("role", "text", *unset), "b": F.xxhash64(*unset, "text", "role")}
    ordered = turns.select(keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Row numbers hold the task in their upper bits and count up by one within it.
    numbered = ordered.select("conv_id", F.monotonically_increasing_id().alias("row"), *[h.alias(c) for c, h in own.items()])
    rows = stored(numbered.withColumn("block", F.shiftright("row", 33)), "turns")

    blocks = rows.groupBy("conv_id", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("before"))
    place = F.col("row") - F.col("first") + F.col("before") + 1
    placed = rows.join(_with_sums_before(blocks, "before"), ["conv_id", "block"]).withColumn("n_turns", place)
    hashed = placed.select("conv_id", "block", "n_turns", *[F.pmod(F.xxhash64("n_turns", c), F.lit(MODULUS)).alias(c) for c in own])
    within = Window.partitionBy("conv_id", "block").orderBy("n_turns").rowsBetween(Window.unboundedPreceding, 0)
    summed = stored(hashed.withColumns({c: F.sum(c).over(within) for c in own}), "turn-sums")

    totals = summed.groupBy("conv_id", "block").agg(F.max("n_turns").alias("end"), *[F.pmod(F.max(c), F.lit(MODULUS)).alias(f"{c}_before") for c in own])
    ends = totals.withColumn("end", F.max("end").over(Window.partitionBy("conv_id")))
    whole = summed.join(_with_sums_before(ends, "a_before", "b_before"), ["conv_id", "block"])
    sums = [F.pmod(F.col(c) + F.col(f"{c}_before"), F.lit(MODULUS)).alias(c) for c in own]
    return whole.select("conv_id", "block", "n_turns", *sums, (F.col("n_turns") == F.col("end")).alias("is_last"))


def maximal(turns: DataFrame) -> DataFrame:
    """The conversations that no longer one begins with, and how many logs each stands for.

    Of equal conversations the one with the smallest id stays; ``n_logs`` counts
    them. Turns without a conv_id belong to no conversation and are left out.
    Only conversations that stay are gathered into one row each.
    """
    known = turns.where(F.col("conv_id").isNotNull())
    hashed = stored(prefixes(known), "prefixes")
    key = ["n_turns", "a", "b"]
    first = hashed.where("is_last").groupBy(key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logs"))
    longer = hashed.where("not is_last").select(key).distinct()
    kept = stored(first.join(longer, key, "left_anti").select("conv_id", "n_logs"), "maximal")
    return gather(known.join(kept.select("conv_id"), "conv_id", "left_semi")).join(kept, "conv_id")


def render(conversations: DataFrame) -> DataFrame:
    """Add ``chat``, the turns in the template; a null role reads as user, a null text as empty."""
    begin, middle, end = TEMPLATE
    line = lambda t: F.concat(F.lit(begin), F.coalesce(t["role"], F.lit("user")), F.lit(middle), F.coalesce(t["text"], F.lit("")), F.lit(end))
    return conversations.withColumn("chat", F.array_join(F.transform("turns", line), ""))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation, rendered."""
    turns = read_table(spark, folder, "conversations")
    return render(maximal(turns)).select("conv_id", "n_turns", "n_logs", "chat")
