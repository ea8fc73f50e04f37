"""Repair of logged conversations: which turns to keep, relabel, delete or add so that roles alternate.

A conversation is valid when it is empty, or when user and assistant take turns
from a user's turn to an assistant's, with system turns only before a user's.
Every turn has a role and at most one fault, which make its symbol. The
cheapest edits are found backwards over the symbols: equal consecutive ones
form a run, and a run is passed in one go by the binary powers of its
min-plus transition.

One task takes the symbols of a conversation, a few bytes a turn like the audit
it returns, but never its texts. Those stay spread over all tasks until the
edits are applied, and are hashed as they stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice, pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import stored

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED = 3
BLANK = r"^[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
IMPOSSIBLE = 1 << 60

# States: nothing yet, after system, after user, after assistant. A role leads from
# a state to the next one; roles that may not follow are left out.
STATES = range(4)
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"s": 1, "u": 2}]
# The role that an added or relabelled turn takes in each state.
ROLE = ["user", "user", "assistant", "user"]
ENDS = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]
Edit = tuple[str, int]
# Turns with the same number are ordered by so many characters of role and text, then by a hash.
SHOWN = 64
# Place of turns added at the end of a conversation.
AFTER_ALL = (1 << 63) - 1
REPAIR = "cost bigint, illegal bigint, paths array<string>, ending string"


def edits(symbol: str, state: int, after: Costs) -> Iterator[tuple[str, int, int]]:
    """Ways to pass one turn: (edit, next state, cost with all that follows)."""
    role, fault = symbol
    yield "D", state, DELETE + after[state]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if role in NEXT[state]:
            to = NEXT[state][role]
            yield "K", to, KEEP + extra + after[to]
        to = NEXT[state][ROLE[state][0]]
        yield "R", to, REROLE + extra + after[to]


@lru_cache(maxsize=1 << 16)
def one_turn(symbol: str, after: Costs) -> tuple[Costs, tuple[Edit, ...]]:
    """Least costs before a turn in each state, and the edit to choose there with its next state.

    Of equally cheap edits the first in the alphabet is chosen. Costs are
    relative to the lowest, which keeps their number small.
    """
    costs = [min(c for _, _, c in edits(symbol, s, after)) for s in STATES]
    for _ in STATES:
        costs = [min(c, INSERT + costs[NEXT[s][ROLE[s][0]]]) for s, c in enumerate(costs)]
    chosen = []
    for s in STATES:
        to = NEXT[s][ROLE[s][0]]
        ways = [*edits(symbol, s, after), ("I", to, INSERT + costs[to])]
        chosen.append(min((edit, to) for edit, to, c in ways if c == costs[s]))
    return tuple(costs), tuple(chosen)


def product(first: tuple[Costs, ...], second: tuple[Costs, ...]) -> tuple[Costs, ...]:
    """Least costs of two stretches in a row, from each state to each state."""
    return tuple(tuple(min(IMPOSSIBLE, *[first[s][m] + second[m][t] for m in STATES]) for t in STATES) for s in STATES)


@lru_cache(maxsize=1 << 12)
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """The transition of 2**k equal turns."""
    if k:
        return product(power(symbol, k - 1), power(symbol, k - 1))
    to = [one_turn(symbol, tuple(0 if s == t else IMPOSSIBLE for s in STATES))[0] for t in STATES]
    return tuple(tuple(min(to[t][s], IMPOSSIBLE) for t in STATES) for s in STATES)


def before(symbol: str, length: int, after: Costs) -> Costs:
    """Least costs in each state before a run of equal turns, given those after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            after = tuple(min(c + a for c, a in zip(row, after, strict=True)) for row in power(symbol, k))
    return after


def cheapest(symbols: Sequence[str]) -> tuple[int, list[str]]:
    """The least cost of a repair, and the edits of each turn followed by those after the last turn.

    A turn's edits are an "I" for each turn added before it, then its own.
    Added and relabelled turns have the initial of their role behind: "IuRa"
    adds a user's turn and makes this one the assistant's. Of equally cheap
    repairs the one whose edits come first in the alphabet is chosen.
    """
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    borders = [ENDS]
    for symbol, length in reversed(runs):
        borders.append(before(symbol, length, borders[-1]))
    state, path = 0, []
    for (symbol, length), after in zip(runs, borders[-2::-1], strict=True):
        choices = []
        for _ in range(length):
            lowest = min(after)
            after, chosen = one_turn(symbol, tuple(c - lowest for c in after))
            choices.append(chosen)
        for chosen in reversed(choices):
            own, edit = "", "I"
            while edit == "I":
                edit, to = chosen[state]
                own += edit + ROLE[state][0] if edit in "IR" else edit
                state = to
            path.append(own)
    return borders[-1][0], [*path, ("", "IuIa", "Ia", "")[state]]


def repairs(pieces: pd.Series) -> pd.DataFrame:
    """Repair conversations given as consecutive pieces of symbols, and count neighbours out of turn."""
    found = []
    for conversation in pieces:
        symbols = [text[k : k + 2] for text in conversation for k in range(0, len(text), 2)]
        cost, path = cheapest(symbols)
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in pairwise(symbols))
        turns = iter(path)
        parts = ["".join(f"{own} " for own in islice(turns, len(text) // 2)) for text in conversation]
        found.append((cost, illegal, parts, path[-1]))
    return pd.DataFrame(found, columns=["cost", "illegal", "paths", "ending"])


def numbered(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text, said, place) in the order of their conversations.

    ``place`` rises over all partitions, nulls first. A conversation that
    holds many turns spreads over several partitions, equal rows included.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), said.alias("said"), F.monotonically_increasing_id().alias("row"))
    shown = [F.substring(c, 1, SHOWN) for c in ("role", "text")]
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), *shown, "said", "row"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(placed.drop("row").withColumn("place", F.monotonically_increasing_id()), "turns")


def own_fault(text: Column) -> Column:
    """b for a blank text, t for one without a closing mark at its end, - for none of these."""
    return F.when(text.rlike(BLANK), "b").when(~text.rlike(FINISHED), "t").otherwise("-")


def with_symbols(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, symbol) of numbered turns: the role's initial and the first fault, d for a repeated turn."""
    short = turns.select("conv_id", "place", "turn", F.substring("role", 1, 1).alias("initial"), "said", own_fault(F.col("text")).alias("fault"))
    told = short.where("fault != 'b'").groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    again = stored(told.where("n > 1").select(F.col("conv_id").alias("where"), F.col("said").alias("what"), "first"), "repeated-turns")
    same = F.col("conv_id").eqNullSafe(F.col("where")) & (F.col("said") == F.col("what"))
    fault = F.when(F.col("place") > F.col("first"), "d").otherwise(F.col("fault"))
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    return short.join(again, same, "left").select("conv_id", "place", "turn", F.concat(initial, fault).alias("symbol"))


def find_edits(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits of numbered turns.

    Returns the conversations (conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit), and the edits (conv_id, place, edits) of each turn,
    with those after the last turn in a row of their own.
    """
    symbols = stored(with_symbols(turns), "symbols")
    counts = [F.count_if(F.substring("symbol", 2, 1) == k).alias(name) for k, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counted = symbols.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"), *counts)

    # The turns of a conversation follow one another in place within a partition.
    in_order = F.sort_array(F.collect_list(F.struct("place", "symbol")))["symbol"]
    pieces = symbols.groupBy("conv_id", F.shiftright("place", 33).alias("partition"))
    pieces = pieces.agg(F.min("place").alias("start"), F.array_join(in_order, "").alias("symbols"))
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "symbols"))).alias("pieces"))
    solve = F.pandas_udf(repairs, REPAIR)
    solved = stored(whole.select("conv_id", "pieces.start", solve("pieces.symbols").alias("found")).select("conv_id", "start", "found.*"), "repairs")

    letters = F.regexp_replace(F.concat(F.array_join("paths", ""), "ending"), "[^A-Z]", "")
    audits = solved.select(F.col("conv_id").alias("id"), "illegal", "cost", letters.alias("audit"))
    conversations = counted.join(audits, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")

    by_piece = solved.select("conv_id", F.inline(F.arrays_zip("start", "paths")))
    each = by_piece.select("conv_id", "start", F.posexplode(F.split(F.rtrim("paths"), " ")).alias("k", "edits"))
    last = solved.where("ending != ''").select("conv_id", F.lit(AFTER_ALL).alias("place"), F.col("ending").alias("edits"))
    return conversations, each.select("conv_id", (F.col("start") + F.col("k")).alias("place"), "edits").unionByName(last)


def apply_edits(turns: DataFrame, edits_of_turns: DataFrame) -> DataFrame:
    """The repaired turns: (conv_id, place, k, turn, role, text); added ones have no turn and no text."""
    own = turns.select("place", "turn", "role", "text")
    inside = F.col("place") < AFTER_ALL
    met = edits_of_turns.where(inside).join(own, "place").unionByName(edits_of_turns.where(~inside), allowMissingColumns=True)

    def named(initial: Column) -> Column:
        return F.when(initial == "u", "user").otherwise("assistant")

    nothing = F.lit(None).cast("bigint")
    added = F.transform(F.regexp_extract_all("edits", F.lit("I([ua])")), lambda i: F.struct(nothing.alias("turn"), named(i).alias("role"), F.lit("").alias("text")))
    role = F.when(F.col("edits").endswith("K"), F.col("role")).otherwise(named(F.right("edits", F.lit(1))))
    kept = F.array(F.struct(F.col("turn").cast("bigint").alias("turn"), role.alias("role"), "text"))
    stays = F.col("edits").rlike("(K|R[ua])$")
    rows = F.when(stays, F.concat(added, kept)).otherwise(added)
    return met.select("conv_id", "place", F.posexplode(rows).alias("k", "new")).select("conv_id", "place", "k", "new.*")


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the hash of each conversation's `role:text` lines.

    A hash runs over its text in order, so a conversation passes through one
    task, which keeps nothing but the state of the hash.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line"), strict=True):
                if state is None or conversation != now:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_py().encode())
            yield rows(done)
        if state is not None:
            yield rows([(now, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "repaired_sha256"])

    lines = repaired.select(F.col("conv_id").cast("bigint").alias("conv_id"), "place", "k", F.concat("role", F.lit(":"), "text").alias("line"))
    dealt = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "k")
    return dealt.select("conv_id", "line").mapInArrow(read, "conv_id bigint, repaired_sha256 string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as turns with conv_id, turn, role and text.

    Returns a row for each conversation and the repaired turns.

    Conversations: ``gaps`` counts missing turn numbers between the lowest and
    the highest. Each turn counts for its first fault: ``blank`` texts,
    ``duplicate`` turns (role and text said before), ``truncated`` texts (not
    ending in one of .!?). ``illegal`` counts neighbours whose roles may not
    follow each other. ``cost`` is that of the cheapest repair, ``audit`` its
    edits in order (Delete, Insert, Keep, Rerole), and ``repaired_sha256`` the
    hash of the repaired `role:text` lines.

    Turns are taken by number, null first, and those with the same number by
    role and text. A null role or text counts as an empty one, and turns with
    a null conv_id form a conversation. No turns give no rows.
    """
    placed = numbered(turns)
    conversations, found = find_edits(placed)
    repaired = stored(apply_edits(placed, found), "repaired-turns")
    hashes = digests(repaired).withColumnRenamed("conv_id", "id")
    nothing = F.lit(hashlib.sha256().hexdigest())
    joined = conversations.join(hashes, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing)), repaired
