"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tallyho.llm.repair import cheapest, repair

NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"s": 1, "u": 2}]
SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, segment int, fault string"


def searched(symbols):
    """Least cost and first audit by trying every edit, cheapest first."""
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(symbols) and state in (0, 3):
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        role = "a" if state == 2 else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", i, NEXT[state][role]))
        if i < len(symbols):
            initial, fault = symbols[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state))
            if fault not in "bd":
                extra = 3 * (fault == "t")
                heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, NEXT[state][role]))
                if initial in NEXT[state]:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, NEXT[state][initial]))


def letters(path):
    return "".join(c for turn in path for c in turn if c.isupper())


def test_cheapest_equals_search():
    r = random.Random(1)
    kinds = [role + fault for role in "sua-" for fault in "bdt-"]
    for k in range(1500):
        symbols = [s for _ in range(r.randrange(7)) for s in [r.choice(kinds)] * r.choice([1, 1, 2, 3, 9])]
        cost, path = cheapest(symbols)
        assert (cost, letters(path)) == searched(symbols), symbols
        assert len(path) == len(symbols) + 1


def turn(conv_id, number, role, text):
    return (conv_id, number, role, text, "p", 7, "f")


def test_repaired_turns_and_counts(spark):
    rows = [
        turn(1, 0, "system", "Be kind."),
        turn(1, 1, "user", "Hello there."),
        turn(1, 2, "assistant", "Hi!"),
        turn(1, 4, "user", "How do I"),
        turn(1, 4, "user", "How do I"),
        turn(1, 5, "user", "\n "),
        turn(2, 3, "assistant", "Nobody asked."),
        turn(2, None, "user", None),
        turn(None, None, None, "Lost."),
    ]
    found, repaired = repair(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {r.conv_id: r for r in found.collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (1, 1, 1, 1, 2, 12, "KKKDDD")
    assert one.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello there.\nassistant:Hi!").hexdigest()
    # The null text is deleted (4), and a user's turn is added before the answer (3).
    assert (got[2].cost, got[2].audit, got[2].gaps) == (7, "DIK", 0)
    assert (got[None].cost, got[None].audit) == (4, "D")
    assert got[None].repaired_sha256 == hashlib.sha256().hexdigest()
    new = [(r.turn, r.role, r.text) for r in repaired.where("conv_id = 2").orderBy("place", "k").collect()]
    assert new == [(None, "user", ""), (3, "assistant", "Nobody asked.")]


@pytest.mark.parametrize("same_turn", [False, True])
def test_conversation_larger_than_a_partition(spark, same_turn):
    """One id holds most turns; they are repaired as one conversation although many partitions hold them."""
    roles = ["user", "assistant", "assistant", "system", "user", "user", "tool"]
    rows = [turn(5, 1 if same_turn else k, roles[k % 7], f"{k:05} says" + " so." * (k % 3)) for k in range(3000)]
    rows += [turn(k, 0, "user", "x" * 200_000 + ".") for k in range(6, 9)]
    whole = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(whole, "false")  # else Spark joins partitions as small as these
    found, repaired = repair(spark.createDataFrame(rows, SCHEMA).repartition(8))
    spark.conf.unset(whole)
    ordered = sorted((r[:4] for r in rows[:3000]), key=lambda r: (r[1], r[2], r[3]))
    symbols = [(r[2][0] if r[2] != "tool" else "-") + ("-" if r[3].endswith(".") else "t") for r in ordered]
    got = {r.conv_id: r for r in found.collect()}
    assert (got[5].cost, got[5].audit) == searched(symbols)
    lines = "\n".join(f"{r.role}:{r.text}" for r in repaired.where("conv_id = 5").orderBy("place", "k").collect())
    assert got[5].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert repaired.where("conv_id = 5").selectExpr("count(distinct shiftright(place, 33))").first()[0] > 1
    assert {got[k].audit for k in (6, 7, 8)} == {"KI"}


def test_no_turns(spark):
    found, repaired = repair(spark.createDataFrame([], SCHEMA))
    assert found.collect() == [] and repaired.collect() == []
