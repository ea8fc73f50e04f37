"""Survey shares weighted to the population, with their sampling error.

Respondents of one gender and age have one weight, so the whole calculation
needs nothing but counts per group, gender and age: the responses are summed up
once, and everything after works on a few rows a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.operators.survey import ANSWERS, latest_responses
from tallyho.session import cut_lineage

GENDERS = {"Female": 0.51, "Male": 0.49}
AGES = {"18-29": 0.2, "30-44": 0.25, "45-60": 0.25, "> 60": 0.3}
GROUPS = ["household_income", "education", "location"]
MATCHED = 1e-11
ROUNDS = 10_000


def fitted_weights(counts: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Weights f(row) * g(column) that give ``counts`` the wanted row and column shares.

    Rows and columns are scaled in turn (iterative proportional fitting).
    Raises ValueError where no such weights exist.
    """
    f, g = np.ones(len(rows)), np.ones(len(columns))
    with np.errstate(all="ignore"):
        for _ in range(ROUNDS):
            f = rows / (counts @ g)
            g = columns / (f @ counts)
            if np.abs(f * (counts @ g) - rows).max() <= MATCHED:
                return np.outer(f, g)
    raise ValueError("no weights give these respondents the population's shares of gender and age")


def _occurring(shares: Mapping[str, float], counts: np.ndarray) -> np.ndarray:
    wanted = np.array([*shares.values()]) * (counts > 0)
    return wanted[counts > 0] / wanted.sum()


def weighted_shares(
    answers: DataFrame,
    genders: Mapping[str, float] = GENDERS,
    ages: Mapping[str, float] = AGES,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """(dimension, group, answer, n_responses, share, std_error) in per cent.

    Each respondent's latest submission counts if its gender and age are among
    ``genders`` and ``ages``, which give the population's shares. Those that no
    respondent has are left out, and the others scaled up.

    ``std_error`` is the standard deviation of the share over repeated
    samples, each weighted anew. It follows from how the share would move if a
    respondent counted a little more (the infinitesimal jackknife); weighting
    takes out what gender and age explain.
    """
    spark = answers.sparkSession
    columns = ["respondent_id", "submitted_at", "gender", "age", *groups]
    asked = sorted({c for _, c, _ in ANSWERS})
    latest = latest_responses(answers.select(*columns, *asked))
    known = latest.where(F.col("gender").isin(*genders) & F.col("age").isin(*ages))
    each = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("group")) for d in groups])
    counted = cut_lineage(
        known.select(F.inline(each), "gender", "age", *asked)
        .groupBy("dimension", "group", "gender", "age")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(F.col(c) == value).alias(name) for name, c, value in ANSWERS],
        )
    )
    table = np.zeros((len(genders), len(ages)))
    of_all = counted.where(F.col("dimension") == groups[0]).groupBy("gender", "age").agg(F.sum("n").alias("n"))
    for r in of_all.collect():
        table[[*genders].index(r.gender), [*ages].index(r.age)] = r.n
    if not table.any():
        return spark.createDataFrame(
            [], "dimension string, group string, answer string, n_responses bigint, share double, std_error double"
        )
    some_rows, some_columns = table.sum(axis=1) > 0, table.sum(axis=0) > 0
    weights = np.zeros_like(table)
    weights[np.ix_(some_rows, some_columns)] = fitted_weights(
        table[np.ix_(some_rows, some_columns)],
        _occurring(genders, table.sum(axis=1)),
        _occurring(ages, table.sum(axis=0)),
    )

    # What gender and age explain of the cells' values: their weighted projection on both.
    cells = [(i, j) for i in range(len(genders)) for j in range(len(ages)) if table[i, j]]
    w, n = (np.array([t[c] for c in cells]) for t in (weights, table))
    traits = np.array([[*(np.arange(len(genders)) == i), *(np.arange(len(ages)) == j)] for i, j in cells], float)
    explained = traits @ np.linalg.pinv(traits.T @ (traits * (w * n)[:, None])) @ traits.T * w

    def of_cell(value: Column, cell: tuple[int, int]) -> Column:
        here = (F.col("gender") == [*genders][cell[0]]) & (F.col("age") == [*ages][cell[1]])
        return F.sum(F.when(here, value).otherwise(0))

    by_answer = F.array(*[F.struct(F.lit(a).alias("answer"), F.col(a).alias("k")) for a, _, _ in ANSWERS])
    rows = counted.where("group != ''").select("dimension", "group", "gender", "age", "n", F.inline(by_answer))
    sums = rows.groupBy("dimension", "group", "answer").agg(
        F.sum("n").alias("n_responses"),
        *[of_cell(F.col(v), cell).alias(f"{v}{c}") for v in "nk" for c, cell in enumerate(cells)],
    )

    def total(values: Sequence[Column]) -> Column:
        return reduce(add, values)

    def weighed(value: str) -> Column:
        return total([F.col(f"{value}{c}") * float(w[c]) for c in range(len(cells))])

    shares = sums.withColumn("weight", weighed("n")).withColumn("p", weighed("k") / F.col("weight"))
    moved = [(F.col(f"k{c}") - F.col(f"n{c}") * F.col("p")) / F.col("weight") for c in range(len(cells))]
    shares = shares.select("*", *[m.alias(f"m{c}") for c, m in enumerate(moved)])
    removed = [total([F.col(f"m{e}") * float(explained[c, e]) for e in range(len(cells))]) for c in range(len(cells))]
    shares = shares.select("*", *[r.alias(f"r{c}") for c, r in enumerate(removed)])

    def spread(c: int) -> Column:
        gave, group, rest = F.col(f"k{c}"), F.col(f"n{c}"), F.col(f"r{c}")
        yes, no = (1 - F.col("p")) / F.col("weight") - rest, -F.col("p") / F.col("weight") - rest
        squares = gave * yes**2 + (group - gave) * no**2 + (float(n[c]) - group) * rest**2
        return squares * float(w[c] ** 2)

    variance = total([spread(c) for c in range(len(cells))])
    return shares.select(
        "dimension", "group", "answer", "n_responses", (F.col("p") * 100).alias("share"), (F.sqrt(variance) * 100).alias("std_error")
    )
