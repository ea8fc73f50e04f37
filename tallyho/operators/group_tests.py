"""Chi-square tests: do a question's answers differ between demographic groups?

All groups and answers are counted in one pass over the responses, one small
row per task and group. Everything after works on these counts.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.numbers import chi_square_tail
from tallyho.operators.survey import DIMENSIONS

EXTENTS = ["A lot", "Some", "Not much", "Not at all"]
QUESTIONS = {"seen_comma": ["Yes", "No"], "care_comma": EXTENTS, "care_data": EXTENTS}
LEAST_RESPONSES = 5
_PLACES = [f"a{k}" for k in range(len(EXTENTS))]


def answer_table(responses: DataFrame) -> DataFrame:
    """(demographic, question, group, a0..a3): responses per group and answer, in the answers' order."""
    groups = F.array(
        *[F.struct(F.lit(d).alias("demographic"), F.col(d).alias("group")) for d in DIMENSIONS]
    )
    rows = responses.select(F.inline(groups), *QUESTIONS).where("group != ''")
    counts = [
        F.count_if(F.col(question) == answer).alias(f"{question}_{k}")
        for question, answers in QUESTIONS.items()
        for k, answer in enumerate(answers)
    ]
    counted = rows.groupBy("demographic", "group").agg(*counts)

    def of_question(question: str) -> Column:
        known = len(QUESTIONS[question])
        values = [F.col(f"{question}_{k}") if k < known else F.lit(0) for k in range(len(_PLACES))]
        named = [v.cast("bigint").alias(p) for v, p in zip(values, _PLACES, strict=True)]
        return F.struct(F.lit(question).alias("question"), *named)

    by_question = F.inline(F.array(*[of_question(q) for q in QUESTIONS]))
    return counted.select("demographic", "group", by_question)


def group_tests(responses: DataFrame, least: int = LEAST_RESPONSES) -> DataFrame:
    """One row per demographic and question: responses, groups, chi-square, Cramer's V and p-value.

    Only the questions' own answers count, and only groups with at least
    ``least`` of them. With under two groups or answers the statistics are
    NULL. Every demographic and question has a row, whatever the input holds.
    """
    size = reduce(add, [F.col(p) for p in _PLACES])
    table = answer_table(responses).withColumn("n", size).where(F.col("n") >= least)
    totals = table.groupBy("demographic", "question").agg(
        F.sum("n").alias("n_responses"),
        F.count(F.lit(1)).alias("n_groups"),
        *[F.sum(p).alias(f"all_{p}") for p in _PLACES],
    )
    both = table.join(F.broadcast(totals), ["demographic", "question"])

    def distance(place: str) -> Column:
        expected = F.col("n") * F.col(f"all_{place}") / F.col("n_responses")
        return F.when(expected > 0, (F.col(place) - expected) ** 2 / expected).otherwise(0.0)

    chi = both.groupBy("demographic", "question").agg(
        F.sum(reduce(add, [distance(p) for p in _PLACES])).alias("chi")
    )
    answers = reduce(add, [(F.col(f"all_{p}") > 0).cast("int") for p in _PLACES])
    found = totals.withColumn("answers", answers).join(chi, ["demographic", "question"])

    spark = responses.sparkSession
    every = spark.createDataFrame(
        [(d, q) for d in DIMENSIONS for q in QUESTIONS], "demographic string, question string"
    )
    smaller = F.least(F.col("n_groups"), F.col("answers")) - 1
    degrees = ((F.col("n_groups") - 1) * (F.col("answers") - 1)).cast("int")
    tail = F.udf(lambda x, degrees: chi_square_tail(x, degrees), "double")  # for these few rows alone
    tested = (
        every.join(F.broadcast(found), ["demographic", "question"], "left")
        .withColumn("chi_square", F.when(smaller > 0, F.col("chi")))
        .withColumn("degrees", degrees)
    )
    return tested.select(
        "demographic",
        "question",
        F.coalesce("n_responses", F.lit(0)).alias("n_responses"),
        F.coalesce("n_groups", F.lit(0)).alias("n_groups"),
        "chi_square",
        F.sqrt(F.col("chi_square") / F.when(smaller > 0, F.col("n_responses") * smaller)).alias(
            "cramers_v"
        ),
        tail("chi_square", "degrees").alias("p_value"),
    )
