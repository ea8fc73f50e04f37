"""Survey jobs over the stored responses table (``survey_answers``).

Each job takes the Spark session and the folder holding the tables, and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over a view named after the table; the tests run them in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.operators import group_tests, survey, survey_weights
from tallyho.session import fresh_folder
from tallyho.sources import sinks, tables


def survey_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Ten answer percentages per age band, blank ages left out."""
    return survey.answer_shares(tables.survey_answers(spark, folder), "age")


def survey_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Ten answer percentages per gender; NULL and blank form the '' group."""
    return survey.answer_shares(tables.survey_answers(spark, folder), "gender")


def survey_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """Ten answer percentages per household income band, blanks left out."""
    return survey.answer_shares(tables.survey_answers(spark, folder), "household_income")


def survey_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Ten answer percentages per location, blanks left out."""
    return survey.answer_shares(tables.survey_answers(spark, folder), "location")


def survey_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Ten answer percentages per education level, blanks left out."""
    return survey.answer_shares(tables.survey_answers(spark, folder), "education")


def survey_shares_all_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All five cross-tabulations in one (dimension, group, shares) result."""
    return survey.shares_all_groups(tables.survey_answers(spark, folder))


def survey_latest_responses(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert submissions into a current-responses table keyed by respondent_id.

    Per respondent the latest submission wins and an older one never replaces
    a newer one. ``table`` is the table's folder (a fresh one under the
    checkpoint location by default). Returns the table's new content.
    """
    target = table or fresh_folder(spark, "current-responses")
    updates = tables.survey_answers(spark, folder)
    return sinks.upsert_latest(spark, target, updates, ["respondent_id"], ["submitted_at"])


def survey_by_age_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Age cross-tabulation over each respondent's latest submission only.

    Only the columns the shares read are carried through the merge.
    """
    answers = tables.survey_answers(spark, folder).select(
        "respondent_id", "submitted_at", "age", "seen_comma", "care_comma", "care_data"
    )
    return survey.answer_shares(survey.latest_responses(answers), "age")


def survey_answer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw value of every answer column with its row count."""
    return survey.answer_profile(tables.survey_answers(spark, folder))


def survey_group_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the answers to each question differ between the groups of each demographic."""
    columns = ["respondent_id", "submitted_at", *survey.DIMENSIONS, *group_tests.QUESTIONS]
    answers = tables.survey_answers(spark, folder).select(*columns)
    return group_tests.group_tests(survey.latest_responses(answers))


def survey_weighted_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Ten answer percentages per group, weighted to the population, with sampling errors."""
    return survey_weights.weighted_shares(tables.survey_answers(spark, folder))


def _share_sql(answer_col: str, value: str) -> str:
    k = f"count(*) FILTER (WHERE {answer_col} = '{value}')"
    return f"CAST((20000 * {k} + count(*)) // (2 * count(*)) AS DOUBLE) / 100"


def _shares_sql(group: str, keep_blank: bool, source: str = "survey_answers") -> str:
    shares = ",\n  ".join(
        f"{_share_sql(col, value)} AS {name}" for name, col, value in survey.ANSWERS
    )
    where = "" if keep_blank else f"WHERE {group} <> ''"
    return (
        f"SELECT {group},\n  {shares}\n"
        f"FROM (SELECT coalesce({group}, '') AS {group}, seen_comma, care_comma, care_data "
        f"FROM {source}) AS t\n{where}\nGROUP BY {group} ORDER BY {group}"
    )


SURVEY_BY_AGE_SQL = _shares_sql("age", keep_blank=False)
SURVEY_BY_GENDER_SQL = _shares_sql("gender", keep_blank=True)
SURVEY_BY_INCOME_SQL = _shares_sql("household_income", keep_blank=False)
SURVEY_BY_LOCATION_SQL = _shares_sql("location", keep_blank=False)
SURVEY_BY_EDUCATION_SQL = _shares_sql("education", keep_blank=False)

SURVEY_LATEST_RESPONSES_SQL = """
SELECT DISTINCT s.*
FROM survey_answers AS s
JOIN (SELECT respondent_id, max(submitted_at) AS submitted_at
      FROM survey_answers GROUP BY respondent_id) AS m
  USING (respondent_id, submitted_at)
"""

SURVEY_BY_AGE_LATEST_SQL = _shares_sql(
    "age",
    keep_blank=False,
    source=f"({SURVEY_LATEST_RESPONSES_SQL}) AS latest",
)

SURVEY_SHARES_ALL_GROUPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, * FROM ({_shares_sql(d, d in survey.KEEPS_BLANK_GROUP)}) AS q_{d}"
    for d in survey.DIMENSIONS
)

SURVEY_ANSWER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_rows "
    f"FROM survey_answers GROUP BY {c}"
    for c in survey.ANSWER_COLUMNS
)
