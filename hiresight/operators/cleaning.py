"""Cleaning the applicant tables: uniform spelling, and log rows judged one by one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.operators.skew import join_facts
from hiresight.schemas import STAGES


def unify_spelling(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with values of ``column`` that differ in case or outer spaces spelled as most rows spell them.

    Equally common spellings: the smallest. NULL stays NULL.
    """
    spelling = F.trim(column)
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.lower(spelling).alias("_form"), spelling.alias("_spelling")).count()
    usual = counts.groupBy("_form").agg(F.min_by("_spelling", F.struct(-F.col("count"), "_spelling")).alias("_usual"))
    return (join_facts(rows.withColumn("_form", F.lower(spelling)), usual, "_form")
            .withColumn(column, F.col("_usual")).select(*rows.columns))


def clean_applicants(candidates: DataFrame) -> DataFrame:
    """All applicants, with departments and channels spelled uniformly."""
    return unify_spelling(unify_spelling(candidates, "department"), "source")


def standard_stage(stage_order: Column) -> Column:
    """The standard stage name of an order, NULL outside the funnel."""
    return F.get(F.array(*map(F.lit, STAGES)), stage_order)


def judge_log(transitions: DataFrame, applicants: DataFrame) -> DataFrame:
    """Every log row once, with its standard stage name, its applicant's department and its ``issue``.

    ``issue`` is the first that applies of ``unknown_stage``, ``unknown_applicant``, ``no_date`` and
    ``repeated_stage`` (the applicant entered that stage in an earlier row), NULL for a clean row. Repeats are
    found by aggregates, and a placeholder applicant that owns much of the log is never gathered.
    """
    known = applicants.select(F.col("id").alias("candidate_id"), "department", F.lit(True).alias("_known"))
    once = transitions.select("id", "candidate_id", "stage_order", "entered_date").dropDuplicates(["id"])
    issue = (F.when(~F.col("stage_order").between(0, len(STAGES) - 1), "unknown_stage")
             .when(F.col("_known").isNull(), "unknown_applicant").when(F.col("entered_date").isNull(), "no_date"))
    rows = join_facts(once, known, "candidate_id").withColumn("_issue", issue)
    entry = F.min_by("id", F.struct("entered_date", "id"))
    entries = (rows.where("_issue IS NULL").groupBy("candidate_id", "stage_order").agg(entry.alias("id"))
               .select("id", F.lit(True).alias("_first")))
    return rows.join(entries, "id", "left").select(
        "id", "candidate_id", standard_stage(F.col("stage_order")).alias("stage_name"), "stage_order", "entered_date", "department",
        F.coalesce("_issue", F.when(F.col("_first").isNull(), "repeated_stage")).alias("issue"))


CLEAN_STAGE_LOG_SQL = """
WITH spelled AS (
  SELECT lower(trim(department)) AS form, trim(department) AS spelling, count(*) AS n
  FROM candidates GROUP BY ALL
), usual AS (
  SELECT form, arg_min(spelling, (-n, spelling)) AS department FROM spelled GROUP BY form
), judged AS (
  SELECT t.id, t.candidate_id, t.stage_order, t.entered_date, usual.department,
    CASE WHEN t.stage_order NOT BETWEEN 0 AND 6 THEN 'unknown_stage' WHEN c.id IS NULL THEN 'unknown_applicant'
         WHEN t.entered_date IS NULL THEN 'no_date' END AS early_issue
  FROM (SELECT DISTINCT id, candidate_id, stage_order, entered_date FROM stage_transitions) t
  LEFT JOIN candidates c ON c.id = t.candidate_id LEFT JOIN usual ON usual.form = lower(trim(c.department))
)
SELECT id, candidate_id,
  ['Applied', 'Screened', 'Tech Round 1', 'Tech Round 2', 'Managerial', 'Offered', 'Hired'][stage_order + 1] AS stage_name,
  stage_order, entered_date, department,
  coalesce(early_issue, CASE WHEN row_number() OVER (
    PARTITION BY candidate_id, stage_order, early_issue ORDER BY entered_date, id) > 1 THEN 'repeated_stage' END) AS issue
FROM judged
"""
