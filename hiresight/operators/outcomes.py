"""What became of applications: hires over time, what channels cost, and why offers are declined."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.functions.numeric import percent, round1
from hiresight.operators.skew import join_facts
from hiresight.schemas import HIRED, STAGES


def hire_dates(transitions: DataFrame) -> DataFrame:
    """``id, hired_on``: each applicant's first dated entry into the last stage."""
    return (transitions.where(F.col("stage_order") == len(STAGES) - 1)
            .groupBy(F.col("candidate_id").alias("id")).agg(F.min("entered_date").alias("hired_on")))


def cohort_hire_curve(candidates: DataFrame, transitions: DataFrame, observed_until: dt.date, weeks: int = 12) -> DataFrame:
    """Share of each month's applicants hired within 1, 2, ... ``weeks`` weeks.

    Only spans that every applicant of the month had by ``observed_until`` are listed. One aggregate counts
    all spans of a month, so the applicants are grouped once.
    """
    days = F.datediff("hired_on", "applied_date")
    months = (candidates.select("id", "applied_date").join(hire_dates(transitions), "id", "left")
              .groupBy(F.trunc("applied_date", "month").alias("first_day"))
              .agg(F.count("*").alias("applicants"), F.array(*(F.count_if(days <= 7 * w) for w in range(1, weeks + 1))).alias("hired")))
    spans = months.select("first_day", "applicants", F.posexplode("hired").alias("place", "hired")).withColumn("weeks", F.col("place") + 1)
    return spans.where(F.date_add(F.last_day("first_day"), 7 * F.col("weeks")) <= F.lit(observed_until)).select(
        F.date_format("first_day", "yyyy-MM").alias("month"), "weeks", "applicants", "hired",
        round1(percent("hired", "applicants")).alias("hire_pct"))


def source_cost_per_hire(costs: DataFrame, candidates: DataFrame) -> DataFrame:
    """What each sourcing channel cost for each applicant and each hire.

    Channels are compared in lower case without outer spaces. Credit notes (negative amounts) reduce the
    cost. Channels without invoices cost 0; those without applicants or hires have no cost for one.
    """
    source = F.lower(F.trim("source")).alias("source")
    spent = costs.dropDuplicates(["id"]).groupBy(source).agg(F.sum("amount_cents").alias("cents"))
    people = candidates.groupBy(source).agg(F.count("*").alias("applicants"), F.count_if(F.col("current_stage") == HIRED).alias("hired"))
    both = spent.join(people, "source", "full").fillna(0, ["cents", "applicants", "hired"])

    def cost_for(n: str):
        return F.try_divide(F.col("cents") / F.lit(100.0), F.col(n).cast("double"))
    return both.select("source", F.col("applicants").alias("total_applicants"), F.col("hired").alias("total_hired"),
                       F.col("cents").alias("total_cost_cents"), cost_for("applicants").alias("cost_per_applicant"),
                       cost_for("hired").alias("cost_per_hire"))


def offer_decline_reasons(declines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Declined offers per department and reason, with their share of the department's declines.

    Declines of unknown applicants form a department of their own (NULL), and so do those without a reason.
    """
    given = declines.groupBy(F.col("candidate_id").alias("id"), "reason").agg(F.count_distinct("id").alias("n"))
    counts = (join_facts(given, candidates.select("id", "department"), "id")
              .groupBy("department", "reason").agg(F.sum("n").alias("declined_offers")))
    total = F.sum("declined_offers").over(Window.partitionBy("department"))
    return counts.withColumn("pct_of_department", round1(percent("declined_offers", total)))


COHORT_HIRE_CURVE_SQL = """
WITH hires AS (
  SELECT candidate_id, min(entered_date) AS hired_on FROM stage_transitions WHERE stage_order = 6 GROUP BY candidate_id
), people AS (
  SELECT date_trunc('month', applied_date) AS first_day, hired_on - applied_date AS days
  FROM candidates LEFT JOIN hires ON candidate_id = id
)
SELECT strftime(first_day, '%Y-%m') AS month, CAST(weeks AS INT) AS weeks, count(*) AS applicants,
  count(*) FILTER (days <= 7 * weeks) AS hired, round(100e0 * count(*) FILTER (days <= 7 * weeks) / count(*), 1) AS hire_pct
FROM people, range(1, 13) AS r(weeks)
WHERE last_day(first_day) + CAST(7 * weeks AS INT) <= DATE '2026-06-30'
GROUP BY first_day, weeks
"""

SOURCE_COST_PER_HIRE_SQL = """
WITH spent AS (
  SELECT lower(trim(source)) AS source, sum(amount_cents) AS cents FROM (SELECT DISTINCT * FROM channel_costs) GROUP BY 1
), people AS (
  SELECT lower(trim(source)) AS source, count(*) AS n, count(*) FILTER (current_stage = 'Hired') AS hired FROM candidates GROUP BY 1
)
SELECT source, coalesce(n, 0) AS total_applicants, coalesce(hired, 0) AS total_hired,
  CAST(coalesce(cents, 0) AS BIGINT) AS total_cost_cents, coalesce(cents, 0) / 100e0 / nullif(n, 0) AS cost_per_applicant,
  coalesce(cents, 0) / 100e0 / nullif(hired, 0) AS cost_per_hire
FROM spent FULL JOIN people USING (source)
"""

OFFER_DECLINE_REASONS_SQL = """
SELECT department, reason, count(*) AS declined_offers,
  round(100e0 * count(*) / sum(count(*)) OVER (PARTITION BY department), 1) AS pct_of_department
FROM (SELECT DISTINCT * FROM offer_declines) d LEFT JOIN candidates c ON c.id = d.candidate_id
GROUP BY department, reason
"""
