"""Stage histories: from a log of stage entries to per-applicant summaries.

A stage history is an applicant's log rows (one per log id) ordered by
``stage_order``, then ``entered_date`` (NULL last), then ``id``; its i-th
element is the date the applicant entered the i-th funnel stage. Only
applicants present in the applicant table have a history; orphan log rows and
placeholder ids are dropped by a semi join after the per-applicant limit, so
a hot id never reaches a join or an aggregate with more than a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hiresight.operators.funnel import dedupe_log
from hiresight.schemas import STAGES


def _stage_name_at(position) -> F.Column:
    """Name of the funnel stage at a 0-based position (NULL outside the funnel)."""
    inside = position.between(0, len(STAGES) - 1)
    return F.when(inside, F.element_at(F.array(*[F.lit(s) for s in STAGES]), position.cast("int") + 1))


def ranked_history(transitions: DataFrame, candidates: DataFrame,
                   stages: int = len(STAGES)) -> DataFrame:
    """Log rows of known applicants with their 0-based position in the history.

    Positions at or past ``stages`` are dropped. The limit is applied before
    the applicant filter: Spark evaluates ``row_number() <= stages`` as a
    per-group limit on the map side too, so a hot applicant id contributes at
    most ``stages`` rows per task to the shuffle and to the semi join with
    the applicant table.
    """
    log = dedupe_log(transitions, ["candidate_id", "stage_order", "entered_date"])
    order = Window.partitionBy("candidate_id").orderBy(
        F.col("stage_order").asc(), F.col("entered_date").asc_nulls_last(), F.col("id").asc())
    first = (log.withColumn("_rn", F.row_number().over(order))
             .filter(F.col("_rn") <= stages))
    known = first.join(candidates.select(F.col("id").alias("candidate_id")), "candidate_id", "left_semi")
    return known.select("candidate_id", (F.col("_rn") - 1).alias("position"), "entered_date")


def explode_stage_history(transitions: DataFrame, candidates: DataFrame,
                          ranked: DataFrame | None = None) -> DataFrame:
    """One log row per stage entered: the i-th history date is stage i.

    ``ranked`` may pass a precomputed :func:`ranked_history`.
    """
    ranked = ranked if ranked is not None else ranked_history(transitions, candidates)
    return ranked.select(
        "candidate_id",
        F.col("position").cast("int").alias("stage_order"),
        _stage_name_at(F.col("position")).alias("stage_name"),
        "entered_date")


def explode_stage_dates(histories: DataFrame, id_col: str = "id",
                        dates_col: str = "stage_dates") -> DataFrame:
    """The same explosion for histories already held as ``ARRAY<DATE>`` lists.

    Surplus dates beyond the last funnel stage are dropped; NULL dates stay.
    """
    return (histories
            .select(F.col(id_col).alias("candidate_id"),
                    F.posexplode(F.slice(dates_col, 1, len(STAGES))).alias("position", "entered_date"))
            .select("candidate_id", F.col("position").cast("int").alias("stage_order"),
                    _stage_name_at(F.col("position")).alias("stage_name"), "entered_date"))


def summarize_candidates(transitions: DataFrame, candidates: DataFrame,
                         ranked: DataFrame | None = None) -> DataFrame:
    """Per applicant with a non-empty history: current stage, first and last
    stage dates, days in pipeline and skills (split at ", " and re-joined).

    ``ranked`` may pass a precomputed :func:`ranked_history`.
    """
    ranked = ranked if ranked is not None else ranked_history(transitions, candidates)
    dated = F.struct("entered_date")
    summary = ranked.groupBy("candidate_id").agg(
        F.max("position").alias("_last"),
        F.min_by(dated, "position")["entered_date"].alias("applied_date"),
        F.max_by(dated, "position")["entered_date"].alias("last_stage_date"),
    )
    skills = candidates.select(
        F.col("id").alias("candidate_id"),
        F.array_join(F.split("skills", ", ", -1), ", ").alias("skills"))
    return (summary.join(skills, "candidate_id")
            .select(F.col("candidate_id").alias("id"),
                    _stage_name_at(F.col("_last")).alias("current_stage"),
                    "applied_date", "last_stage_date",
                    F.datediff("last_stage_date", "applied_date").alias("time_in_pipeline_days"),
                    "skills"))


def summarize_stage_dates(histories: DataFrame, id_col: str = "id", dates_col: str = "stage_dates",
                          skills_col: str = "skills") -> DataFrame:
    """The same summary for histories held as lists: ``ARRAY<DATE>`` stage
    dates and ``ARRAY<STRING>`` skills. Lists longer than the funnel are cut
    to its length; empty date lists give no row."""
    dates = F.slice(dates_col, 1, len(STAGES))
    k = F.size(dates)
    return (histories.filter(F.size(dates_col) > 0)
            .select(F.col(id_col).alias("id"),
                    _stage_name_at(k - 1).alias("current_stage"),
                    F.element_at(dates, 1).alias("applied_date"),
                    F.element_at(dates, k).alias("last_stage_date"),
                    F.array_join(skills_col, ", ").alias("skills"))
            .select("id", "current_stage", "applied_date", "last_stage_date",
                    F.datediff("last_stage_date", "applied_date").alias("time_in_pipeline_days"), "skills"))


def stage_summary_mismatches(transitions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Applicants whose stored stage summary disagrees with their stage log.

    ``issue`` is ``no_log`` (no log rows), ``stage`` (stored current stage is
    not the stage of the highest logged order) or ``dates`` (stored last stage
    date is not the latest logged date); NULL against a value differs.
    """
    per_applicant = transitions.groupBy("candidate_id").agg(
        F.max("stage_order").alias("_top"), F.max("entered_date").alias("log_last_date"))
    joined = candidates.select(
        "id", F.col("current_stage").alias("stored_stage"),
        F.col("last_stage_date").alias("stored_last_date")).join(
        per_applicant.withColumnRenamed("candidate_id", "id"), "id", "left")
    log_stage = _stage_name_at(F.col("_top"))
    issue = (F.when(F.col("_top").isNull(), F.lit("no_log"))
             .when(~F.col("stored_stage").eqNullSafe(log_stage), F.lit("stage"))
             .when(~F.col("stored_last_date").eqNullSafe(F.col("log_last_date")), F.lit("dates")))
    return (joined.select("id", "stored_stage", log_stage.alias("log_stage"), "stored_last_date",
                          "log_last_date", issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


EXPLODE_STAGE_HISTORY_SQL = """
WITH log AS (SELECT DISTINCT * FROM stage_transitions),
ranked AS (
  SELECT l.candidate_id, l.entered_date,
         row_number() OVER (PARTITION BY l.candidate_id
                            ORDER BY l.stage_order, l.entered_date NULLS LAST, l.id) - 1 AS pos
  FROM log l WHERE l.candidate_id IN (SELECT id FROM candidates))
SELECT candidate_id, CAST(pos AS INTEGER) AS stage_order,
       ['Applied', 'Screened', 'Tech Round 1', 'Tech Round 2', 'Managerial', 'Offered', 'Hired'][pos + 1] AS stage_name,
       entered_date
FROM ranked WHERE pos < 7
"""

SUMMARIZE_CANDIDATES_SQL = """
WITH log AS (SELECT DISTINCT * FROM stage_transitions),
ranked AS (
  SELECT l.candidate_id, l.entered_date,
         row_number() OVER (PARTITION BY l.candidate_id
                            ORDER BY l.stage_order, l.entered_date NULLS LAST, l.id) - 1 AS pos
  FROM log l WHERE l.candidate_id IN (SELECT id FROM candidates)),
s AS (
  SELECT candidate_id, max(pos) AS k,
         max(CASE WHEN pos = 0 THEN entered_date END) AS applied_date,
         arg_max(entered_date, pos) AS last_any
  FROM ranked WHERE pos < 7 GROUP BY candidate_id),
s2 AS (
  SELECT s.candidate_id, s.k, s.applied_date, r.entered_date AS last_stage_date
  FROM s JOIN ranked r ON r.candidate_id = s.candidate_id AND r.pos = s.k)
SELECT c.id,
       ['Applied', 'Screened', 'Tech Round 1', 'Tech Round 2', 'Managerial', 'Offered', 'Hired'][s2.k + 1] AS current_stage,
       s2.applied_date, s2.last_stage_date,
       CAST(s2.last_stage_date - s2.applied_date AS INTEGER) AS time_in_pipeline_days,
       c.skills
FROM s2 JOIN candidates c ON c.id = s2.candidate_id
"""

STAGE_SUMMARY_MISMATCHES_SQL = """
WITH agg AS (SELECT candidate_id, max(stage_order) AS top, max(entered_date) AS log_last_date
             FROM stage_transitions GROUP BY candidate_id),
j AS (
  SELECT c.id, c.current_stage AS stored_stage,
         ['Applied', 'Screened', 'Tech Round 1', 'Tech Round 2', 'Managerial', 'Offered', 'Hired'][a.top + 1] AS log_stage,
         c.last_stage_date AS stored_last_date, a.log_last_date, a.top
  FROM candidates c LEFT JOIN agg a ON a.candidate_id = c.id)
SELECT id, stored_stage, log_stage, stored_last_date, log_last_date,
       CASE WHEN top IS NULL THEN 'no_log'
            WHEN stored_stage IS DISTINCT FROM log_stage THEN 'stage'
            ELSE 'dates' END AS issue
FROM j
WHERE top IS NULL OR stored_stage IS DISTINCT FROM log_stage OR stored_last_date IS DISTINCT FROM log_last_date
"""
