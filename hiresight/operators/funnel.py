"""Hiring-funnel reports and dashboard measures.

Inputs are the applicant snapshot (``candidates``, one row per applicant) and
the stage log (``stage_transitions``, one row per stage an applicant entered,
possibly delivered more than once under the same ``id``).

Scale notes
-----------
* Distinct counts and minima do not change when a log row is delivered twice,
  so those reports skip the de-duplication shuffle.
* The stage log has a hot key (a placeholder applicant can own a large share of
  all rows). Every report that joins the log to applicants first aggregates the
  log per (applicant, stage), so the map-side partial aggregate collapses the
  hot key before any shuffle.
* Consecutive-stage statistics are exact sums over all row pairs of one
  applicant, computed from per-(applicant, stage) counts, sums and extremes:
  pairs are never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.functions.numeric import percent, round1
from hiresight.schemas import HIRED, OFFERED

HLL_LG_K = 16  # log2 of the sketch bucket count of approximate distinct counts


def dedupe_log(transitions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per log ``id``, keeping ``id`` and ``columns``.

    Repeated deliveries are identical copies, so a hash ``distinct`` over the
    projected columns equals de-duplication by id, without the sort-based
    ``first()`` aggregate that ``dropDuplicates(["id"])`` plans, and the
    shuffle carries only the needed columns.
    """
    keep = ["id"] + [c for c in (columns or transitions.columns) if c != "id"]
    return transitions.select(*keep).distinct()


def _is_hired() -> Column:
    return F.col("current_stage") == F.lit(HIRED)


def _row_count(candidates: DataFrame) -> Column:
    """Number of applicant rows as a scalar subquery (no join, no shuffle)."""
    return candidates.select(F.count(F.lit(1))).scalar()


# --------------------------------------------------------------------------
# Stage-based reports


def funnel_conversion(transitions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Share of all applicants that ever entered each stage, in funnel order.

    One row per ``stage_name`` as stored. The denominator counts every
    applicant row, including applicants without log rows; the numerator counts
    every distinct ``candidate_id`` (orphans and placeholders included).
    """
    per_stage = transitions.groupBy("stage_name").agg(
        F.count_distinct("candidate_id").alias("candidates_at_stage"),
        F.min("stage_order").alias("_order"),
    )
    return (per_stage
            .select("stage_name", "candidates_at_stage",
                    round1(percent("candidates_at_stage", _row_count(candidates))).alias("pct_of_total"),
                    "_order")
            .orderBy("_order", "stage_name")
            .drop("_order"))


def approx_distinct(column: str, lg_config_k: int = HLL_LG_K) -> Column:
    """Distinct-count estimate from a mergeable HyperLogLog sketch.

    The sketch is a compact binary buffer merged map-side, so partial
    aggregation stays cheap; with 2^16 buckets the relative standard error is
    about 0.4%, keeping estimates well within 2% of the exact count.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k))


def approx_funnel_conversion(transitions: DataFrame, candidates: DataFrame,
                             lg_config_k: int = HLL_LG_K) -> DataFrame:
    """:func:`funnel_conversion` with sketch-based distinct counts.

    The denominator (applicant rows) stays exact.
    """
    per_stage = transitions.groupBy("stage_name").agg(
        approx_distinct("candidate_id", lg_config_k).alias("candidates_at_stage"),
        F.min("stage_order").alias("_order"),
    )
    return (per_stage
            .select("stage_name", "candidates_at_stage",
                    round1(percent("candidates_at_stage", _row_count(candidates))).alias("pct_of_total"),
                    "_order")
            .orderBy("_order", "stage_name")
            .drop("_order"))


def _applicant_stages(transitions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct (applicant, stage name) pairs of log rows that match an applicant.

    The log is reduced to distinct pairs before the join, so a hot applicant id
    costs one row per map task and stage name, not one row per log row.
    """
    pairs = transitions.groupBy("candidate_id", "stage_name").agg(F.min("stage_order").alias("_order"))
    applicants = candidates.select(F.col("id").alias("candidate_id"), "department")
    return pairs.join(applicants, "candidate_id")


def department_stage_heatmap(transitions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct applicants per (department, stage name), long form, no zero rows."""
    return (_applicant_stages(transitions, candidates)
            .groupBy("department", "stage_name")
            .agg(F.count(F.lit(1)).alias("candidate_count"), F.min("_order").alias("_order"))
            .orderBy("department", "_order", "stage_name")
            .drop("_order"))


def approx_department_stage_heatmap(transitions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Department x stage heatmap where a small error would do.

    Counts are exact: the join with applicants needs the distinct (applicant,
    stage) pairs anyway, so counting them is cheaper than sketching them.
    """
    return department_stage_heatmap(transitions, candidates)


def department_funnel_share(transitions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Heatmap cells as a share of each department's applicants."""
    sizes = candidates.groupBy("department").agg(F.count(F.lit(1)).alias("department_applicants"))
    cells = (_applicant_stages(transitions, candidates)
             .groupBy("department", "stage_name")
             .agg(F.count(F.lit(1)).alias("candidate_count"), F.min("_order").alias("_order")))
    return (cells.join(sizes, "department")
            .select("department", "stage_name", "candidate_count", "department_applicants",
                    round1(percent("candidate_count", "department_applicants")).alias("pct_of_department"),
                    "_order")
            .orderBy("department", "_order", "stage_name")
            .drop("_order"))


def stage_to_stage_conversion(transitions: DataFrame) -> DataFrame:
    """Share of applicants at each stage order who reached the next one.

    Grouped by ``stage_order`` so stage-name variants merge. One row per order
    1..6 present; the previous order's count is 0 when it is absent.
    """
    reached = transitions.groupBy("stage_order").agg(F.count_distinct("candidate_id").alias("reached"))
    previous = reached.select((F.col("stage_order") + 1).alias("stage_order"),
                              F.col("reached").alias("previous_reached"))
    return (reached.filter(F.col("stage_order").between(1, 6))
            .join(previous, "stage_order", "left")
            .select("stage_order", "reached",
                    F.coalesce("previous_reached", F.lit(0).cast("long")).alias("previous_reached"))
            .withColumn("step_conversion_pct", round1(percent("reached", "previous_reached")))
            .orderBy("stage_order"))


# --------------------------------------------------------------------------
# Consecutive-stage durations


def _stage_stats(log: DataFrame) -> DataFrame:
    """Per (applicant, stage order, stage name): row count and entered-date statistics."""
    day = F.unix_date("entered_date")
    return log.groupBy("candidate_id", "stage_order", "stage_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(day).alias("n_dated"),
        F.sum(day).alias("day_sum"),
        F.min(day).alias("day_min"),
        F.max(day).alias("day_max"),
    )


def stage_pair_stats(transitions: DataFrame) -> DataFrame:
    """For every applicant, aggregates over all pairs (a, b) of its log rows
    with ``b.stage_order = a.stage_order + 1``, per pair of stage names.

    With n_a, n_b rows and d_a, d_b dated rows on the two sides,
    pairs = n_a * n_b, dated pairs = d_a * d_b,
    sum of (b - a) = d_a * sum(b) - d_b * sum(a) and max of (b - a) =
    max(b) - min(a). Products are DECIMAL(38,0) so a hot applicant cannot
    overflow them.
    """
    stats = _stage_stats(dedupe_log(transitions, ["candidate_id", "stage_order", "stage_name", "entered_date"]))
    a = stats.select(*[F.col(c).alias(f"a_{c}") for c in stats.columns])
    b = stats.select(*[F.col(c).alias(f"b_{c}") for c in stats.columns])
    joined = a.join(b, (F.col("a_candidate_id") == F.col("b_candidate_id"))
                    & (F.col("b_stage_order") == F.col("a_stage_order") + 1))
    dec = "decimal(38,0)"
    return joined.select(
        F.col("a_candidate_id").alias("candidate_id"),
        F.col("a_stage_order").alias("from_order"),
        F.col("a_stage_name").alias("from_stage"),
        F.col("b_stage_name").alias("to_stage"),
        (F.col("a_n").cast(dec) * F.col("b_n").cast(dec)).alias("pairs"),
        (F.col("a_n_dated").cast(dec) * F.col("b_n_dated").cast(dec)).alias("dated_pairs"),
        (F.col("a_n_dated").cast(dec) * F.col("b_day_sum").cast(dec)
         - F.col("b_n_dated").cast(dec) * F.col("a_day_sum").cast(dec)).alias("diff_sum"),
        # max(b) - min(a) is the largest difference; the second term never
        # exceeds it but makes both join sides read the same statistics, so
        # Spark computes them once and reuses the exchange.
        F.greatest(F.col("b_day_max") - F.col("a_day_min"),
                   F.col("b_day_min") - F.col("a_day_max")).alias("diff_max"),
    )


def _duration_aggregates() -> list[Column]:
    return [
        F.sum("pairs").cast("long").alias("transitions"),
        round1(F.try_divide(F.sum("diff_sum").cast("double"),
                            F.sum("dated_pairs").cast("double"))).alias("avg_days_in_stage"),
        F.max("diff_max").cast("int").alias("max_days_in_stage"),
        F.min("from_order").alias("_order"),
    ]


def stage_bottlenecks(transitions: DataFrame) -> DataFrame:
    """Count, mean and maximum days between consecutive stages, in funnel order.

    Equivalent to a self-join of the de-duplicated log on ``candidate_id`` and
    ``stage_order + 1`` (duplicated stages multiply pairs, a skipped stage gives
    none), evaluated without materialising the pairs.
    """
    return (stage_pair_stats(transitions)
            .groupBy("from_stage", "to_stage").agg(*_duration_aggregates())
            .orderBy("_order", "from_stage", "to_stage")
            .drop("_order"))


def department_stage_bottlenecks(transitions: DataFrame, candidates: DataFrame) -> DataFrame:
    """:func:`stage_bottlenecks` per department of the applicant.

    Pairs of log rows without a matching applicant (orphans, placeholders)
    drop out.
    """
    applicants = candidates.select(F.col("id").alias("candidate_id"), "department")
    return (stage_pair_stats(transitions).join(applicants, "candidate_id")
            .groupBy("department", "from_stage", "to_stage").agg(*_duration_aggregates())
            .orderBy("department", "_order", "from_stage", "to_stage")
            .drop("_order"))


# --------------------------------------------------------------------------
# Applicant-snapshot reports


def time_to_hire(candidates: DataFrame) -> DataFrame:
    """Hired applicants per department: count, mean, fastest and slowest pipeline days."""
    days = F.col("time_in_pipeline_days")
    return (candidates.filter(_is_hired())
            .groupBy("department")
            .agg(F.count(F.lit(1)).alias("hired_count"),
                 round1(F.avg(days)).alias("avg_days_to_hire"),
                 F.min(days).alias("fastest_hire"),
                 F.max(days).alias("slowest_hire"))
            .orderBy(F.col("avg_days_to_hire").desc_nulls_last(), "department"))


def source_roi(candidates: DataFrame) -> DataFrame:
    """Hire rate per sourcing channel, with mean quality of all applicants and of hires."""
    quality = F.col("quality_score")
    return (candidates.groupBy("source")
            .agg(F.count(F.lit(1)).alias("total_applicants"),
                 F.count_if(_is_hired()).alias("total_hired"),
                 round1(F.avg(quality)).alias("avg_quality_score"),
                 round1(F.avg(F.when(_is_hired(), quality))).alias("avg_hired_quality"))
            .select("source", "total_applicants", "total_hired",
                    round1(percent("total_hired", "total_applicants")).alias("hire_conversion_pct"),
                    "avg_quality_score", "avg_hired_quality")
            .orderBy(F.col("hire_conversion_pct").desc_nulls_last(), "source"))


def source_conversion_by_department(candidates: DataFrame) -> DataFrame:
    """Channel performance within each department."""
    return (candidates.groupBy("department", "source")
            .agg(F.count(F.lit(1)).alias("total_applicants"),
                 F.count_if(_is_hired()).alias("total_hired"),
                 round1(F.avg(F.when(_is_hired(), F.col("quality_score")))).alias("avg_hired_quality"))
            .select("department", "source", "total_applicants", "total_hired",
                    round1(percent("total_hired", "total_applicants")).alias("hire_conversion_pct"),
                    "avg_hired_quality")
            .orderBy("department", "source"))


def offer_acceptance(candidates: DataFrame) -> DataFrame:
    """Hired / (Offered or Hired) per department; NULL rate (sorted last) without offers."""
    offered = F.col("current_stage").isin(OFFERED, HIRED)
    return (candidates.groupBy("department")
            .agg(F.count_if(offered).alias("total_offered"),
                 F.count_if(_is_hired()).alias("total_accepted"))
            .withColumn("acceptance_rate_pct", round1(percent("total_accepted", "total_offered")))
            .orderBy(F.col("acceptance_rate_pct").desc_nulls_last(), "department"))


def quality_tier(score: Column) -> Column:
    """Screening-quality tier; NULL and sub-40 scores fall in the low tier."""
    return (F.when(score >= 80, F.lit("High (80-100)"))
            .when(score >= 60, F.lit("Medium (60-79)"))
            .otherwise(F.lit("Low (40-59)")))


def quality_vs_outcome(candidates: DataFrame) -> DataFrame:
    """Hire rate and mean pipeline days per quality tier, ordered by tier label."""
    return (candidates.groupBy(quality_tier(F.col("quality_score")).alias("quality_tier"))
            .agg(F.count(F.lit(1)).alias("total_candidates"),
                 F.count_if(_is_hired()).alias("hired"),
                 round1(F.avg("time_in_pipeline_days")).alias("avg_pipeline_days"))
            .select("quality_tier", "total_candidates", "hired",
                    round1(percent("hired", "total_candidates")).alias("hire_rate_pct"),
                    "avg_pipeline_days")
            .orderBy("quality_tier"))


def application_month() -> Column:
    return F.date_format("applied_date", "yyyy-MM")


def monthly_trend(candidates: DataFrame) -> DataFrame:
    """Applications, hires (credited to the application month) and mean quality per month."""
    return (candidates.groupBy(application_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(_is_hired()).alias("hires"),
                 round1(F.avg("quality_score")).alias("avg_quality"))
            .orderBy("month"))


def monthly_trend_by_department(candidates: DataFrame) -> DataFrame:
    """:func:`monthly_trend` per department."""
    return (candidates.groupBy("department", application_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(_is_hired()).alias("hires"),
                 round1(F.avg("quality_score")).alias("avg_quality"))
            .orderBy("department", "month"))


def conversion_rate_measure() -> Column:
    """Dashboard measure: 100 x hired rows / rows, unrounded, 0 over no rows."""
    return F.coalesce(percent(F.count_if(_is_hired()), F.count(F.lit(1))), F.lit(0.0))


def weighted_tth_measure(senior_years: int = 5, senior_weight: float = 1.2) -> Column:
    """Dashboard measure: sum(days x weight) / rows over all applicants, unrounded.

    The weight is ``senior_weight`` for at least ``senior_years`` of
    experience, else 1.0 (also for unknown experience). Rows with unknown days
    add nothing but still count in the divisor.
    """
    weight = F.when(F.col("experience_years") >= senior_years, F.lit(senior_weight)).otherwise(F.lit(1.0))
    return F.try_divide(F.sum(F.col("time_in_pipeline_days").cast("double") * weight),
                        F.count(F.lit(1)).cast("double"))


def conversion_rate(candidates: DataFrame, by: tuple[str, ...] = ("department",)) -> DataFrame:
    """Conversion-rate measure per slice (``by`` columns)."""
    return candidates.groupBy(*by).agg(conversion_rate_measure().alias("conversion_rate"))


def weighted_time_to_hire(candidates: DataFrame, by: tuple[str, ...] = ("department",)) -> DataFrame:
    """Experience-weighted time-to-hire measure per slice (``by`` columns)."""
    return candidates.groupBy(*by).agg(weighted_tth_measure().alias("weighted_tth"))


def dashboard_measures(candidates: DataFrame) -> DataFrame:
    """Both measures for every (department, source, application month) slice."""
    return (candidates.groupBy("department", "source", application_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("applicants"),
                 conversion_rate_measure().alias("conversion_rate"),
                 weighted_tth_measure().alias("weighted_tth")))


def stage_distribution(candidates: DataFrame) -> DataFrame:
    """Applicants per current stage, largest first."""
    return (candidates.groupBy("current_stage").agg(F.count(F.lit(1)).alias("applicants"))
            .orderBy(F.col("applicants").desc(), "current_stage"))


def table_counts(candidates: DataFrame, transitions: DataFrame) -> DataFrame:
    """Rows of the applicant table and distinct log ids of the stage log."""
    applicants = candidates.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("candidates").alias("table_name"), "row_count")
    log = transitions.agg(F.count_distinct("id").alias("row_count")).select(
        F.lit("stage_transitions").alias("table_name"), "row_count")
    return applicants.unionByName(log)


def source_time_to_hire(candidates: DataFrame) -> DataFrame:
    """Speed of each sourcing channel: hires and their mean, fastest and
    slowest pipeline days, fastest channel first (ties by source)."""
    days = F.col("time_in_pipeline_days")
    return (candidates.filter(_is_hired())
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("hired_count"),
                 round1(F.avg(days)).alias("avg_days_to_hire"),
                 F.min(days).alias("fastest_hire"),
                 F.max(days).alias("slowest_hire"))
            .orderBy(F.col("avg_days_to_hire").asc_nulls_last(), "source"))


def stage_aging(candidates: DataFrame, as_of: str, stalled_after_days: int = 30) -> DataFrame:
    """Open applicants (not hired) per current stage and how long they have
    waited since their last stage date, as of ``as_of``.

    ``stalled`` counts applicants waiting more than ``stalled_after_days``;
    waits of applicants without a last stage date are unknown and left out of
    the day statistics.
    """
    waited = F.datediff(F.to_date(F.lit(as_of)), F.col("last_stage_date"))
    return (candidates.filter(~_is_hired())
            .groupBy("current_stage")
            .agg(F.count(F.lit(1)).alias("open_applicants"),
                 round1(F.avg(waited)).alias("avg_days_waiting"),
                 F.max(waited).alias("max_days_waiting"),
                 F.count_if(waited > stalled_after_days).alias("stalled"))
            .orderBy(F.col("open_applicants").desc(), "current_stage"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return; tests compare them.

FUNNEL_CONVERSION_SQL = """
SELECT stage_name, count(DISTINCT candidate_id) AS candidates_at_stage,
       round(100e0 * count(DISTINCT candidate_id) / (SELECT count(*) FROM candidates), 1) AS pct_of_total
FROM stage_transitions GROUP BY stage_name
ORDER BY min(stage_order), stage_name
"""

DEPARTMENT_STAGE_HEATMAP_SQL = """
SELECT c.department, t.stage_name, count(DISTINCT t.candidate_id) AS candidate_count
FROM stage_transitions t JOIN candidates c ON c.id = t.candidate_id
GROUP BY c.department, t.stage_name
ORDER BY c.department, min(t.stage_order), t.stage_name
"""

DEPARTMENT_FUNNEL_SHARE_SQL = """
WITH cells AS (
  SELECT c.department, t.stage_name, count(DISTINCT t.candidate_id) AS candidate_count
  FROM stage_transitions t JOIN candidates c ON c.id = t.candidate_id
  GROUP BY c.department, t.stage_name),
sizes AS (SELECT department, count(*) AS department_applicants FROM candidates GROUP BY department)
SELECT cells.department, stage_name, candidate_count, department_applicants,
       round(100e0 * candidate_count / department_applicants, 1) AS pct_of_department
FROM cells JOIN sizes USING (department)
"""

STAGE_TO_STAGE_CONVERSION_SQL = """
WITH r AS (SELECT stage_order, count(DISTINCT candidate_id) AS reached
           FROM stage_transitions GROUP BY stage_order)
SELECT r.stage_order, r.reached, coalesce(p.reached, 0) AS previous_reached,
       CASE WHEN coalesce(p.reached, 0) = 0 THEN NULL
            ELSE round(100e0 * r.reached / p.reached, 1) END AS step_conversion_pct
FROM r LEFT JOIN r p ON p.stage_order = r.stage_order - 1
WHERE r.stage_order BETWEEN 1 AND 6
ORDER BY r.stage_order
"""

STAGE_BOTTLENECKS_SQL = """
WITH log AS (SELECT DISTINCT * FROM stage_transitions)
SELECT a.stage_name AS from_stage, b.stage_name AS to_stage, count(*) AS transitions,
       round(avg(b.entered_date - a.entered_date), 1) AS avg_days_in_stage,
       CAST(max(b.entered_date - a.entered_date) AS INTEGER) AS max_days_in_stage
FROM log a JOIN log b ON a.candidate_id = b.candidate_id AND b.stage_order = a.stage_order + 1
GROUP BY a.stage_name, b.stage_name
ORDER BY min(a.stage_order), a.stage_name, b.stage_name
"""

DEPARTMENT_STAGE_BOTTLENECKS_SQL = """
WITH log AS (SELECT DISTINCT * FROM stage_transitions)
SELECT c.department, a.stage_name AS from_stage, b.stage_name AS to_stage, count(*) AS transitions,
       round(avg(b.entered_date - a.entered_date), 1) AS avg_days_in_stage,
       CAST(max(b.entered_date - a.entered_date) AS INTEGER) AS max_days_in_stage
FROM log a JOIN log b ON a.candidate_id = b.candidate_id AND b.stage_order = a.stage_order + 1
JOIN candidates c ON c.id = a.candidate_id
GROUP BY c.department, a.stage_name, b.stage_name
"""

TIME_TO_HIRE_SQL = """
SELECT department, count(*) AS hired_count, round(avg(time_in_pipeline_days), 1) AS avg_days_to_hire,
       min(time_in_pipeline_days) AS fastest_hire, max(time_in_pipeline_days) AS slowest_hire
FROM candidates WHERE current_stage = 'Hired'
GROUP BY department ORDER BY avg_days_to_hire DESC NULLS LAST, department
"""

SOURCE_ROI_SQL = """
SELECT source, count(*) AS total_applicants,
       count(*) FILTER (WHERE current_stage = 'Hired') AS total_hired,
       round(100e0 * count(*) FILTER (WHERE current_stage = 'Hired') / count(*), 1) AS hire_conversion_pct,
       round(avg(quality_score), 1) AS avg_quality_score,
       round(avg(CASE WHEN current_stage = 'Hired' THEN quality_score END), 1) AS avg_hired_quality
FROM candidates GROUP BY source ORDER BY hire_conversion_pct DESC, source
"""

SOURCE_CONVERSION_BY_DEPARTMENT_SQL = """
SELECT department, source, count(*) AS total_applicants,
       count(*) FILTER (WHERE current_stage = 'Hired') AS total_hired,
       round(100e0 * count(*) FILTER (WHERE current_stage = 'Hired') / count(*), 1) AS hire_conversion_pct,
       round(avg(CASE WHEN current_stage = 'Hired' THEN quality_score END), 1) AS avg_hired_quality
FROM candidates GROUP BY department, source
"""

OFFER_ACCEPTANCE_SQL = """
SELECT department,
       count(*) FILTER (WHERE current_stage IN ('Offered', 'Hired')) AS total_offered,
       count(*) FILTER (WHERE current_stage = 'Hired') AS total_accepted,
       round(100e0 * count(*) FILTER (WHERE current_stage = 'Hired')
             / nullif(count(*) FILTER (WHERE current_stage IN ('Offered', 'Hired')), 0), 1) AS acceptance_rate_pct
FROM candidates GROUP BY department ORDER BY acceptance_rate_pct DESC NULLS LAST, department
"""

QUALITY_VS_OUTCOME_SQL = """
SELECT CASE WHEN quality_score >= 80 THEN 'High (80-100)'
            WHEN quality_score >= 60 THEN 'Medium (60-79)' ELSE 'Low (40-59)' END AS quality_tier,
       count(*) AS total_candidates,
       count(*) FILTER (WHERE current_stage = 'Hired') AS hired,
       round(100e0 * count(*) FILTER (WHERE current_stage = 'Hired') / count(*), 1) AS hire_rate_pct,
       round(avg(time_in_pipeline_days), 1) AS avg_pipeline_days
FROM candidates GROUP BY 1 ORDER BY 1
"""

MONTHLY_TREND_SQL = """
SELECT strftime(applied_date, '%Y-%m') AS month, count(*) AS applications,
       count(*) FILTER (WHERE current_stage = 'Hired') AS hires,
       round(avg(quality_score), 1) AS avg_quality
FROM candidates GROUP BY 1 ORDER BY 1
"""

MONTHLY_TREND_BY_DEPARTMENT_SQL = """
SELECT department, strftime(applied_date, '%Y-%m') AS month, count(*) AS applications,
       count(*) FILTER (WHERE current_stage = 'Hired') AS hires,
       round(avg(quality_score), 1) AS avg_quality
FROM candidates GROUP BY 1, 2 ORDER BY 1, 2
"""

CONVERSION_RATE_SQL = """
SELECT department, 100e0 * count(*) FILTER (WHERE current_stage = 'Hired') / count(*) AS conversion_rate
FROM candidates GROUP BY department
"""

WEIGHTED_TIME_TO_HIRE_SQL = """
SELECT department,
       sum(time_in_pipeline_days * CASE WHEN experience_years >= 5 THEN 1.2e0 ELSE 1.0e0 END) / count(*) AS weighted_tth
FROM candidates GROUP BY department
"""

DASHBOARD_MEASURES_SQL = """
SELECT department, source, strftime(applied_date, '%Y-%m') AS month, count(*) AS applicants,
       100e0 * count(*) FILTER (WHERE current_stage = 'Hired') / count(*) AS conversion_rate,
       sum(time_in_pipeline_days * CASE WHEN experience_years >= 5 THEN 1.2e0 ELSE 1.0e0 END) / count(*) AS weighted_tth
FROM candidates GROUP BY 1, 2, 3
"""

STAGE_DISTRIBUTION_SQL = """
SELECT current_stage, count(*) AS applicants FROM candidates
GROUP BY current_stage ORDER BY applicants DESC, current_stage
"""

TABLE_COUNTS_SQL = """
SELECT 'candidates' AS table_name, count(*) AS row_count FROM candidates
UNION ALL
SELECT 'stage_transitions', count(DISTINCT id) FROM stage_transitions
"""

SOURCE_TIME_TO_HIRE_SQL = """
SELECT source, count(*) AS hired_count, round(avg(time_in_pipeline_days), 1) AS avg_days_to_hire,
       min(time_in_pipeline_days) AS fastest_hire, max(time_in_pipeline_days) AS slowest_hire
FROM candidates WHERE current_stage = 'Hired'
GROUP BY source ORDER BY avg_days_to_hire NULLS LAST, source
"""

STAGE_AGING_SQL = """
SELECT current_stage, count(*) AS open_applicants,
       round(avg(DATE '2026-07-01' - last_stage_date), 1) AS avg_days_waiting,
       CAST(max(DATE '2026-07-01' - last_stage_date) AS INTEGER) AS max_days_waiting,
       count(*) FILTER (WHERE DATE '2026-07-01' - last_stage_date > 30) AS stalled
FROM candidates WHERE current_stage <> 'Hired'
GROUP BY current_stage ORDER BY open_applicants DESC, current_stage
"""
