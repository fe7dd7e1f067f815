"""Funnel report jobs over a landing folder (``candidates``, ``stage_transitions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiresight.operators import funnel as ops
from hiresight.operators import history, ordering, quality
from hiresight.sources.tables import read_table


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_transitions")


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all applicants that ever entered each stage, in funnel order."""
    return ops.funnel_conversion(_log(spark, data_dir), _candidates(spark, data_dir))


def approx_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel conversion with sketch-estimated distinct applicants."""
    return ops.approx_funnel_conversion(_log(spark, data_dir), _candidates(spark, data_dir))


def department_stage_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct applicants per department and stage."""
    return ops.department_stage_heatmap(_log(spark, data_dir), _candidates(spark, data_dir))


def approx_department_stage_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department x stage heatmap with sketch-estimated counts."""
    return ops.approx_department_stage_heatmap(_log(spark, data_dir), _candidates(spark, data_dir))


def department_funnel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap cells as a share of each department's applicants."""
    return ops.department_funnel_share(_log(spark, data_dir), _candidates(spark, data_dir))


def stage_to_stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of applicants at each stage order who reached the next one."""
    return ops.stage_to_stage_conversion(_log(spark, data_dir))


def stage_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and maximum days between consecutive stages."""
    return ops.stage_bottlenecks(_log(spark, data_dir))


def department_stage_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive-stage durations per department."""
    return ops.department_stage_bottlenecks(_log(spark, data_dir), _candidates(spark, data_dir))


def time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires and their pipeline days per department, slowest first."""
    return ops.time_to_hire(_candidates(spark, data_dir))


def source_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire rate and mean quality per sourcing channel, best rate first."""
    return ops.source_roi(_candidates(spark, data_dir))


def source_conversion_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel performance within each department."""
    return ops.source_conversion_by_department(_candidates(spark, data_dir))


def offer_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hired over offered per department, departments without offers last."""
    return ops.offer_acceptance(_candidates(spark, data_dir))


def quality_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire rate and pipeline days per screening-quality tier."""
    return ops.quality_vs_outcome(_candidates(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, hires and mean quality per application month."""
    return ops.monthly_trend(_candidates(spark, data_dir))


def monthly_trend_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend per department."""
    return ops.monthly_trend_by_department(_candidates(spark, data_dir))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard measure: percentage of applicants hired, per department."""
    return ops.conversion_rate(_candidates(spark, data_dir))


def weighted_time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard measure: experience-weighted pipeline days, per department."""
    return ops.weighted_time_to_hire(_candidates(spark, data_dir))


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dashboard measures per department, channel and application month."""
    return ops.dashboard_measures(_candidates(spark, data_dir))


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants per current stage, largest first."""
    return ops.stage_distribution(_candidates(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the applicant table and distinct ids of the stage log."""
    return ops.table_counts(_candidates(spark, data_dir), _log(spark, data_dir))


def explode_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage histories as one log row per stage entered."""
    return history.explode_stage_history(_log(spark, data_dir), _candidates(spark, data_dir))


def summarize_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stage, dates, days in pipeline and skills from stage histories."""
    return history.summarize_candidates(_log(spark, data_dir), _candidates(spark, data_dir))


def stage_summary_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants whose stored stage summary disagrees with their log."""
    return history.stage_summary_mismatches(_log(spark, data_dir), _candidates(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL, primary-key and foreign-key violations of both funnel tables."""
    return quality.check_constraints(_candidates(spark, data_dir), _log(spark, data_dir))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1..N log sequence numbers in a global order."""
    return ordering.assign_row_ids(_log(spark, data_dir))


def source_time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires and their pipeline days per sourcing channel, fastest first."""
    return ops.source_time_to_hire(_candidates(spark, data_dir))


def stage_aging(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01") -> DataFrame:
    """Open applicants per stage and their wait, as of ``as_of`` (the day after
    the sample folder's last application date by default)."""
    return ops.stage_aging(_candidates(spark, data_dir), as_of)
