"""How long applicants stay in each stage, from small summaries that can be combined over any months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Quantile sketches with k = 800 place a value within 0.4 % of its rank and take a few kilobytes.
_SKETCH_SIZE = 800


def stage_durations(transitions: DataFrame, candidates: DataFrame) -> DataFrame:
    """``month, stage_order, days``: from the first entry into a stage to that into the next one entered.

    Only known applicants count. The log is reduced to one row for each applicant and stage first, so
    repeated rows change nothing and a placeholder applicant is small when it is dropped.
    """
    entries = (transitions.where("entered_date IS NOT NULL").groupBy("candidate_id", "stage_order").agg(F.min("entered_date").alias("entered"))
               .join(candidates.select(F.col("id").alias("candidate_id")), "candidate_id", "left_semi"))
    left = F.lead("entered").over(Window.partitionBy("candidate_id").orderBy("stage_order"))
    return (entries.withColumn("left", left).where("left IS NOT NULL")
            .select(F.date_format("entered", "yyyy-MM").alias("month"), "stage_order", F.datediff("left", "entered").alias("days")))


def summarize_durations(durations: DataFrame) -> DataFrame:
    """One small row for each month and stage: the number of durations and a sketch of their distribution."""
    return durations.groupBy("month", "stage_order").agg(
        F.count("*").alias("durations"), F.kll_sketch_agg_bigint(F.col("days").cast("long"), _SKETCH_SIZE).alias("sketch"))


def duration_percentiles(summaries: DataFrame, by: list[str]) -> DataFrame:
    """Count, median and 90th percentile of days for each group of ``summaries``.

    ``by`` is ``["month", "stage_order"]`` for single months, or ``["stage_order"]`` for all months that
    ``summaries`` holds: filter it to a span of months first. The log is not read again.
    """
    merged = summaries.groupBy(*by).agg(F.sum("durations").alias("durations"), F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"))

    def days(share: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int")
    return merged.select(*by, "durations", days(0.5).alias("median_days"), days(0.9).alias("p90_days"))
