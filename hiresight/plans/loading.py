"""Loading jobs: reading raw tables strictly and seeding the funnel tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.operators import cleaning, funnel, history
from hiresight.operators.ordering import assign_dense_ids
from hiresight.session import job_dir, run_dir
from hiresight.sources import storage
from hiresight.sources.tables import read_table, scan_table, table_path

SUMMARY_COLUMNS = ["current_stage", "applied_date", "last_stage_date", "time_in_pipeline_days", "skills"]


def scan_stage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage log exactly as stored, read strictly under its declared schema."""
    return scan_table(spark, table_path(data_dir, "stage_transitions"), "stage_transitions")


def seeded_tables(transitions: DataFrame, candidates: DataFrame,
                  ranked: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The applicant table and the stage table rebuilt from stage histories.

    Applicants with a non-empty history take the summarised current stage,
    dates, days and skills; the stage table gets dense ids in the order of
    applicant, then stage. ``ranked`` may pass a precomputed stage ranking.
    """
    summary = history.summarize_candidates(transitions, candidates, ranked)
    joined = candidates.join(summary.select("id", *[F.col(c).alias(f"_s_{c}") for c in SUMMARY_COLUMNS],
                                            F.lit(True).alias("_has_history")), "id", "left")
    applicants = joined.select(*[
        F.when(F.col("_has_history"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in SUMMARY_COLUMNS
        else F.col(c) for c in candidates.columns])
    stages = assign_dense_ids(history.explode_stage_history(transitions, candidates, ranked),
                              [F.col("candidate_id").asc(), F.col("stage_order").asc()], "id")
    return applicants, stages.select("id", "candidate_id", "stage_name", "stage_order", "entered_date")


def seed_funnel_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole loading job: build and publish both funnel tables, then report on them.

    Publishes ``candidates`` and ``stage_transitions`` under ``output_dir``
    (a rerun publishes identical new versions), then publishes
    ``table_counts`` and ``stage_distribution`` computed on the written
    tables. Returns the published stage table.
    """
    out = output_dir or job_dir(spark, "funnel_tables")
    log = read_table(spark, data_dir, "stage_transitions")
    candidates = read_table(spark, data_dir, "candidates")
    # Both tables derive from one stage ranking; keep it until both are written.
    ranked = history.ranked_history(log, candidates).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        applicants, stages = seeded_tables(log, candidates, ranked)
        written_applicants, written_stages = storage.publish_all(
            [(applicants, f"{out}/candidates"), (stages, f"{out}/stage_transitions")])
    finally:
        ranked.unpersist()
    storage.publish_all([(funnel.table_counts(written_applicants, written_stages), f"{out}/table_counts"),
                         (funnel.stage_distribution(written_applicants), f"{out}/stage_distribution")])
    return written_stages


def clean_funnel_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole cleaning job: publish clean applicant and stage tables, and the faulty log rows with their issue.

    Publishes ``candidates``, ``stage_transitions`` and ``quarantined_transitions`` under ``output_dir``; a rerun
    replaces all three. Returns every log row with its issue (NULL: clean).
    """
    out = output_dir or job_dir(spark, "clean_tables")
    applicants = storage.publish_and_read(cleaning.clean_applicants(read_table(spark, data_dir, "candidates")), f"{out}/candidates")
    judged = storage.publish_and_read(cleaning.judge_log(read_table(spark, data_dir, "stage_transitions"), applicants),
                                      run_dir(spark, "judged_log"))
    clean, faulty = storage.publish_all([(judged.where("issue IS NULL").drop("issue"), f"{out}/stage_transitions"),
                                         (judged.where("issue IS NOT NULL"), f"{out}/quarantined_transitions")])
    return clean.withColumn("issue", F.lit(None).cast("string")).unionByName(faulty)
