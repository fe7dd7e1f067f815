"""Funnel tables kept current while the stage log streams in."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.functions.numeric import percent, round1
from hiresight.session import run_dir
from hiresight.sources import storage
from hiresight.sources.tables import read_table
from hiresight.streaming.common import run, stream_table

ENTRY_KEY = ["entered_date", "stage_order", "stage_name"]


def stage_entry_counts(log_stream: DataFrame) -> DataFrame:
    """Streaming count of distinct log ids per (entered date, stage order, stage name).

    Ids are de-duplicated across all micro-batches (exact state, no watermark,
    so a row logged months late still counts); the aggregate emits only the
    days a batch changed.
    """
    return (log_stream.dropDuplicates(["id"])
            .groupBy(*ENTRY_KEY).agg(F.count(F.lit(1)).alias("entries")))


def keep_stage_entries(log_stream: DataFrame, table_root: str, checkpoint: str,
                       until_caught_up: bool = True):
    """Merge the changed daily counts into the published table at ``table_root``."""
    def merge(batch: DataFrame, _batch_id: int) -> None:
        storage.upsert_published(batch, table_root, ENTRY_KEY, "entries")

    writer = stage_entry_counts(log_stream).writeStream.outputMode("update").foreachBatch(merge)
    return run(writer, checkpoint, until_caught_up)


def stream_stage_entries(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the stage log of ``data_dir`` to the end and return the daily counts."""
    out = output_dir or run_dir(spark, "stage_entries")
    keep_stage_entries(stream_table(spark, data_dir, "stage_transitions"), f"{out}/table", f"{out}/checkpoint")
    return storage.read_published(spark, f"{out}/table")


STAGE_KEY = ["stage_name"]


def _pairs_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct (stage name, applicant) pairs of each block of rows, with their smallest stage order."""
    for batch in batches:
        pairs = pa.table(batch).group_by(["stage_name", "candidate_id"]).aggregate([("stage_order", "min")])
        yield from (pairs.select(["stage_name", "candidate_id", "stage_order_min"])
                    .rename_columns(["stage_name", "candidate_id", "stage_order"]).to_batches())


def stage_reach_counts(log_stream: DataFrame) -> DataFrame:
    """Streaming exact distinct applicants per stage name.

    State holds each distinct (stage name, applicant) pair once, so a row or
    applicant arriving twice counts once. Repeats are first dropped where they
    are read (streaming de-duplication has no such step), so an applicant id
    that fills much of the log sends few rows to the task that keeps its state.
    """
    pairs = log_stream.select("stage_name", "candidate_id", "stage_order").mapInArrow(
        _pairs_once, "stage_name string, candidate_id bigint, stage_order int")
    return (pairs.dropDuplicates(["stage_name", "candidate_id"])
            .groupBy("stage_name")
            .agg(F.count(F.lit(1)).alias("candidates_at_stage"), F.min("stage_order").alias("first_order")))


def keep_funnel_counts(log_stream: DataFrame, table_root: str, checkpoint: str,
                       until_caught_up: bool = True):
    def merge(batch: DataFrame, _batch_id: int) -> None:
        storage.upsert_published(batch, table_root, STAGE_KEY, "candidates_at_stage")

    writer = stage_reach_counts(log_stream).writeStream.outputMode("update").foreachBatch(merge)
    return run(writer, checkpoint, until_caught_up)


def funnel_from_counts(counts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Funnel conversion from the kept counts and the (static) applicant table."""
    total = candidates.select(F.count(F.lit(1))).scalar()
    return (counts.select("stage_name", "candidates_at_stage",
                          round1(percent("candidates_at_stage", total)).alias("pct_of_total"), "first_order")
            .orderBy("first_order", "stage_name").drop("first_order"))


def stream_funnel_conversion(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the stage log of ``data_dir`` to the end and return funnel conversion."""
    out = output_dir or run_dir(spark, "funnel_counts")
    keep_funnel_counts(stream_table(spark, data_dir, "stage_transitions"), f"{out}/table", f"{out}/checkpoint")
    return funnel_from_counts(storage.read_published(spark, f"{out}/table"),
                              read_table(spark, data_dir, "candidates"))


STAGE_ENTRIES_SQL = """
SELECT entered_date, stage_order, stage_name, count(DISTINCT id) AS entries
FROM stage_transitions GROUP BY entered_date, stage_order, stage_name
"""
