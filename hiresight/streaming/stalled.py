"""Alerts for applicants for whom nothing has happened for 30 days, raised while the stage log streams in.

Time is the log's own: it is as late as the latest row that arrived, of any applicant. Each moment at which
something was recorded for an applicant starts a wait. The kept waits hold the time at which each of them
becomes an alert, so when time moves on, alerts fall due for applicants without any new row, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiresight.schemas import HIRED, STAGES
from hiresight.session import run_dir
from hiresight.sources import storage
from hiresight.streaming.common import run, stream_table

MAX_WAIT = "INTERVAL '720' HOUR"
PLACEHOLDER = 0  # the applicant id of log rows that belong to nobody
ALERT = ["candidate_id", "waiting_since", "stage_order", "alerted_at"]


def find_waits(entries: DataFrame) -> DataFrame:
    """One row per applicant and moment of ``entries`` (``candidate_id``, ``waiting_since``, ``entered_order``).

    ``stage_order`` is the highest stage reached by then. ``alerted_at`` is when the wait becomes an alert, or
    NULL if something happened in time or the applicant was hired. Repeated entries change nothing.
    """
    by_time = Window.partitionBy("candidate_id").orderBy("waiting_since")
    due, following = F.col("waiting_since") + F.expr(MAX_WAIT), F.lead("waiting_since").over(by_time)
    stalls = (following.isNull() | (following > due)) & ~F.col("stage_order").eqNullSafe(STAGES.index(HIRED))
    return (entries.groupBy("candidate_id", "waiting_since").agg(F.max("entered_order").alias("entered_order"))
            .withColumn("stage_order", F.max("entered_order").over(by_time))
            .withColumn("alerted_at", F.when(stalls, due)))


def _log_time(spark: SparkSession, root: str) -> int | None:
    """The latest moment that the kept log has reached, in microseconds; None before the first row."""
    if storage.current_version(spark, f"{root}/clock") is None:
        return None
    return storage.read_published(spark, f"{root}/clock").first()[0]


def _due(until: int | None) -> Column:
    return F.col("alerted_at") <= F.timestamp_micros(F.lit(until).cast("bigint"))


def keep_stalled_alerts(log_stream: DataFrame, root: str, checkpoint: str, until_caught_up: bool = True,
                        buckets: int = 64):
    """Keep the waits of all applicants under ``root`` and write every alert to ``root/notices`` as it falls due.

    A notice has ``raised`` true for a new alert, and false for one that a late row disproved. A late row that
    only changes the stage of an alert withdraws it and raises the corrected one. Notices of a micro-batch are
    published before its waits, and only once, so a batch that is repeated after a failure repeats no notice.
    Only the hash buckets of applicants with new rows are rewritten.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest, before = batch.agg(F.unix_micros(F.max("recorded_at"))).first()[0], _log_time(spark, root)
        if latest is None:
            return
        now = latest if before is None else max(before, latest)

        def notify(held: DataFrame, merged: DataFrame, others: DataFrame) -> None:
            changes = (merged.where(_due(now)).select(*ALERT, F.lit(1).alias("n"))
                       .unionByName(others.where(_due(now) & ~_due(before)).select(*ALERT, F.lit(1).alias("n")))
                       .unionByName(held.where(_due(before)).select(*ALERT, F.lit(-1).alias("n")))
                       .groupBy(*ALERT).agg(F.sum("n").alias("n")).where("n <> 0"))
            storage.publish_batch(changes.select(*ALERT, (F.col("n") > 0).alias("raised")), f"{root}/notices", batch_id)

        entries = batch.where(F.col("candidate_id") != PLACEHOLDER).select(
            "candidate_id", F.col("recorded_at").alias("waiting_since"), F.col("stage_order").alias("entered_order"))
        storage.merge_buckets(find_waits(entries), f"{root}/waits", ["candidate_id"],
                              lambda held, new: find_waits(held.unionByName(new)), buckets=buckets, before_publishing=notify)
        if now != before:
            storage.publish(spark.createDataFrame([(now,)], "recorded_until bigint"), f"{root}/clock")

    return run(log_stream.writeStream.foreachBatch(merge), checkpoint, until_caught_up)


def standing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts raised so far and not withdrawn."""
    try:
        waits = storage.read_published(spark, f"{root}/waits")
    except FileNotFoundError:  # no applicant yet
        return spark.createDataFrame([], "candidate_id bigint, waiting_since timestamp, stage_order int, alerted_at timestamp")
    return waits.where(_due(_log_time(spark, root))).select(*ALERT)


def stream_stalled_applicants(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the stage log of ``data_dir`` to the end and return the standing alerts."""
    out = output_dir or run_dir(spark, "stalled_applicants")
    keep_stalled_alerts(stream_table(spark, data_dir, "stage_transitions"), out, f"{out}/checkpoint")
    return standing_alerts(spark, out)


STALLED_APPLICANTS_SQL = """
WITH moments AS (
  SELECT candidate_id, recorded_at AS waiting_since, max(stage_order) AS entered_order
  FROM stage_transitions WHERE candidate_id <> 0 GROUP BY ALL),
waits AS (
  SELECT candidate_id, waiting_since, max(entered_order) OVER by_time AS stage_order,
         waiting_since + INTERVAL 720 HOUR AS alerted_at, lead(waiting_since) OVER by_time AS following
  FROM moments WINDOW by_time AS (PARTITION BY candidate_id ORDER BY waiting_since))
SELECT candidate_id, waiting_since, stage_order, alerted_at FROM waits
WHERE (following IS NULL OR following > alerted_at) AND stage_order IS DISTINCT FROM 6
  AND alerted_at <= (SELECT max(recorded_at) FROM stage_transitions)
"""
