"""How many hires to expect in the coming weeks, from who waits at which stage today."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS = 4
LONGEST_WAIT = 60  # days; applicants who wait longer are rarely hired and count through the usual number of hires
_HIRED_ORDER = 6
_LAST_DATE = 2**31 - 1


def _per_week(counts: list[Column]) -> Column:
    """One row for each week with its number of hires."""
    return F.explode(F.array(*(F.struct(F.lit(w).alias("week"), n.cast("double").alias("hires")) for w, n in enumerate(counts, 1))))


def forecast_hires(log: DataFrame, applicants: DataFrame, as_of: dt.date, snapshots: int = 20) -> DataFrame:
    """``department``, ``week`` (1 to 4, from ``as_of``) and ``expected_hires``, for every department and week.

    The log is looked at as it stood on ``snapshots`` earlier days, a week apart, each followed by four known
    weeks. These give the usual number of hires of a department and week, and how often an applicant at a stage
    for so many days was hired in each of the weeks. The forecast is the usual number, corrected by how many
    applicants are at each stage for so many days now. Log rows recorded since ``as_of`` (midnight UTC), rows
    without a date and rows of unknown applicants change nothing. Departments are compared and returned in
    lower case without outer spaces.
    """
    today = (as_of - dt.date(1970, 1, 1)).days
    days = [today, *(today - 7 * (WEEKS + i) for i in range(snapshots))]
    department = F.lower(F.trim("department")).alias("department")
    entered = F.unix_date("entered_date")
    # Distinct first: the entries of a placeholder applicant shrink to a few a day before they are shuffled.
    known = (log.where((F.col("recorded_at") < F.lit(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc))) & F.col("entered_date").isNotNull())
             .where((F.col("stage_order") == _HIRED_ORDER) | (entered >= days[-1] - LONGEST_WAIT))
             .select(F.col("candidate_id").alias("id"), "stage_order", entered.alias("entered"),
                     F.floor(F.unix_seconds("recorded_at") / 86400).alias("recorded")).distinct()
             # A stated number, so that partitions are never merged: these rows need many times their shuffled size in memory.
             .repartition(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
             .join(applicants.select("id", department), "id"))
    hires = known.where(F.col("stage_order") == _HIRED_ORDER).groupBy("id", "department").agg(F.min("entered").alias("hired"))

    # The highest stage and its earliest date as one number a day: an applicant stays one small row until the days are summed up.
    reached = F.shiftleft(F.col("stage_order").cast("bigint"), 32) + (F.lit(_LAST_DATE).cast("bigint") - F.col("entered"))
    by_day = known.groupBy("id", "department").agg(F.array(*(
        F.max(F.when((F.col("recorded") < day) & (F.col("entered") >= day - LONGEST_WAIT), reached)) for day in days)).alias("reached"))
    stage = F.shiftright("last", 32).cast("int")
    waiting = (by_day.join(hires.select("id", "hired"), "id", "left").select("department", "hired", F.posexplode("reached").alias("nth", "last"))
               .where(stage < _HIRED_ORDER).withColumn("day", F.get(F.array(*map(F.lit, days)), F.col("nth")))
               .select("department", "hired", "day", stage.alias("stage"),
                       (F.col("day") - (_LAST_DATE - F.col("last").bitwiseAND(F.lit(2**32 - 1)))).alias("waited")))
    past, week = F.col("day") < today, F.floor((F.col("hired") - F.col("day")) / 7) + 1
    now_and_then = (waiting.groupBy("department", "stage", "waited")
                    .agg(F.count_if(~past).alias("now"), F.count_if(past).alias("then"),
                         *(F.count_if(past & (week == w)).alias(f"hired_{w}") for w in range(1, WEEKS + 1))))
    more = F.col("now") / F.col("then") - 1 / snapshots
    corrections = now_and_then.where("then > 0").select("department", _per_week([F.col(f"hired_{w}") * more for w in range(1, WEEKS + 1)]).alias("w"))
    followed = F.filter(F.array(*map(F.lit, days)), lambda day: (day < today) & (F.col("hired") >= day) & (F.col("hired") < day + 7 * WEEKS))
    usual = (hires.select("department", "hired", F.explode(followed).alias("day"))
             .groupBy("department").agg(*(F.count_if(week == w).alias(f"hired_{w}") for w in range(1, WEEKS + 1)))
             .select("department", _per_week([F.col(f"hired_{w}") / snapshots for w in range(1, WEEKS + 1)]).alias("w")))
    every = applicants.select(department).distinct().select("department", _per_week([F.lit(0)] * WEEKS).alias("w"))
    return (every.unionByName(usual).unionByName(corrections).groupBy("department", F.col("w.week").alias("week"))
            .agg(F.greatest(F.sum("w.hires"), F.lit(0.0)).alias("expected_hires")))
