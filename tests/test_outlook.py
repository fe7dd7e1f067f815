"""The hire forecast and the anonymous applicant table, against known answers and brute force."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from hiresight.operators import anonymity, forecast
from hiresight.sources.storage import read_published
from hiresight.sources.tables import read_table

AS_OF = dt.date(2026, 6, 1)
LOG = "candidate_id bigint, stage_order int, entered_date date, recorded_at timestamp"


def _entry(person: int, stage: int, day: int) -> tuple:
    date = AS_OF + dt.timedelta(day)
    return person, stage, date, dt.datetime.combine(date, dt.time(12), dt.timezone.utc)


def test_forecast_follows_who_is_waiting(spark):
    # Made-up log: one applicant a day, hired after ten days. Twice as many applied in the last five days.
    starts = [*range(-300, 0), *range(-5, 0)]
    log = [_entry(i, 1, day) for i, day in enumerate(starts)] + [_entry(i, 6, day + 10) for i, day in enumerate(starts)]
    log += [(0, 1, None, log[0][3]), *[_entry(-1, 6, -3)] * 50]  # no date, and an applicant who is not in the table
    people = [(i, " Sales" if i % 2 else "sales") for i in range(len(starts))] + [(9999, "Legal")]
    people = spark.createDataFrame(people, "id bigint, department string")
    found = {(r.department, r.week): r.expected_hires for r in forecast.forecast_hires(spark.createDataFrame(log, LOG), people, AS_OF).collect()}
    assert {k: round(v, 6) for k, v in found.items()} == {
        ("sales", 1): 9, ("sales", 2): 10, ("sales", 3): 7, ("sales", 4): 7, **{("legal", w): 0 for w in range(1, 5)}}
    known = [r for r in log if r[3].date() < AS_OF]
    assert {(r.department, r.week): r.expected_hires for r in forecast.forecast_hires(spark.createDataFrame(known, LOG), people, AS_OF).collect()} == found


def test_forecast_of_an_empty_log(spark):
    people = spark.createDataFrame([(1, "Legal")], "id bigint, department string")
    assert [tuple(r) for r in forecast.forecast_hires(spark.createDataFrame([], LOG), people, AS_OF).orderBy("week").collect()] == [
        ("legal", w, 0.0) for w in range(1, 5)]


def test_forecast_sorts_no_rows_to_sum_them_up(spark):
    people = spark.createDataFrame([(1, "Legal")], "id bigint, department string")
    plan = forecast.forecast_hires(spark.createDataFrame([_entry(1, 1, -3)], LOG), people, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def brute_anonymous(people: list[tuple], least: int) -> Counter:
    """Groups are the first six values of each row, in the order of ``GROUP``."""
    rest, out = people, Counter()
    for i in range(7):
        if i:
            blank = anonymity.GROUP.index(anonymity.BLANKED[i - 1])
            rest = [(*r[:blank], None, *r[blank + 1:]) for r in rest]
        sizes = Counter(r[:6] for r in rest)
        out.update(r for r in rest if sizes[r[:6]] >= least)
        rest = [r for r in rest if sizes[r[:6]] < least]
    return out


def _reduced(rows) -> list[tuple]:
    return [(r.department, r.source, r.applied_date.strftime("%Y-%m"), r.role, (r.experience_years or 0) >= 5, r.location,
             r.current_stage, r.quality_score, r.time_in_pipeline_days) for r in rows]


def test_anonymous_groups_equal_brute_force(spark, odd_dir):
    people = read_table(spark, odd_dir, "candidates")
    # Smaller groups reach more rounds; the last rows make one group that holds a third of the table.
    hot = people.limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(people.count() // 2)))).drop("copy")
    for table, least in ((people, 10), (people, 3), (people.unionByName(hot), 40), (people.limit(5), 10), (people.limit(0), 10)):
        table = spark.createDataFrame(table.collect(), table.schema)
        found = anonymity.anonymous_applicants(table, least)
        assert Counter(map(tuple, found.collect())) == brute_anonymous(_reduced(table.collect()), least)
