"""A copy of the applicant table in which nobody can be singled out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.operators.skew import join_facts
from hiresight.session import ensure_checkpoint_dir

GROUP = ["department", "source", "month", "role", "experienced", "location"]
BLANKED = ["location", "experienced", "role", "month", "source", "department"]  # in this order
_MEASURES = ["current_stage", "quality_score", "time_in_pipeline_days"]


def _key(blanked: list[str]) -> Column:
    """The group values as text, without the blanked ones; NULLs are left out and so equal each other."""
    return F.to_json(F.struct(F.lit(len(blanked)).alias("round"), *(c for c in GROUP if c not in blanked)))


def anonymous_applicants(applicants: DataFrame, least: int = 10) -> DataFrame:
    """Applicants reduced to six group columns and three measures, each group shared by at least ``least``.

    Whoever shares all six values with enough others is released as is. For the rest one more column is blanked
    in each round, in the order of ``BLANKED``, and those who now share their values with enough others of the
    rest are released. Whoever is left after the last round is missing from the result. One row per released
    applicant; equal rows stay.
    """
    ensure_checkpoint_dir(applicants.sparkSession)
    people = applicants.select(
        "department", "source", F.date_format("applied_date", "yyyy-MM").alias("month"), "role",
        F.coalesce(F.col("experience_years") >= 5, F.lit(False)).alias("experienced"), "location", *_MEASURES).withColumn("_group", _key([]))
    # The rounds work on group sizes, so a large group is one row. Each round takes what the one before it left.
    groups = people.groupBy("_group", *GROUP).count().checkpoint()
    rest, released = groups.select(*GROUP, "count"), []
    for i in range(len(BLANKED) + 1):
        blanked = BLANKED[:i]
        if i:
            rest = (rest.where(F.col("count") < least).withColumn(BLANKED[i - 1], F.lit(None).cast(rest.schema[BLANKED[i - 1]].dataType))
                    .groupBy(*GROUP).agg(F.sum("count").alias("count")).checkpoint())
        released.append(rest.where(F.col("count") >= least).select(_key(blanked).alias("_shared"), F.lit(i).alias("_round"), F.struct(*GROUP).alias("_as")))
    keys = F.explode(F.array(*(_key(BLANKED[:i]) for i in range(len(BLANKED) + 1)))).alias("_shared")
    # A group's values are released in one round only, but later rounds may release equal values of others.
    shown = (groups.select("_group", keys).join(reduce(DataFrame.unionByName, released), "_shared")
             .groupBy("_group").agg(F.min_by("_as", "_round").alias("_as")))
    return join_facts(people.select("_group", *_MEASURES), shown, "_group").where("_as IS NOT NULL").select("_as.*", *_MEASURES)
