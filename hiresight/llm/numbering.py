"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, bucket: str, order: list[str], into: str) -> DataFrame:
    """Number the rows of each ``group`` 0, 1, 2, ... in the new column ``into``.

    ``bucket`` splits a group into ordered parts small enough for one task: parts are numbered
    separately (by ``order``) and shifted by the row counts of the parts before them, so a group that
    holds most of the table is never gathered.
    """
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, bucket).agg(F.count("*").alias("_rows"))
    shifts = counts.select(group, bucket, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order))
    return (rows.withColumn("_inside", inside).join(shifts, [group, bucket])
            .withColumn(into, F.col("_shift") + F.col("_inside") - 1).drop("_inside", "_shift"))
