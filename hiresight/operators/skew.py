"""Joins in which one key may own much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1000  # a key is frequent when it has more than one row in this many


def join_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``facts`` (at most one row for each ``key``), NULL where there are none.

    Fewer than ``FREQUENT`` keys can be frequent. Their facts are broadcast, so their rows stay where they
    are; all other rows are shuffled, and no key among them is large. Rows with a NULL key match nothing.
    """
    total = rows.count()
    frequent = [r[0] for r in rows.groupBy(key).count().where(F.col("count") * FREQUENT > total).collect() if r[0] is not None]
    often = F.coalesce(F.col(key).isin(frequent), F.lit(True))  # NULL keys stay where they are, too
    return (rows.where(often).join(F.broadcast(facts.where(F.col(key).isin(frequent))), key, "left")
            .unionByName(rows.where(~often).join(facts, key, "left")))
