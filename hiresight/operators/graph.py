"""Connected components of a table of links, by joins that never gather a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.session import run_dir
from hiresight.sources.storage import publish_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); component: its smallest node.

    Alternates two steps until nothing moves. Large star: each node links its larger neighbours to the
    smallest node it sees. Small star: each node links its smaller neighbours and itself to the smallest of
    them. Both keep components whole, and the number of rounds grows with the logarithm of the longest
    path. Grouping is by minimum only, so a hub is combined before the shuffle. Each round is written to
    the shared folder, which cuts the lineage.
    """
    root = run_dir(links.sparkSession, "components")
    links, seen = publish_and_read(links.select("a", "b").where("a <> b").distinct(), root), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        low = large.groupBy("b").agg(F.min("a").alias("m"))
        small = (large.join(low, "b").select(F.col("m").alias("a"), F.col("a").alias("b")).where("a <> b")
                 .unionByName(low.select(F.col("m").alias("a"), "b")).distinct())
        links = publish_and_read(small, root)
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
