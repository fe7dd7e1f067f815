"""Accounts with a similar mix of programming languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def similar_accounts(totals: DataFrame, scores: DataFrame, top: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts most similar to each one of ``top``: ``username, rank, similar_username, similarity``.

    ``totals`` has the bytes of each account and language. Two accounts are as similar as their shares of bytes
    overlap (0 to 1). Ties go to the better overall score, then to the smaller name. ``top`` must be a short
    list, as its mixes are sent to every task; all other accounts stay where they are until only the best few
    of each task are left.
    """
    share = F.col("total_bytes") / F.sum("total_bytes").over(Window.partitionBy("username"))
    # Decimals add up to the same sum in any order.
    mixes = totals.where("total_bytes > 0").select("username", "language", share.cast("decimal(20,18)").alias("share"))
    wanted = mixes.join(F.broadcast(top.select("username")), "username").select(
        F.col("username").alias("wanted"), "language", F.col("share").alias("wanted_share"))
    overlap = F.round(F.sum(F.least("share", "wanted_share")), 4).cast("double")
    pairs = (mixes.join(F.broadcast(wanted), "language").where("username <> wanted")
             .groupBy("username", "wanted").agg(overlap.alias("similarity")).where("similarity > 0")
             .join(scores.select("username", "overall_score"), "username"))
    best = Window.partitionBy("wanted").orderBy(F.desc("similarity"), F.desc("overall_score"), "username")
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("wanted").alias("username"), "rank", F.col("username").alias("similar_username"), "similarity"))
