"""Bounded samples of labelled documents, and texts joined to them without moving the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, rows: int, key: str = "doc_id") -> DataFrame:
    """``key``, ``label`` and the columns of ``docs`` for at most ``rows`` documents of each label.

    Documents are picked by a hash of ``key``, so the sample is the same in every run. Rows without a
    key or label are left out; of several labels of one document the smallest counts. The picked keys,
    at most ``rows`` for each label, are sent to the scan of ``docs``, which is never shuffled.
    """
    known = (labels.select(F.col(key), label.alias("label")).dropna()
             .groupBy(key).agg(F.min("label").alias("label")))
    values = [r[0] for r in known.select("label").distinct().collect()]
    if not values:
        return docs.drop("label").limit(0).withColumn("label", F.lit(None).cast("int"))
    picked = [known.where(F.col("label") == v).orderBy(F.xxhash64(key), key).limit(rows) for v in values]
    chosen = picked[0]
    for more in picked[1:]:
        chosen = chosen.unionByName(more)
    return docs.drop("label").join(F.broadcast(chosen), key)
