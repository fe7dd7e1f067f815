"""Prepares a text corpus for training: from raw documents to packed token sequences.

Each stage takes what the stage before it kept and decides on all of it. ``run`` writes every stage's
result as Parquet to the cluster's shared folder, so a lost executor costs a stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm import packing, passages, pii, quality_classifier, simhash
from hiresight.llm.scratch import saved
from hiresight.sources.tables import table_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a classifier, fitted on the rated ones, takes for well-formed text."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality_classifier.select_documents(docs, labels).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 or more words that an earlier document holds."""
    left = passages.remove_repeated_passages(docs).select(*docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("long"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and lay them out in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``; returns the last one's result."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
