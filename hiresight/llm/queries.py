"""Corpus jobs over the ``documents`` table of a landing folder, one result row per document or piece.

Results carry sizes and digests instead of texts, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm import (
    best_fit,
    byte_bpe,
    filter_audit,
    fingerprints,
    packing,
    passages,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    toxicity,
)
from hiresight.llm.scratch import saved
from hiresight.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality_rules.apply_rules(_documents(spark, data_dir), measures=measures)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (judged.select("doc_id", *(f"quality.{m}" for m in measures), "quality.kept")
            .select("doc_id", *measures, failed.alias("base_failed"), "kept"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text they decode to."""
    ids = _documents(spark, data_dir).select("doc_id", byte_bpe.token_ids(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decoded(F.col("ids")), 256).alias("decoded_sha256"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among the near-duplicates linked to it."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of documents with nearly equal bytes, and each document's place in its shard."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        sharding.shard_key(text, F.col("doc_id")).alias("key"))
    return sharding.shard_by_bytes(rows, "key", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of tokenised documents and their places in sequences of at most 1024 tokens."""
    return packing.pack_documents(_documents(spark, data_dir))


def text_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of each document, the chance that it is well-formed, and whether to keep it."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels"))
    return quality_classifier.select_documents(docs, labels).select("doc_id", "expected_grade", "well_formed", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the ids is held out of training."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train_toxicity(docs, labels.where(~held_out), F.col("toxic"))
    scored = toxicity.toxicity(docs.select("doc_id", "text"), model, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _listed(kinds: list[str]) -> Column:
    """``kind:start:stop`` of all spans, by kind and start, joined by commas."""
    def listed(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["stop"]))
    return F.array_join(F.concat(*map(listed, kinds)), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    kinds = [kind for kind, *_ in pii.KINDS]
    return pii.find_personal_data(_documents(spark, data_dir), ["doc_id"]).select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(_listed(kinds), 256).alias("base_sha256"), _listed([*kinds, "learnt"]).alias("spans"))


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are.

    The edited version ends in the start of the next document instead of its own second half.
    """
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    rows = (fingerprints.with_next_text(_documents(spark, data_dir))
            .select("doc_id", text.alias("text"), following.alias("following"), F.char_length(text).alias("n_chars")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("following", half))
    versions = {"own": F.col("text"), "edited": F.col("edited"), "next": F.col("following")}
    keys = rows.withColumn("edited", edited).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), *(fingerprints.paragraph_keys(v).alias(k) for k, v in versions.items()))
    keys = saved(keys, "paragraph-keys")
    sketches = saved(keys.select("*", *(fingerprints.sketch(F.col(k)).alias(f"{k}_cells") for k in versions)), "sketches")
    pairs = sketches.select("row", F.explode(F.array(*(
        F.struct(F.lit(other).alias("other"), fingerprints.subtract(F.col("own_cells"), F.col(f"{other}_cells")).alias("cells"),
                 F.col("own").alias("old"), F.col(other).alias("new")) for other in ("edited", "next")))).alias("pair")).select("row", "pair.*")
    differing = fingerprints.find_differences(pairs, ["row", "other"]).groupBy("row").agg(
        *(F.count_if(F.col("other") == other).alias(f"d_{other}") for other in ("edited", "next")))

    def alike(other: str) -> Column:
        return (1 - F.coalesce(f"d_{other}", F.lit(0)) / (F.size("own") + F.size(other))).alias(f"near_{other}")

    def spelled(cells: str) -> Column:
        return F.array_join(F.transform(cells, lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))), "")
    return sketches.join(differing, "row", "left").select(
        "doc_id", "n_chars", "edited_sha256", spelled("own_cells").alias("fingerprint"),
        spelled("edited_cells").alias("edited_fingerprint"), alike("edited"), alike("next"))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a 50-word passage of an earlier one, and what is left."""
    left = passages.remove_repeated_passages(_documents(spark, data_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of tokenised documents and their slots in as few sequences of 1024 tokens as best fit finds."""
    return best_fit.pack_documents(_documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, alone and in each of their orders."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return filter_audit.audit_filters(filter_audit.failure_counts(_documents(spark, data_dir), labels))
