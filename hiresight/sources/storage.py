"""Writing tables: atomic full refresh, append and upsert on plain files.

No table format with transactions is assumed. A *published table* is a root
folder holding one sub-folder per version plus a small ``_published`` log:

* a refresh writes the new content to a fresh version folder, and only after
  that write has fully committed appends the version's name to the log;
* readers take the greatest name in the log.

A table that takes many small merges is split into hash buckets. A merge then
writes and logs only the buckets it changes (``<version>/_bucket=<n>``), and
readers take the latest folder of each bucket.

So a reader sees either the old or the new content, never a mix; a refresh
that stops half-way leaves an unpublished folder that no reader looks at, and
rerunning it publishes the same content again. A job never writes into the
version it reads. Old versions are kept (retention is left to the operator).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "_published"


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, fmt: str = "parquet", partition_by: list[str] | None = None,
            options: dict[str, str] | None = None) -> str:
    """Write ``df`` as the new version of the table at ``root``; return the version name."""
    root = root.rstrip("/")
    version = _new_version()
    writer = df.write.format(fmt).options(**(options or {})).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{root}/{version}")
    _announce(df.sparkSession, root, [version])
    return version


def _announce(spark: SparkSession, root: str, folders: list[str]) -> None:
    """Make written folders part of the table, all at once."""
    spark.createDataFrame([(f,) for f in folders], "value string").coalesce(1).write.mode("append").text(f"{root}/{_LOG}")


def _current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The latest folder of each bucket of the table at ``root`` (bucket ``""``: the whole table)."""
    try:
        log = spark.read.text(f"{root.rstrip('/')}/{_LOG}")
    except AnalysisException:
        return {}
    bucket = F.regexp_extract("value", "/_bucket=(.*)", 1)
    return {r[0]: f"{root.rstrip('/')}/{r[1]}" for r in log.groupBy(bucket).agg(F.max("value")).collect()}


def current_version(spark: SparkSession, root: str) -> str | None:
    """Name of the latest published version at ``root``, or None."""
    try:
        row = spark.read.text(f"{root.rstrip('/')}/{_LOG}").agg(F.max("value")).first()
    except AnalysisException:
        return None
    return row[0] if row else None


def read_version(spark: SparkSession, root: str, version: str, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    """One published version of the table at ``root``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root.rstrip('/')}/{version}")


def read_published(spark: SparkSession, root: str, fmt: str = "parquet",
                   schema: T.StructType | None = None) -> DataFrame:
    """The current content of the table at ``root``, in buckets or not."""
    folders = _current_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no published table at {root}")
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema is not None else reader).load(list(folders.values()))


def publish_and_read(df: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Publish ``df`` at ``root`` and return the version just written, read back."""
    return read_version(df.sparkSession, root, publish(df, root, fmt), fmt, df.schema)


def publish_all(tables: list[tuple[DataFrame, str]], fmt: str = "parquet") -> list[DataFrame]:
    """Publish several independent tables side by side; return them read back.

    Each publish is its own Spark job; submitting them together lets the
    cluster run them concurrently.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        return list(pool.map(lambda item: publish_and_read(item[0], item[1], fmt), tables))


def overwrite_table(df: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Full refresh: replace the whole content of the table at ``root`` with ``df``.

    Atomic for readers (see the module notes); returns the table read back.
    """
    return publish_and_read(df, root, fmt)


def append_rows(batch: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Append ``batch`` to the append-only table at ``path``; nothing is de-duplicated.

    Existing files are never rewritten: the batch lands as new files committed
    by Spark's output committer. Returns the whole table read back.
    """
    batch.write.format(fmt).mode("append").save(path)
    return batch.sparkSession.read.format(fmt).schema(batch.schema).load(path)


def upsert_by_key(store: DataFrame, batch: DataFrame, key: list[str], newest: str) -> DataFrame:
    """Merge ``batch`` into ``store``: per key the newest row wins.

    Rows are compared on the ``newest`` column; on a tie the batch row wins,
    so a key present in the batch takes the batch's values unless the store
    already holds a strictly newer row (a late, older delivery never
    overwrites newer data). Store rows whose key is not in the batch stay
    unchanged; nothing is deleted; NULL keys equal each other; applying the same batch twice gives the
    same result. Batch rows of one key with equal ``newest`` values are
    ordered by their values, so the merge is deterministic (value columns
    must be orderable types).

    The store is split by the batch's keys (semi and anti join), so only the
    touched store rows are regrouped with the batch; when the batch is small,
    adaptive execution broadcasts its keys and the store is never shuffled.
    The regrouping is an aggregate reduced map-side, so a hot key in the
    batch costs no single task more than its partial aggregates.
    """
    columns = store.columns
    value_cols = [c for c in columns if c not in key]
    keys = batch.select(*(F.col(c).alias(f"_key_{c}") for c in key)).distinct()
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in key))
    untouched = store.join(keys, same, "left_anti")
    touched = store.join(keys, same, "left_semi")
    tagged = (touched.select(*columns, F.lit(0).alias("_from_batch"))
              .unionByName(batch.select(*columns, F.lit(1).alias("_from_batch"))))
    newest_rows = (tagged.groupBy(*key)
                   .agg(F.max_by(F.struct(*value_cols),
                                 F.struct(F.col(newest), F.col("_from_batch"), *value_cols)).alias("_r"))
                   .select(*[F.col(c) if c in key else F.col(f"_r.{c}").alias(c) for c in columns]))
    return untouched.select(*columns).unionByName(newest_rows)


def upsert_published(batch: DataFrame, root: str, key: list[str], newest: str,
                     initial: DataFrame | None = None) -> DataFrame:
    """Upsert ``batch`` into the published table at ``root`` and publish the merge.

    The merged table is written as a new version, never over the version being
    read. When nothing is published yet, ``initial`` (if given) is the store.
    """
    spark = batch.sparkSession
    if current_version(spark, root) is not None:
        store = read_published(spark, root)
    elif initial is not None:
        store = initial
    else:
        store = spark.createDataFrame([], batch.select(*batch.columns).schema)
    merged = upsert_by_key(store, batch.select(*store.columns), key, newest)
    return publish_and_read(merged, root)


def publish_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Add the rows of one micro-batch to the table at ``root``, unless that batch was added before."""
    spark, root = batch.sparkSession, root.rstrip("/")
    if str(batch_id) in _current_folders(spark, root):
        return
    folder = f"{_new_version()}/_bucket={batch_id}"
    batch.write.parquet(f"{root}/{folder}")
    if not spark.read.schema(batch.schema).parquet(f"{root}/{folder}").isEmpty():
        _announce(spark, root, [folder])


def merge_buckets(batch: DataFrame, root: str, by: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame],
                  initial: DataFrame | None = None, buckets: int = 64,
                  before_publishing: Callable[[DataFrame, DataFrame, DataFrame], None] | None = None) -> DataFrame:
    """Merge ``batch`` into the bucketed table at ``root``; return the rewritten buckets.

    Rows are placed in ``buckets`` buckets by a hash of the columns ``by``. ``merge(held, batch)`` gets the
    content of the buckets that the batch touches and returns their new content; other buckets are neither
    read nor written. When nothing is published yet, ``initial`` (if given) is merged whole. Keep the number
    of buckets for the life of a table, and choose it so that one task can write a bucket.
    ``before_publishing`` may compare the old content of the touched buckets, their new content and the other
    buckets, before readers see the merge.
    """
    spark, root = batch.sparkSession, root.rstrip("/")
    bucket = F.pmod(F.xxhash64(*by), F.lit(buckets)).cast("int")
    batch = batch.persist()  # read for its buckets, its keys and its rows
    try:
        held, touched = _current_folders(spark, root), set()
        if held or initial is None:
            touched = {str(r[0]) for r in batch.select(bucket).distinct().collect()}
            folders = [folder for b, folder in held.items() if b in touched]
            store = (spark.read.schema(batch.schema).parquet(*folders) if folders
                     else spark.createDataFrame([], batch.schema))
        else:
            store = initial
        merged, version = merge(store, batch.select(*store.columns)), _new_version()
        merged.withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(f"{root}/{version}")
    finally:
        batch.unpersist()
    schema = T.StructType([*merged.schema.fields, T.StructField("_bucket", T.IntegerType())])
    written = spark.read.schema(schema).parquet(f"{root}/{version}")
    names = [f"{version}/_bucket={r[0]}" for r in written.select("_bucket").distinct().collect()]
    if before_publishing:
        others = [folder for b, folder in held.items() if b not in touched]
        before_publishing(store, written.drop("_bucket"), spark.read.schema(merged.schema).parquet(*others) if others
                          else spark.createDataFrame([], merged.schema))
    if names:
        _announce(spark, root, names)
    return written.drop("_bucket")
