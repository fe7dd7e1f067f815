"""A prefix trie of conversations: what they share from their first turn on, and what sharing saves.

Each distinct sequence of first turns is a node. A node is known by its depth and 128 bits that combine
the hashes of its turns and their places, so no task ever holds a whole conversation: a conversation of
any length is worked on in blocks. Two different openings of one length share a node with a probability of
about ``n * n / 2**128``. Sums over subtrees come from :mod:`hiresight.llm.tree_contraction`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.numbering import number_rows
from hiresight.llm.scratch import saved
from hiresight.llm.tree_contraction import subtree_totals

_KEY = ["depth", "a", "b"]
_BLOCK = 10_000  # turns of one conversation that one task combines
_HUBS = 1000  # a node with this fraction of all nodes as children counts as a hub


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text``: the turns of each conversation numbered 1, 2, ... by ``turn``.

    Null turns come first; equal ones are ordered by role and text. Null roles and texts become empty.
    Rows without ``conv_id`` belong to no conversation and are left out.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    ranges = saved(turns.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "turns")
    return number_rows(ranges, "conv_id", "_part", order[1:], "depth").select(
        "conv_id", (F.col("depth") + 1).alias("depth"), "role", "text")


def _openings(turns: DataFrame) -> DataFrame:
    """``conv_id``, the key of the node at each ``depth``, its parent's, and the bytes of the last text."""
    place = F.col("depth")
    one, two = F.xxhash64(place, "role", "text"), F.xxhash64("text", "role", place)
    hashed = turns.select("conv_id", "depth", one.alias("_a"), two.alias("_b"), F.octet_length("text").cast("long").alias("n_bytes"),
                          F.floor(place / _BLOCK).alias("_block"))
    inside = Window.partitionBy("conv_id", "_block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (hashed.groupBy("conv_id", "_block").agg(F.bit_xor("_a").alias("_a"), F.bit_xor("_b").alias("_b"))
              .select("conv_id", "_block", F.bit_xor("_a").over(before).alias("_from_a"), F.bit_xor("_b").over(before).alias("_from_b"))
              .where("_block > 0"))

    def upto(part: str) -> Column:
        return F.bit_xor(f"_{part}").over(inside).alias(part)
    joined = (hashed.select("conv_id", "depth", "n_bytes", "_block", "_a", "_b", upto("a"), upto("b"))
              .join(blocks, ["conv_id", "_block"], "left"))
    keys = {part: F.col(part).bitwiseXOR(F.coalesce(f"_from_{part}", F.lit(0))) for part in "ab"}
    return joined.select("conv_id", "depth", "n_bytes", *(key.alias(part) for part, key in keys.items()),
                         *(key.bitwiseXOR(F.col(f"_{part}")).alias(f"parent_{part}") for part, key in keys.items()))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ``conv_id`` of each node's rows, in ascending order.

    The ids of one node are joined range by range and the ranges hashed in order, as a stream.
    """
    ranges = saved(ends.repartitionByRange(*_KEY, "conv_id").withColumn("_part", F.spark_partition_id()), "ends")
    lists = ranges.groupBy(*_KEY, "_part").agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    out = pa.schema([*((c, pa.int64()) for c in _KEY), ("ends_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*_KEY, "ids"])):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, row)) for row in done], out)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, (*node, state.hexdigest())))], out)
    return lists.repartition(*_KEY).sortWithinPartitions(*_KEY, "_part").mapInArrow(
        digests, "depth bigint, a bigint, b bigint, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the parent's ``node`` and ``conv_id``.

    Parents of very many nodes are joined by broadcast: at most ``_HUBS`` nodes can each have one child in
    ``_HUBS``, so that table stays small and no task gets all children of a hub.
    """
    many = nodes.count() / _HUBS
    parents = nodes.where("children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("children") >= many).alias("hub"))
    on = ["depth", "parent_a", "parent_b"]
    hubs = F.broadcast(parents.where("hub"))
    return (nodes.join(hubs, on).unionByName(nodes.join(hubs, on, "left_anti").join(parents.where("NOT hub"), on))
            .unionByName(nodes.where("depth = 0"), allowMissingColumns=True).drop("hub"))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of ``conversations``, the empty one included.

    ``conv_id`` (smallest conversation that starts so) and ``depth`` (its number of turns) name a node;
    ``parent_conv_id``, ``n_convs`` (conversations that start so), ``children``, ``leaves`` (childless nodes at
    or below it), ``saved_bytes`` (bytes of text at or below it that later conversations repeat) and
    ``ends_sha256`` (digest of the ascending ids of the conversations that end there). ``conversations`` has
    ``conv_id, turn, role, text``, ordered as in :func:`number_turns`; ``ids`` (``conv_id``) adds conversations
    without turns. Repeated rows are turns of their own. Without conversations there are no nodes.
    """
    openings = saved(_openings(number_turns(conversations)), "openings")
    convs = openings.select("conv_id")
    convs = (convs if ids is None else convs.unionByName(ids.select("conv_id").where("conv_id IS NOT NULL"))).distinct()
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), *(F.lit(0).cast("long").alias(c) for c in ("a", "b")), "conv_id", "n_convs",
        *(F.lit(None).cast("long").alias(f"parent_{c}") for c in "ab"), F.lit(0).cast("long").alias("n_bytes"))
    nodes = openings.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.min(c).alias(c) for c in ("parent_a", "parent_b", "n_bytes"))).unionByName(root)
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "trie")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("children"))
    nodes = saved(nodes.join(children, _KEY, "left").fillna(0, ["children"]), "trie")
    nodes = saved(_with_parents(nodes), "trie")
    totals = subtree_totals(nodes.select(
        "node", "parent", F.col("depth").alias("level"), "children", (F.col("children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes")), ["leaves", "saved_bytes"])
    last = openings.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("last"))
    ends = convs.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(F.col(f"last.{c}"), F.lit(0)).alias(c) for c in _KEY))
    return (nodes.join(totals, "node").join(_id_digests(ends), _KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "children", "leaves", "saved_bytes",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
