"""Near-duplicate texts by SimHash fingerprints, linked through shared blocks of bits.

Two fingerprints that differ in at most ``distance`` of 64 bits agree in at least ``blocks - distance``
of ``blocks`` blocks. Each distinct fingerprint is filed under every choice of that many blocks;
fingerprints filed together are compared bit by bit. Fingerprints of one text are a single node, so
copies never form pairs. A drawer that holds many fingerprints is not compared pair by pair: its
members are filed again under every fingerprint half the distance away, where those within the
distance meet, and are linked in a chain. So the links grow with the fingerprints, not with the square
of a group, and none is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.scratch import saved
from hiresight.operators.graph import connected_components
from hiresight.operators.skew import join_facts

BITS = 64
_OFFSETS = (np.arange(8) * 256).astype(np.uint16)
_BIT_OF = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(data: bytes | None, shingle: int, seed: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 for a text without words.

    ASCII capitals are lowered. A bit is set if it is set in over half of the XXH64 hashes of the
    text's shingles of ``shingle`` words (repeats count; a shorter text is one shingle).
    """
    words = (data or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)), np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _OFFSETS
    ones = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BIT_OF
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int, seed: int) -> Callable[[pa.Array], pa.Array]:
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(x.as_py(), shingle, seed) for x in texts), pa.int64())
    return of


def simhash(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The fingerprint of each text as a long column; see :func:`fingerprint`."""
    return F.arrow_udf(_fingerprints(shingle, seed), "bigint")(text.cast("binary"))


def _block_masks(distance: int, blocks: int) -> list[int]:
    """Bit masks of every choice of ``blocks - distance`` blocks, as signed longs."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - 2**BITS if m >= 2**(BITS - 1) else m for m in masks]


def _nearby(fp: Column, mask: Column, radius: int) -> Column:
    """All values within ``radius`` bits of ``fp`` that agree with it under ``mask``."""
    flips = [0, *(sum(1 << b for b in c) for r in range(1, radius + 1) for c in combinations(range(BITS), r))]
    flips = F.array(*(F.lit(x - 2**BITS if x >= 2**(BITS - 1) else x) for x in flips))
    return F.transform(F.filter(flips, lambda x: x.bitwiseAND(mask) == 0), lambda x: fp.bitwiseXOR(x))


def close_fingerprints(fingerprints: DataFrame, distance: int = 2, blocks: int = 4, compare: int = 32) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fp``) at most ``distance`` bits apart.

    Drawers of up to ``compare`` fingerprints give every close pair; larger ones give links that join
    the same fingerprints into the same components. ``distance`` must be even.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    masks = _block_masks(distance, blocks)
    filed = fingerprints.select("fp", F.explode(F.array(*map(F.lit, masks))).alias("mask")) \
        .withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
    drawers = filed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(filed.join(drawers, ["mask", "key"]), "simhash-drawers")
    small = shared.where(F.col("size") <= compare)
    pairs = (small.select("mask", "key", F.col("fp").alias("a"))
             .join(small.select("mask", "key", F.col("fp").alias("b")), ["mask", "key"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    # The ends of a close pair are both within half the distance of a value between them, and any two
    # fingerprints within half the distance of one value are close.
    large = shared.where(F.col("size") > compare)
    met = large.select("fp", F.explode(_nearby(F.col("fp"), F.col("mask"), distance // 2)).alias("via"))
    hubs = met.groupBy("via").agg(F.min("fp").alias("a"))
    chains = met.join(hubs, "via").where("a < fp").select("a", F.col("fp").alias("b"))
    return pairs.unionByName(chains).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 2, seed: int = 42) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints at most ``distance`` bits apart are linked, and ``component_id`` is the smallest
    ``key`` that a document reaches over links, itself included. Null and wordless texts have
    fingerprint 0 and are linked like others. Rows that repeat stay repeated; a null ``key`` is larger
    than any other. An empty table gives an empty result.
    """
    prints = saved(docs.select(F.col(key), simhash(F.col(text), shingle, seed).alias("fp")), "simhash-prints")
    nodes = saved(prints.groupBy("fp").agg(F.min(key).alias("first")), "simhash-nodes")
    component = connected_components(close_fingerprints(nodes, distance))
    first = (nodes.join(component, nodes.fp == component.node, "left")
             .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(smallest, "component").select("fp", "component_id")
    return join_facts(prints, named, "fp").select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each component the document with the smallest ``key`` stays.

    Rows that repeat a document stay once. If no document of a component has a ``key``, its different
    texts stay.
    """
    found = near_duplicates(docs, key, text)
    stay = found.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("_stay")).distinct()
    nameless = docs.where(F.col(key).isNull()).join(stay, F.col(key).eqNullSafe(F.col("_stay")), "left_semi")
    # The join leaves equal keys together, so dropping repeats moves no text a second time.
    named = docs.join(stay.withColumnRenamed("_stay", key), key, "left_semi")
    return named.dropDuplicates([key, text]).unionByName(nameless.dropDuplicates([text])).select(*docs.columns)
