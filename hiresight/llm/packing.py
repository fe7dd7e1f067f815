"""Packing token sequences by the cutting-stock method: column generation over a length histogram.

Documents become runs of token ids, cut where a run fills a sequence; the last pieces are the items to
combine. Items are grouped into length classes. A linear program over patterns (how many items of each
class share a sequence) minimises the number of sequences; a knapsack dynamic program supplies the
pattern that would improve it most, until none does. Patterns are rounded down, what is left over is
combined greedily, and the ranked items of each class are dealt to the places that the patterns give it.
Only the histogram, which has a fixed number of classes, reaches the driver.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.byte_bpe import encode, rank_file
from hiresight.llm.numbering import number_rows
from hiresight.llm.scratch import saved

def token_pieces(text: Column, capacity: int = 1024, end_id: int = 0, path: str | None = None) -> Column:
    """Each text's token ids and ``end_id``, cut into pieces of at most ``capacity`` ids.

    An array of ``start`` (ids before the piece) and ``ids`` (unsigned 32-bit integers, little-endian).
    Null texts count as empty and give one piece that holds ``end_id`` only.
    """
    path, width = path or rank_file(), 4 * capacity
    kind = pa.list_(pa.struct([("start", pa.int64()), ("ids", pa.binary())]))
    end = np.array([end_id], "<u4").tobytes()

    def of(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            ids = encode(text.as_py() or "", path).astype("<u4").tobytes() + end
            out.append([{"start": i // 4, "ids": ids[i:i + width]} for i in range(0, len(ids), width)])
        return pa.array(out, kind)
    return F.arrow_udf(of, "array<struct<start: bigint, ids: binary>>")(text)


def _best_pattern(value: np.ndarray, units: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits: an unbounded knapsack by dynamic programming."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room], fits = best[room - 1], np.flatnonzero(units <= room)
        if len(fits):
            worth = value[fits] + best[room - units[fits]]
            pick = int(worth.argmax())
            if worth[pick] > best[room] + 1e-12:
                best[room], last[room] = worth[pick], fits[pick]
    pattern, room = np.zeros(len(units), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= units[last[room]]
    return float(best[capacity]), pattern


def cutting_patterns(units: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 2000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every item has exactly one place.

    ``units`` are the distinct item sizes, ``demand`` how many items have each. ``rounds`` bounds the
    columns generated; stopping early costs some padding, not correctness.
    """
    n = len(units)
    columns = np.diag(capacity // units).astype(float)  # one pattern for each class, of that class alone
    inverse, amount = np.diag(1 / columns.diagonal()), demand / columns.diagonal()
    for _ in range(rounds if n else 0):
        worth, pattern = _best_pattern(np.maximum(inverse.sum(axis=0), 0), units, capacity)
        if worth <= 1 + 1e-7:
            break
        step = inverse @ pattern
        ratio = np.divide(amount, step, out=np.full(n, np.inf), where=step > 1e-9)
        leaves = int(ratio.argmin())
        amount = np.maximum(amount - ratio[leaves] * step, 0)
        amount[leaves] = ratio[leaves]
        row = inverse[leaves] / step[leaves]
        inverse -= np.outer(step, row)
        inverse[leaves] = row
        columns[:, leaves] = pattern
    left, used = demand.astype(np.int64).copy(), []
    for i in np.argsort(-amount):
        pattern = columns[:, i].astype(np.int64)
        filled = pattern > 0
        times = min(int(amount[i] + 1e-6), int((left[filled] // pattern[filled]).min()))
        if times > 0:
            used.append((pattern, times))
            left -= times * pattern
    while left.any():  # fewer items than a few per class: largest first, then what still fits
        pattern, room = np.zeros(n, np.int64), capacity
        for i in np.argsort(-units):
            pattern[i] = min(left[i], room // units[i])
            room -= pattern[i] * units[i]
        filled = pattern > 0
        times = int((left[filled] // pattern[filled]).min())
        used.append((pattern, times))
        left -= times * pattern
    return used


def _places(units: np.ndarray, used: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """For each class: runs of item ranks, the first sequence they go to and how many share one."""
    taken, sequence, out = np.zeros(len(units), np.int64), 0, []
    for pattern, times in used:
        for i in np.flatnonzero(pattern):
            upto = taken[i] + times * pattern[i]
            out.append((int(units[i]), int(taken[i]), int(upto), sequence, int(pattern[i])))
            taken[i] = upto
        sequence += times
    return out


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = 1024, grain: int = 8,
                bucket_rows: int = 10_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of ``capacity`` tokens.

    ``length`` (1 to ``capacity``) is a piece's number of tokens; ``order`` names columns that identify
    a piece and rank those of one length. Lengths are rounded up to multiples of ``grain`` for the
    patterns only. Repeated rows are pieces of their own; an empty table stays empty.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"), "pieces")
    width = F.ceil(F.col("length") / grain).cast("int")
    histogram = sorted(pieces.groupBy(width.alias("units")).count().collect())
    units = np.array([r["units"] for r in histogram], np.int64)
    used = cutting_patterns(units, np.array([r["count"] for r in histogram], np.int64), capacity // grain)
    buckets = 1 + sum(r["count"] for r in histogram) // bucket_rows
    places = pieces.sparkSession.createDataFrame(
        _places(units, used), "_units int, _from bigint, _upto bigint, _sequence bigint, _share bigint")
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets))
    ranked = number_rows(pieces.withColumn("_units", width).withColumn("_bucket", bucket),
                         "_units", "_bucket", ["length", *order], "_rank")
    # One row for each class of a pattern: at most a few thousand, whatever the number of documents.
    dealt = (ranked.join(F.broadcast(places), "_units")
             .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_upto")))
             .withColumn("sequence_id", F.col("_sequence") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_share"))))
    before = (Window.partitionBy("sequence_id").orderBy("_units", "_rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 0, path: str | None = None,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each token of ``docs`` goes: one row for each piece of a document.

    ``key``, ``start`` (tokens of the document before the piece), ``length``, ``ids_crc32`` (checksum of the
    ids as little-endian 32-bit integers), ``doc_tokens`` (``end_id`` included), ``sequence_id`` and
    ``offset``. Null texts count as empty. Only these columns are exchanged, never texts or ids.
    """
    cut = docs.select(key, token_pieces(F.col(text), capacity, end_id, path).alias("pieces"))
    last = F.element_at("pieces", -1)
    # Every text has a piece. The outer form adds no filter for that, which would encode each text twice.
    pieces = (cut.select(key, (last["start"] + F.octet_length(last["ids"]) / 4).cast("long").alias("doc_tokens"), F.inline_outer("pieces"))
              .select(key, "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                      F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return pack_pieces(pieces, [key, "start"], capacity)
