"""Best-fit packing of tokenised documents, planned on a histogram of lengths.

Documents longer than a sequence are cut into full pieces and one shorter one. Best fit, longest first,
then runs over how many pieces have each length, not over the pieces: equal pieces go to equal sequences
together, so the plan has a few rows for each length, whatever the number of documents. The pieces take the
planned slots by their rank within their length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.byte_bpe import encode, rank_file
from hiresight.llm.numbering import number_rows
from hiresight.llm.scratch import saved

_PIECE = "struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint, ids: binary>"


def cut_documents(text: Column, capacity: int, end_id: int, path: str | None = None, keep_ids: bool = False) -> Column:
    """Each text's token ids and ``end_id`` as an array of pieces of at most ``capacity`` ids.

    Only the first piece may be shorter than ``capacity``. ``ids`` (unsigned 32-bit integers, little-endian)
    are null unless ``keep_ids``. Null texts count as empty and give one piece that holds ``end_id`` only.
    """
    path = path or rank_file()
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                               ("ids_crc32", pa.int64()), ("ids", pa.binary())]))

    def of(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            ids = np.append(encode(text.as_py() or "", path), end_id).astype("<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            held = [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            out.append([{"piece": i, "start": cuts[i], "length": len(x) // 4, "ids_crc32": zlib.crc32(x),
                         "ids": x if keep_ids else None} for i, x in enumerate(held)])
        return pa.array(out, kind)
    return F.arrow_udf(of, f"array<{_PIECE}>")(text)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, for ``counts[length]`` pieces of each length.

    Rows are ``length``, the ranks ``first`` to ``upto`` (exclusive) that the row places, the first
    sequence they go to, how many of them share one, and the offset of the first in each. Sequences that
    are equally full are kept as one run, so the work does not grow with the counts.
    """
    runs: dict[int, list[tuple[int, int]]] = {room: [] for room in range(capacity + 1)}  # room: (first sequence, how many)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, upto = 0, counts[length]
        while rank < upto:
            room = next((r for r in range(length, capacity + 1) if runs[r]), None)
            if room is None:  # nothing fits: open as many sequences as the rest needs
                room, fresh = capacity, -(-(upto - rank) // (capacity // length))
                runs[room].append((opened, fresh))
                opened += fresh
            first, n = runs[room].pop()
            share = min(room // length, upto - rank)
            used = min(n, (upto - rank) // share)
            plan.append((length, rank, rank + used * share, first, share, capacity - room))
            rank += used * share
            runs[room - share * length].append((first, used))
            if used < n:
                runs[room].append((first + used, n - used))
    return plan


def pack_by_length(pieces: DataFrame, order: list[str], capacity: int, bucket_rows: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their slots in sequences of ``capacity`` tokens.

    ``length`` (1 to ``capacity``) is a piece's number of tokens; ``order`` names columns that rank pieces of
    one length. Pieces of one length are ranked in buckets, so a length that most pieces have is never
    gathered. Repeated rows are pieces of their own; an empty table stays empty.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = pieces.sparkSession.createDataFrame(
        plan_slots(counts, capacity), "length bigint, _first bigint, _upto bigint, _sequence bigint, _share bigint, _from bigint")
    bucket = F.pmod(F.xxhash64(*order), F.lit(1 + sum(counts.values()) // bucket_rows))
    ranked = number_rows(pieces.withColumn("_bucket", bucket), "length", "_bucket", order, "_rank")
    place = F.col("_rank") - F.col("_first")
    slots = F.broadcast(plan)  # a few rows for each of at most ``capacity`` lengths
    return ranked.join(slots, (ranked["length"] == slots["length"]) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_upto"))).select(
        *(ranked[c] for c in pieces.columns), (F.col("_sequence") + F.floor(place / F.col("_share"))).alias("sequence_id"),
        (F.col("_from") + place % F.col("_share") * ranked["length"]).alias("offset"))


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, path: str | None = None,
                   key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Where each document goes: one row for each piece, in as few sequences as best fit finds.

    ``key``, ``piece`` (0, 1, ...), ``start`` (tokens of the document before it), ``length``, ``ids_crc32``
    (checksum of the ids as little-endian 32-bit integers), ``sequence_id`` and ``offset``; with ``keep_ids``
    also the ids, to write the sequences from. ``end_id`` follows each document. Null texts count as empty.
    """
    cut = docs.select(F.col(key), F.inline(cut_documents(F.col(text), capacity, end_id, path, keep_ids)))
    return pack_by_length(cut if keep_ids else cut.drop("ids"), [key, "piece"], capacity)
