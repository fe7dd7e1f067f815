"""Shards of equal bytes by histogram sort: probe for splitters, then exchange once.

Rows are ordered by a 64-bit key: the hash of the text, its low bits taken from the hash of the
document's id. Equal texts so lie next to each other, while a text that fills much of the table can
still be cut. Candidate boundaries are refined by counting, over all rows, the exact bytes below each
of them, until every boundary is within the tolerance of its target or no row is left to move. Only
then are rows exchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.scratch import saved

ID_BITS = 24
_LEAST, _MOST = -2**63, 2**63 - 1


def shard_key(text: Column, doc_id: Column) -> Column:
    """The sort key described above; null texts count as empty."""
    low = (1 << ID_BITS) - 1
    return F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(~low).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(low))


def _tally(probes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(probes) + 1), np.int64)
        for batch in batches:
            gap = np.searchsorted(probes, batch.column(0).to_numpy(), side="right")
            np.add.at(sums[0], gap, batch.column(1).to_numpy())
            np.add.at(sums[1], gap, 1)
        gaps = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(gaps), pa.array(sums[0, gaps]), pa.array(sums[1, gaps])],
                                         ["gap", "bytes", "rows"])
    return tally


def _below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe."""
    found = (keys.mapInArrow(_tally(probes), "gap bigint, bytes bigint, rows bigint")
             .groupBy("gap").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).collect())
    sums = np.zeros((2, len(probes) + 1), np.int64)
    for row in found:
        sums[:, row["gap"]] = row["bytes"], row["rows"]
    return tuple(np.cumsum(sums, axis=1)[:, :-1])


def find_splitters(keys: DataFrame, parts: int, tolerance: float, probes: int = 4096) -> list[int]:
    """Boundaries that cut ``keys`` (columns ``key``, ``size``) into ``parts`` ranges of equal bytes.

    ``tolerance`` is the greatest error of a boundary in bytes, as a share of one range. A boundary
    stops moving earlier only when all rows between its two best candidates have one key.
    """
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    targets = [total * i / parts for i in range(1, parts)]
    # Per boundary: the candidates around the target and the bytes and rows below them.
    low, high = [(_LEAST, 0, 0)] * len(targets), [(_MOST, total, rows)] * len(targets)

    def error(i: int) -> float:
        return min(targets[i] - low[i][1], high[i][1] - targets[i])

    def unsettled(i: int) -> bool:
        return high[i][2] - low[i][2] > 1 and high[i][0] - low[i][0] > 1 and error(i) > tolerance * total / parts

    while open_ones := [i for i in range(len(targets)) if unsettled(i)]:
        each = max(2, probes // len(open_ones))
        tried = sorted({low[i][0] + (high[i][0] - low[i][0]) * k // each for i in open_ones for k in range(1, each)}
                       - {low[i][0] for i in open_ones})
        sizes, counts = _below(keys, np.array(tried, np.int64))
        for i in open_ones:
            for seen in zip(tried, sizes.tolist(), counts.tolist()):
                if low[i][0] < seen[0] < high[i][0]:
                    if seen[1] <= targets[i]:
                        low[i] = seen
                    else:
                        high[i] = seen
                        break
    return [low[i][0] if targets[i] - low[i][1] <= high[i][1] - targets[i] else high[i][0] for i in range(len(targets))]


def _range_of(splitters: list[int]) -> Callable[[pa.Array], pa.Array]:
    bounds = np.array(splitters, np.int64)

    def of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(), side="right"), pa.int32())
    return of


def shard_by_bytes(rows: DataFrame, key: str, size: str, shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``, nearly equal sums of ``size``) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in the order of the long column ``key``. Only
    the boundaries between shards are searched for exactly. Inside a shard, Spark's range partitioning gives
    each task its part, and the parts' row counts give the slots. All rows stay, repeated ones too; ``shard``
    and ``slot`` replace columns of those names, other columns may have any name; an empty table stays empty.
    """
    keys = saved(rows.select(F.col(key).alias("key"), F.col(size).cast("long").alias("size")), "shard-keys")
    shard = F.arrow_udf(_range_of(find_splitters(keys, shards, tolerance)), "int")(F.col(key))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    ties = [F.col("row")[c] for c, kind in rows.select(*kept).dtypes if "<" not in kind]
    order = [F.col("row")[key], *ties]
    parted = rows.select(F.struct(*kept).alias("row"), shard.alias("shard")).repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of a place are the number of the part, the lower ones count its rows.
    placed = saved(parted.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)), "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    shifts = parts.select("shard", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (placed.join(F.broadcast(shifts), ["shard", "part"])  # one row for each part
            .select("row.*", "shard", (F.col("place") + F.col("shift")).alias("slot")))
