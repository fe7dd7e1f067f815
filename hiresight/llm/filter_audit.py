"""How document filters interact: what each removes in every order, and what only it would catch.

A byte transducer reads each text once: two small tables give, for the state left by the last byte and the
class of the next one, what to count and where words start and end. Words go into a hash table as they end.
From there on a document is five bits, and everything else follows from how many documents have which bits.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.scratch import saved

FILTERS = "ABCDE"
_CHUNK = 1 << 18  # bytes read at once

# Classes of bytes in UTF-8: white space, capital, symbol, any other first byte of a character, later byte.
_SPACE, _CAPITAL, _SYMBOL, _FIRST, _LATER = range(5)
_CLASS = np.full(256, _FIRST, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[ord("A"):ord("Z") + 1] = _CAPITAL
_CLASS[list(b"#$%&*|")] = _SYMBOL
_CLASS[0x80:0xC0] = _LATER
#: State after a byte of each class: 0 between words, 1 inside one. It never depends on the state before.
_NEXT = np.array([0, 1, 1, 1, 1], np.uint8)
#: Output for each state and class, as state * 5 + class.
_OUTPUTS = [(state, kind) for state in (0, 1) for kind in range(5)]
_STARTS = np.array([state == 0 and kind != _SPACE for state, kind in _OUTPUTS])
_ENDS = np.array([state == 1 and kind == _SPACE for state, kind in _OUTPUTS])
_COUNTS = np.array([[_STARTS[i], kind == _CAPITAL, kind != _LATER, kind == _SYMBOL] for i, (_, kind) in enumerate(_OUTPUTS)], np.int64)
MEASURES = ["n_words", "n_capitals", "n_chars", "n_symbols", "n_distinct"]


def transduce(data: bytes) -> list[int]:
    """:data:`MEASURES` of a UTF-8 text, in one pass of bounded memory apart from its distinct words.

    The hash table compares the bytes of words whose hashes are equal, so the distinct count is exact.
    """
    state, open_at, outputs, words = 0, 0, np.zeros(len(_OUTPUTS), np.int64), set()
    for at in range(0, len(data), _CHUNK):
        kinds = _CLASS[np.frombuffer(data, np.uint8, min(_CHUNK, len(data) - at), at)]
        after = _NEXT[kinds]
        output = kinds + 5 * np.concatenate([[state], after[:-1]]).astype(np.uint8)
        outputs += np.bincount(output, minlength=len(_OUTPUTS))
        starts, ends = (at + np.flatnonzero(table[output]) for table in (_STARTS, _ENDS))
        if state:
            starts = np.concatenate([[open_at], starts])
        state = int(after[-1])
        if state:
            open_at, starts = int(starts[-1]), starts[:-1]
        words.update(map(data.__getitem__, map(slice, starts.tolist(), ends.tolist())))
    if state:
        words.add(data[open_at:])
    return [*map(int, outputs @ _COUNTS), len(words)]


def text_measures(text: Column) -> Column:
    """:data:`MEASURES` of each text as a struct column; null texts count as empty."""
    def of(texts: pa.Array) -> pa.Array:
        rows = np.array([transduce(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in texts], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], MEASURES)
    return F.arrow_udf(of, "struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">")(text)


def failed_filters(measures: Column) -> Column:
    """Bits 0 to 3: under 200 words; under half of them distinct; over 2 % capitals; any symbol."""
    n = {m: measures[m] for m in MEASURES}
    fails = [n["n_words"] < 200, 100 * n["n_distinct"] < 50 * n["n_words"], 100 * n["n_capitals"] > 2 * n["n_chars"], n["n_symbols"] > 0]
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """How many documents of each part fail which filters: ``part, failed, n_docs, n_good, n_toxic``.

    The fifth filter (bit 4) removes texts that a smaller ``doc_id`` has too. It is counted without
    bringing copies together: of each text only the first document is looked up, the others are the rest.
    Null texts are empty, a null ``part`` is the empty string, documents without labels are neither good nor
    toxic. Repeated rows are documents of their own; none of them is a copy of another with its own id.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_id"),
                       text_measures(text).alias("measures"))
    read = read.select("doc_id", "part", "text_id", failed_filters(F.col("measures")).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    read = saved(read.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
                 .groupBy("doc_id", "part", "text_id", "failed", "good", "toxic").agg(F.count("*").alias("n")), "audited")
    first = read.groupBy("text_id").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic", "n")).alias("first")).select("first.*")

    def counted(rows: DataFrame, sign: int, copy: int) -> DataFrame:
        n = F.col("n") * sign
        return rows.groupBy("part", (F.col("failed") + copy).alias("failed")).agg(
            F.sum(n).alias("n_docs"), F.sum(n * F.col("good")).alias("n_good"), F.sum(n * F.col("toxic")).alias("n_toxic"))
    copies = counted(read, 1, 16).unionByName(counted(first, -1, 16))
    return (copies.unionByName(counted(first, 1, 0)).groupBy("part", "failed")
            .agg(*(F.sum(c).alias(c) for c in ("n_docs", "n_good", "n_toxic"))))


def audit_filters(counts: DataFrame) -> DataFrame:
    """What each filter does at each place of every order, from :func:`failure_counts`.

    One row for each ``part``, ``filter_order`` and ``step`` (1 to 5), zeros included: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fails, but went earlier), ``unique_fails`` (fails this filter only),
    ``good_lost``, ``toxic_lost``, and ``shapley``: what the filter removes, summed over all orders.
    """
    n = len(FILTERS)
    orders = {(sum(1 << FILTERS.index(f) for f in order[:i]), 1 << FILTERS.index(order[i]), "".join(order), i + 1)
              for order in permutations(FILTERS) for i in range(n)}
    steps = sorted({row[:2] for row in orders})  # what went before, in any order, and the filter itself
    step = F.explode(F.array(*(F.struct(F.lit(b).alias("before"), F.lit(f).alias("own")) for b, f in steps)))
    rows = counts.select("*", step.alias("_step")).select("*", "_step.*")
    own, gone = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("before")) > 0
    # Of k filters that a document fails, each comes first in one of k orders.
    turns = F.element_at(F.array(*(F.lit(factorial(n) // max(1, k)) for k in range(n + 1))), F.bit_count("failed") + 1)

    def total(which: Column, of: str = "n_docs") -> Column:
        return F.sum(F.when(which, F.col(of)).otherwise(0))
    found = rows.groupBy("part", "before", "own").agg(
        total(~own & ~gone).alias("kept"), total(own & ~gone).alias("removed"), total(own & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(own & ~gone, "n_good").alias("good_lost"),
        total(own & ~gone, "n_toxic").alias("toxic_lost"), F.sum(F.when(own, F.col("n_docs") * turns).otherwise(0)).alias("shapley"))
    named = counts.sparkSession.createDataFrame(sorted(orders), "before int, own int, filter_order string, step int")
    return found.join(F.broadcast(named), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
