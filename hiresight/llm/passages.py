"""Passages that documents repeat from earlier ones, located by Aho-Corasick automata.

A passage is a window of ``size`` consecutive words. Every window contains its least phrase (the run of a
few words with the smallest hash), and equal windows contain the same one. So only windows around phrases
that recur between documents can recur:

1. Each document names its least phrases; those of two or more documents are kept.
2. Documents are dealt to shards of bounded size. A shard compiles the recurring phrases of its documents
   into one automaton and streams the documents through it, which finds every occurrence. The windows
   around them are reported once for each shard.
3. A window's first document is the smallest id over all shards. Shards that hold it in a later document
   learn so, and remove the words that such windows cover.

A passage that much of the corpus repeats costs one row for each shard, not one for each copy.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.llm.scratch import saved
from hiresight.llm.words import covered, window_hashes, word_hashes

PHRASE = 10
_LAST_ID = 2**63 - 1
_LETTER_SHIFTS = np.array([40, 46, 52, 58], np.uint64)


def _least_phrases(words: np.ndarray, size: int) -> np.ndarray:
    """Which phrase has the smallest hash in each window of ``size`` words: the hashes."""
    least, span, width = window_hashes(words, PHRASE), 1, size - PHRASE + 1
    if len(least) < width:
        return least[:0]
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    return np.minimum(least[:len(least) - (width - span)], least[width - span:])


def _name_phrases(size: int) -> Callable[[pa.Array], pa.Array]:
    def name(texts: pa.Array) -> pa.Array:
        found = (np.unique(_least_phrases(word_hashes(x.as_py() or b""), size)).view(np.int64) for x in texts)
        return pa.array(found, pa.list_(pa.int64()))
    return name


def _letters(words: np.ndarray) -> tuple[int, ...]:
    """Words as letters of an automaton: four each, of six bits of their hashes.

    With few different letters a state has few ways on, which it tries one after the other.
    """
    return tuple((words[:, None] >> _LETTER_SHIFTS & np.uint64(63)).ravel().tolist())


def _automaton(texts: list[np.ndarray], recurring: np.ndarray) -> ahocorasick.Automaton:
    """The phrases of ``texts`` whose hash is among ``recurring``, each a sequence of words."""
    found, left = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE), recurring
    for words in texts:
        phrases, at = np.unique(window_hashes(words, PHRASE), return_index=True)
        new = np.isin(phrases, left, assume_unique=True)
        for i in at[new]:
            found.add_word(_letters(words[i:i + PHRASE]), 1)
        if new.any():
            left = np.setdiff1d(left, phrases[new], assume_unique=True)
    found.make_automaton()
    return found


def _occurrences(words: np.ndarray, phrases: ahocorasick.Automaton) -> np.ndarray:
    """Index of the first word of each occurrence of a phrase."""
    ends = np.fromiter((end for end, _ in phrases.iter(_letters(words))), np.int64) + 1
    return ends[ends % len(_LETTER_SHIFTS) == 0] // len(_LETTER_SHIFTS) - PHRASE


def _report_windows(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For one shard: each window around a recurring phrase, with its smallest and greatest document."""
    def report(docs: pa.Table, recurring: pa.Table) -> pa.Table:
        found, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        if docs.num_rows and recurring.num_rows:
            texts = [word_hashes(x.as_py() or b"") for x in docs["data"]]
            phrases = _automaton(texts, np.unique(recurring["phrase"].to_numpy().view(np.uint64)))
            for doc, words in zip(docs["id"].to_pylist(), texts):
                if len(words) >= size and len(phrases):
                    at = _occurrences(words, phrases)
                    reach = size - PHRASE + 1  # windows that hold a phrase start up to this many words before its end
                    starts = covered(at, reach, len(words) + reach)[reach - 1:][:len(words) - size + 1]
                    found.append(np.unique(window_hashes(words, size)[starts]))
                    ids.append(np.full(len(found[-1]), doc))
        windows, ids = np.concatenate(found), np.concatenate(ids)
        order = np.lexsort((ids, windows))
        windows, ids = windows[order], ids[order]
        first = np.flatnonzero(np.diff(windows, prepend=~windows[:1]))
        last = np.append(first[1:], len(windows)) - 1 if len(windows) else first
        shard = docs["shard"][0].as_py() if docs.num_rows else 0
        return pa.table({"shard": pa.array(np.full(len(first), shard), pa.int64()), "window": windows[first].view(np.int64),
                         "low": ids[first], "high": ids[last]})
    return report


def _remove(size: int, text: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For one shard: the documents without the words of windows that an earlier document holds."""
    def remove(docs: pa.Table, earlier: pa.Table) -> pa.Table:
        order = pc.sort_indices(earlier["window"])
        known, first = (earlier[c].take(order).to_numpy() for c in ("window", "first"))
        kept, n_words, n_removed = [], [], []
        for doc, value in zip(docs["id"].to_pylist(), docs["data"]):
            data = value.as_py()
            words, gone = (data or b"").split(), 0
            if len(known) and len(words) >= size:
                windows = window_hashes(word_hashes(data), size).view(np.int64)
                at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
                starts = np.flatnonzero((known[at] == windows) & (first[at] < doc))
                if len(starts):
                    out = covered(starts, size, len(words))
                    gone = int(out.sum())
                    words = [words[i] for i in np.flatnonzero(~out)]
            n_words.append(len(words) + gone)
            n_removed.append(gone)
            kept.append(b" ".join(words) if gone or data is None else data)
        out = docs.drop_columns(["shard", "id", "data"]).append_column(text, pa.array(kept, pa.binary()))
        return out.append_column("n_words", pa.array(n_words, pa.int64())).append_column("n_removed", pa.array(n_removed, pa.int64()))
    return remove


def remove_repeated_passages(docs: DataFrame, size: int = 50, key: str = "doc_id", text: str = "text",
                             shard_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` without the words covered by a passage that also starts in a document with a smaller ``key``.

    Words are runs of characters outside the ASCII white space. Texts that lose words keep the others
    joined by single spaces; other texts stay as they are, and null texts become empty. The columns
    ``n_words`` (before) and ``n_removed`` are added or replaced. All passages are judged on the input. A
    null ``key`` counts as the greatest; rows with the same ``key`` do not count as earlier ones. Documents
    are handled in shards of about ``shard_bytes``; a longer text is a shard's only large one.
    """
    docs = docs.drop("n_words", "n_removed")
    data = F.col(text).cast("binary")
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    place = F.pmod(F.xxhash64(key), F.lit(1 + total // shard_bytes)).alias("shard")
    number = F.coalesce(F.col(key).cast("long"), F.lit(_LAST_ID)).alias("id")

    names = F.arrow_udf(_name_phrases(size), "array<bigint>")(data)
    named = docs.select(place, number, F.explode(names).alias("phrase")).groupBy("phrase", "shard").agg(
        F.min("id").alias("low"), F.max("id").alias("high"))
    anywhere = Window.partitionBy("phrase")
    recurring = saved(named.withColumn("first", F.min("low").over(anywhere)).withColumn("last", F.max("high").over(anywhere))
                      .where("first < last").select("shard", "phrase"), "phrases")

    others = [c for c in docs.columns if c != text]
    sharded = docs.select(place, number, data.alias("data"), *(F.col(c).alias(f"_{c}") for c in others))
    windows = (sharded.groupBy("shard").cogroup(recurring.groupBy("shard"))
               .applyInArrow(_report_windows(size), "shard bigint, window bigint, low bigint, high bigint"))
    earlier = (windows.withColumn("first", F.min("low").over(Window.partitionBy("window")))
               .where("first < high").select("shard", "window", "first"))
    fields = [T.StructField(f"_{c}", docs.schema[c].dataType) for c in others]
    schema = T.StructType([*fields, T.StructField(text, T.BinaryType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    left = sharded.groupBy("shard").cogroup(earlier.groupBy("shard")).applyInArrow(_remove(size, text), schema)
    return left.select(*(F.col(text).cast("string").alias(text) if c == text else F.col(f"_{c}").alias(c) for c in docs.columns),
                       "n_words", "n_removed")
