"""Best-fit packing against plain best fit over single pieces, and the laws of its slots."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from hiresight.llm import best_fit, byte_bpe


@pytest.mark.parametrize("seed", range(8))
def test_plan_equals_best_fit_over_single_pieces(seed):
    rng, capacity = random.Random(seed), 50
    counts = Counter(min(capacity, int(rng.expovariate(1 / rng.choice([4, 20, 45]))) + 1) for _ in range(rng.choice([5, 400])))
    rooms = []
    for length in sorted(counts.elements(), reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    used = [[] for _ in rooms]
    for length, first, upto, sequence, share, offset in best_fit.plan_slots(counts, capacity):
        for rank in range(first, upto):
            used[sequence + (rank - first) // share].append((offset + (rank - first) % share * length, length))
            counts[length] -= 1
    assert not any(counts.values())
    for pieces in used:  # gapless, and as many sequences with as much room as plain best fit leaves
        pieces.sort()
        assert [start for start, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    assert sorted(capacity - sum(n for _, n in pieces) for pieces in used) == sorted(rooms)


def test_documents_keep_every_token_in_place(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "word", *(" ".join(rng.choices(["one", "two", "Été", "\n"], k=rng.randrange(1, 90))) for _ in range(60)), "word " * 3000]
    rows = [(i, t, "p") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, piece string")  # one repeated row, a clashing name
    found = best_fit.pack_documents(docs, capacity=64, end_id=2, keep_ids=True).toPandas()
    for doc, pieces in found[found.doc_id != 3].sort_values("piece").groupby("doc_id"):
        ids = np.append(byte_bpe.encode(texts[doc] or "", byte_bpe.rank_file()), 2).astype("<u4").tobytes()
        assert b"".join(pieces.ids) == ids and list(pieces.piece) == list(range(len(pieces)))
        assert list(pieces.start) == [0, *pieces.length.cumsum()[:-1]] and (pieces.length.iloc[1:] == 64).all()
        assert [zlib.crc32(x) for x in pieces.ids] == list(pieces.ids_crc32)
    assert (found.doc_id == 3).sum() == 2
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert found.sequence_id.nunique() <= found.length.sum() / 64 * 1.05 + 1
    assert best_fit.pack_documents(docs.limit(0)).count() == 0
