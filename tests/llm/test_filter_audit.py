"""The byte transducer and the filter audit against plain Python, on small made-up texts."""

from __future__ import annotations

import random
from itertools import permutations

from hiresight.llm import filter_audit


def measures(text: str) -> list[int]:
    words = text.encode().split()
    return [len(words), sum("A" <= c <= "Z" for c in text), len(text), sum(c in "#$%&*|" for c in text), len(set(words))]


def test_transducer_reads_any_utf8_in_chunks(monkeypatch):
    rng = random.Random(1)
    for chunk in (1, 3, 1000):
        monkeypatch.setattr(filter_audit, "_CHUNK", chunk)
        for size in (0, 1, 2, 5, 40, 200):
            text = "".join(rng.choices(" \n\x0b\x1c　\xa0abAZ#|é你🎉", k=size))
            assert filter_audit.transduce(text.encode()) == measures(text)


def test_audit_of_every_order(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "few words", "A B " * 150, " ".join(words), " ".join(words) + " | x", "same " * 250,
             *(" ".join(rng.sample(words, 220)) + rng.choice(["", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ"]) for _ in range(12))]
    rows = [(i, rng.choice(texts), rng.choice(["web", "web", None, ""]), "f") for i in range(70)]
    marks = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 70, 2)}
    docs = spark.createDataFrame([*rows, rows[9]], "doc_id bigint, text string, source string, failed string")  # one repeated row
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id bigint, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(filter_audit.failure_counts(docs, labels)).collect()}

    first, judged = {}, []
    for i, text, source, _ in sorted([*rows, rows[9]], key=lambda r: r[0]):
        n_words, capitals, chars, symbols, distinct = measures(text or "")
        fails = {"A": n_words < 200, "B": 100 * distinct < 50 * n_words, "C": 100 * capitals > 2 * chars, "D": symbols > 0,
                 "E": first.setdefault(text or "", i) < i}
        judged.append((source or "", {f for f, bad in fails.items() if bad}, marks.get(i, (0, 0))))
    orders, expected = ["".join(o) for o in permutations("ABCDE")], {}
    for part in {p for p, *_ in judged}:
        mine = [(fails, good == 1, toxic == 1) for p, fails, (good, toxic) in judged if p == part]
        for order in orders:
            for step, own in enumerate(order, 1):
                before = set(order[:step - 1])
                removed = [d for d in mine if own in d[0] and not d[0] & before]
                shapley = sum(own in d[0] and not d[0] & set(o[:o.index(own)]) for d in mine for o in orders)
                expected[part, order, step] = (
                    sum(not d[0] & {*before, own} for d in mine), len(removed), sum(own in d[0] and bool(d[0] & before) for d in mine),
                    sum(d[0] == {own} for d in mine), sum(d[1] for d in removed), sum(d[2] for d in removed), shapley)
    assert found == expected
    assert filter_audit.audit_filters(filter_audit.failure_counts(docs.limit(0), labels)).count() == 0
