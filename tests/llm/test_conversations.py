"""The conversation trie and subtree totals against brute force on small made-up data."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from hiresight.llm import conversation_trie
from hiresight.llm.tree_contraction import subtree_totals

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"  # the last clashes with an added column


def brute_trie(rows: list[tuple], ids: set[int]) -> set[tuple]:
    """Every node from a plain dictionary of openings."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(turns[c])) for c in ids | set(turns)}
    members = defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[convs[conv][:depth]].append(conv)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, spared = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        below = children[opening]
        leaves[opening] = sum(leaves[b] for b in below) if below else 1
        own = (len(members[opening]) - 1) * len(opening[-1][1].encode()) if opening else 0
        spared[opening] = own + sum(spared[b] for b in below)
    return {(m[0], len(o), members[o[:-1]][0] if o else None, len(m), len(children[o]), leaves[o], spared[o],
             hashlib.sha256(",".join(str(c) for c in m if convs[c] == o).encode()).hexdigest()) for o, m in members.items()}


def test_every_opening_is_a_node(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(7, None, "user", None, "d"), (7, 0, None, "a", "d"), (7, 0, "user", "é", "d"), (7, 0, "user", "é", "d")]
    for conv in range(10, 90):  # made-up turns; most conversations share an opening
        rows += [(conv, t, "user", rng.choice("ab") if t < 5 else str(rng.randrange(3)), "d") for t in range(rng.randrange(1, 9))]
    rows += [(conv, t, "user", "long" + "x" * (t % 3), "d") for conv in (100, 101, 102) for t in range(60 + conv % 3)]
    rows.append((None, 1, "user", "nobody's", "d"))
    monkeypatch.setattr(conversation_trie, "_BLOCK", 7)  # long conversations take several blocks
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(3,), (7,), (3,)], "conv_id bigint")
    found = conversation_trie.prefix_trie(turns, ids).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_trie([r for r in rows if r[0] is not None], {3})


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_subtree_totals_of_any_shape(spark):
    rng, parent = random.Random(5), {}
    shapes = {"chain": lambda i: i - 1, "random": rng.randrange, "caterpillar": lambda i: i - 1 if i % 2 else max(0, i - 2),
              "star": lambda i: 0, "alone": lambda i: None}
    for first, shape in zip(range(0, 1000, 100), shapes.values()):
        parent[first] = None
        for i in range(1, 60):
            above = shape(i)
            parent[first + i] = None if above is None else first + above
    level, total, children = {}, {i: i for i in parent}, defaultdict(int)
    for i, p in parent.items():
        level[i] = 0 if p is None else level[p] + 1
        children[p] += 1
    for i in reversed(parent):
        if parent[i] is not None:
            total[parent[i]] += total[i]
    tree = spark.createDataFrame([(i, p, level[i], children[i], i) for i, p in parent.items()],
                                 "node bigint, parent bigint, level bigint, children bigint, weight bigint")
    assert {tuple(r) for r in subtree_totals(tree, ["weight"]).collect()} == set(total.items())
