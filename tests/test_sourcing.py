"""Skill sets, similar accounts and profile histories against brute force, odd rows included."""

from __future__ import annotations

import itertools
import json
import tempfile
from collections import defaultdict

import pytest
from hiresight.plans import developers
from hiresight.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows


def test_similar_accounts_equal_brute_force(spark, odd_dir):
    mixes = defaultdict(dict)
    for name, language, size in spark_rows(developers.language_totals(spark, odd_dir)):
        mixes[name][language] = size
    mixes = {name: {k: v / sum(mix.values()) for k, v in mix.items()} for name, mix in mixes.items() if sum(mix.values())}
    scores = {r.username: r.overall_score for r in developers.developer_scores(spark, odd_dir).collect()}
    expected = []
    for top in (r.username for r in developers.top_developers(spark, odd_dir).collect() if r.username in mixes):
        near = [(-round(sum(min(v, mix.get(k, 0)) for k, v in mixes[top].items()) + 1e-12, 4), -scores[other], other)
                for other, mix in mixes.items() if other != top]
        expected += [(top, i + 1, other, -s) for i, (s, _, other) in enumerate(sorted(x for x in near if x[0] < 0)[:10])]
    assert expected
    assert_same_rows(spark_rows(developers.similar_developers(spark, odd_dir)), expected)
