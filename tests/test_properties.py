"""Property tests: pair statistics and dense numbering against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hiresight.operators import funnel

NAMES = {0: ["Applied", "applied "], 1: ["Screened"], 2: ["Tech Round 1"], 3: ["Tech Round 2"]}
BASE = dt.date(2026, 1, 1)

row = st.tuples(
    st.integers(0, 3),                       # candidate id (0 plays the hot placeholder)
    st.integers(0, 3),                       # stage order
    st.integers(0, 1),                       # which spelling of the stage name
    st.one_of(st.none(), st.integers(-5, 40)),  # entered date offset, or NULL
)
logs = st.lists(row, min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, copies):
    data = []
    for i, (cand, order, spelling, offset) in enumerate(rows):
        name = NAMES[order][spelling % len(NAMES[order])]
        date = None if offset is None else BASE + dt.timedelta(days=offset)
        data.append((i + 1, cand, name, order, date))
        if i in copies:
            data.append((i + 1, cand, name, order, date))
    return data, spark.createDataFrame(data, "id long, candidate_id long, stage_name string, "
                                              "stage_order int, entered_date date")


@SETTINGS
@given(rows=logs, copies=st.sets(st.integers(0, 39), max_size=5))
def test_pair_statistics_match_all_pairs(spark, rows, copies):
    data, df = _frame(spark, rows, copies)
    unique = {r[0]: r for r in data}.values()
    pairs = defaultdict(list)
    for a in unique:
        for b in unique:
            if a[1] == b[1] and b[3] == a[3] + 1:
                pairs[(a[2], b[2])].append(None if a[4] is None or b[4] is None else (b[4] - a[4]).days)
    expected = {}
    for key, diffs in pairs.items():
        dated = [d for d in diffs if d is not None]
        avg = round(sum(dated) / len(dated) + 1e-12, 1) if dated else None
        expected[key] = (len(diffs), avg, max(dated) if dated else None)
    got = {(r.from_stage, r.to_stage): (r.transitions, r.avg_days_in_stage, r.max_days_in_stage)
           for r in funnel.stage_bottlenecks(df.repartition(3)).collect()}
    assert got.keys() == expected.keys()
    for key, (n, avg, mx) in expected.items():
        g = got[key]
        assert g[0] == n and g[2] == mx
        assert (g[1] is None and avg is None) or abs(g[1] - avg) < 0.051


store_rows = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 5), st.integers(0, 99)), max_size=12,
                      unique_by=lambda r: r[0])
batch_rows = st.lists(st.tuples(st.integers(0, 8), st.integers(0, 5), st.integers(0, 99)), max_size=12)


@SETTINGS
@given(store=store_rows, batch=batch_rows)
def test_upsert_matches_newest_wins_merge(spark, store, batch):
    from hiresight.sources.storage import upsert_by_key
    schema = "k int, ts int, v int"
    expected = {k: (ts, v, 0) for k, ts, v in store}
    for k, ts, v in batch:
        current = expected.get(k)
        if current is None or (ts, 1) > (current[0], current[2]) or \
                ((ts, 1) == (current[0], current[2]) and v > current[1]):
            expected[k] = (ts, v, 1)
    once = upsert_by_key(spark.createDataFrame(store, schema), spark.createDataFrame(batch, schema), ["k"], "ts")
    got = {r.k: (r.ts, r.v) for r in once.collect()}
    assert got == {k: (ts, v) for k, (ts, v, _) in expected.items()}
    twice = upsert_by_key(once, spark.createDataFrame(batch, schema), ["k"], "ts")
    assert {r.k: (r.ts, r.v) for r in twice.collect()} == got


page = st.tuples(st.integers(1, 4),                                  # page number
                 st.sampled_from([200, 200, 200, 502]),              # status
                 st.integers(0, 3),                                  # elements (3 = a full page here)
                 st.booleans())                                      # delivered twice
fetches = st.dictionaries(st.sampled_from(["ann", "Bo", "cy"]),
                          st.lists(page, max_size=5, unique_by=lambda p: p[0]), max_size=3)


@SETTINGS
@given(fetch_pages=fetches)
def test_page_assembly_matches_the_crawl_rules(spark, fetch_pages):
    import json
    from hiresight.operators import ingest
    rows, expected = [], {}
    for login, pages in fetch_pages.items():
        by_number = {}
        for number, status, size, twice in pages:
            body = json.dumps([{"name": f"{login}-{number}-{i}"} for i in range(size)]) if status == 200 else None
            rows += [(login, number, "run-1", status, body)] * (2 if twice else 1)
            by_number[number] = (status, size)
        kept = []
        for number in range(1, 4):
            status, size = by_number.get(number, (None, 0))
            if status != 200 or size == 0:
                break
            kept += [(login.lower(), number, i + 1) for i in range(size)]
            if size < 3:
                break
        expected[login.lower()] = sorted(kept)
    df = spark.createDataFrame(rows, "requested string, page int, run_id string, status int, body string")
    got = defaultdict(list)
    for r in ingest.assemble_pages(df, max_pages=3, page_size=3).collect():
        got[r.requested_key].append((r.requested_key, r.page, r.pos))
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in expected.items() if v}
