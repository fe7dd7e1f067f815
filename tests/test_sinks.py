"""Writers and whole jobs: round trips, atomic refresh, idempotent reruns."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from hiresight.plans import developers, loading, resumes
from hiresight.sources import storage
from hiresight.sources.tables import read_table, scan_table


def test_publish_replaces_and_keeps_readers_on_one_version(spark):
    root = tempfile.mkdtemp(prefix="tbl-") + "/t"
    storage.publish(spark.range(5), root)
    first = storage.current_version(spark, root)
    assert storage.read_published(spark, root).count() == 5
    storage.overwrite_table(spark.range(3), root)
    assert storage.current_version(spark, root) > first
    assert sorted(r.id for r in storage.read_published(spark, root).collect()) == [0, 1, 2]


def test_unpublished_write_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="tbl-") + "/t"
    storage.publish(spark.range(2), root)
    spark.range(100).write.parquet(f"{root}/v99999999999999999999-stopped")
    assert storage.read_published(spark, root).count() == 2


def test_append_keeps_duplicates(spark):
    path = tempfile.mkdtemp(prefix="tbl-") + "/log"
    df = spark.createDataFrame([(1, "a"), (1, "a")], "id long, v string")
    storage.append_rows(df, path)
    assert storage.append_rows(df, path).count() == 4


def test_upsert_latest_wins_and_is_idempotent(spark):
    store = spark.createDataFrame([("a", 1, dt.datetime(2026, 1, 1)), ("b", 2, dt.datetime(2026, 1, 1))],
                                  "k string, v int, ts timestamp")
    batch = spark.createDataFrame([("a", 10, dt.datetime(2026, 2, 1)), ("a", 11, dt.datetime(2026, 3, 1)),
                                   ("c", 5, dt.datetime(2026, 2, 1)), ("b", 0, dt.datetime(2025, 1, 1))],
                                  "k string, v int, ts timestamp")
    once = storage.upsert_by_key(store, batch, ["k"], "ts")
    twice = storage.upsert_by_key(once, batch, ["k"], "ts")
    expected = {"a": 11, "b": 2, "c": 5}
    assert {r.k: r.v for r in once.collect()} == expected
    assert {r.k: r.v for r in twice.collect()} == expected


def test_scan_table_is_strict(spark, sf_dir):
    path = os.path.join(sf_dir, "stage_transitions.parquet")
    assert scan_table(spark, path, "stage_transitions").count() == spark.read.parquet(path).count()
    bad = tempfile.mkdtemp(prefix="bad-") + "/t"
    spark.read.parquet(path).drop("stage_order").write.parquet(bad)
    with pytest.raises(ValueError, match="missing column stage_order"):
        scan_table(spark, bad, "stage_transitions")
    wrong = tempfile.mkdtemp(prefix="bad-") + "/t"
    spark.read.parquet(path).withColumn("stage_order", F.col("stage_order").cast("string")).write.parquet(wrong)
    with pytest.raises(ValueError, match="stage_order"):
        scan_table(spark, wrong, "stage_transitions")


def test_upsert_matches_null_keys(spark):
    store = spark.createDataFrame([(None, "a", 1), (None, "b", 5)], "day date, stage string, n int")
    batch = spark.createDataFrame([(None, "a", 3)], "day date, stage string, n int")
    merged = storage.upsert_by_key(store, batch, ["day", "stage"], "n")
    assert sorted((r.stage, r.n) for r in merged.collect()) == [("a", 3), ("b", 5)]


def test_ranking_csv_round_trip(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="ranking-")
    back = resumes.export_ranking(spark, sf_dir, out).orderBy("rank").collect()
    screened = {r.file: r for r in resumes.screen_resumes(spark, sf_dir).collect()}
    assert [r.rank for r in back] == list(range(1, len(screened) + 1))
    for r in back:
        s = screened[r.file]
        assert r.candidate_name == s.name and r.email == (s.email or "N/A")
        assert r.must_have_matched == "; ".join(s.must_have_matched)
        assert r.good_to_have_missing == "; ".join(s.good_to_have_missing)
    header = open(sorted(glob.glob(f"{out}/candidate_match_ranking/part-*.csv"))[0], "rb").readline()
    assert header == (b"Rank,File,Candidate Name,Email,Match Score,Max Score,Match %,Must-Have Matched,"
                      b"Must-Have Missing,Good-to-Have Matched,Good-to-Have Missing\r\n")


def test_ingest_and_score_jobs_agree_with_operators(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="dev-")
    counts = {r.username: (r.repos, r.language_rows) for r in developers.ingest_accounts(spark, sf_dir, out).collect()}
    profiles, repos, langs = developers.developer_tables(spark, sf_dir)
    assert len(counts) == profiles.count()
    assert sum(c[0] for c in counts.values()) == repos.count()
    assert sum(c[1] for c in counts.values()) == langs.count()
    written = developers.score_developer_accounts(spark, sf_dir, output_dir=out)
    direct = developers.developer_scores(spark, sf_dir)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, direct.collect()))
    for r in direct.collect():
        assert 0 <= r.activity_score <= 100 and 0 <= r.diversity_score <= 100 and 0 <= r.overall_score <= 100


def test_seed_funnel_tables(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="seed-")
    stages = loading.seed_funnel_tables(spark, sf_dir, out).orderBy("id").collect()
    assert [r.id for r in stages] == list(range(1, len(stages) + 1))
    keys = [(r.candidate_id, r.stage_order) for r in stages]
    assert keys == sorted(keys)
    counts = {r.table_name: r.row_count for r in storage.read_published(spark, f"{out}/table_counts").collect()}
    assert counts["stage_transitions"] == len(stages)
    again = loading.seed_funnel_tables(spark, sf_dir, out).orderBy("id").collect()
    assert again == stages


def test_merge_rewrites_only_touched_buckets(spark):
    root = tempfile.mkdtemp(prefix="buckets-") + "/table"

    def newest(held, batch):
        return storage.upsert_by_key(held, batch, ["k"], "at")
    storage.merge_buckets(spark.createDataFrame([(i, 1) for i in range(100)], "k int, at int"), root, ["k"], newest, buckets=8)
    rewritten = storage.merge_buckets(spark.createDataFrame([(3, 2), (4, 0)], "k int, at int"), root, ["k"], newest, buckets=8)
    assert rewritten.count() < 60  # two of eight buckets
    assert {tuple(r) for r in storage.read_published(spark, root).collect()} == {(i, 2 if i == 3 else 1) for i in range(100)}
    assert storage.merge_buckets(spark.createDataFrame([], "k int, at int"), root, ["k"], newest, buckets=8).count() == 0
    assert storage.read_published(spark, root).count() == 100
