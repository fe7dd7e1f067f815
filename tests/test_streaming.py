"""Streaming jobs over a landing folder that receives files one at a time."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hiresight.plans import resumes as resume_jobs
from hiresight.streaming import funnel, resumes, stalled
from tests.conftest import assert_same_rows, duck_for, duck_rows, spark_rows

UTC = dt.timezone.utc


def _log_file(folder: str, name: str, rows: list[tuple]) -> None:
    table = pa.table({
        "id": pa.array([r[0] for r in rows], pa.int64()),
        "candidate_id": pa.array([r[1] for r in rows], pa.int64()),
        "stage_name": pa.array([r[2] for r in rows], pa.string()),
        "stage_order": pa.array([r[3] for r in rows], pa.int32()),
        "entered_date": pa.array([r[4] for r in rows], pa.date32()),
        "recorded_at": pa.array([r[5] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, f"stage_transitions_{name}.parquet"))


D1, D2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
T1 = dt.datetime(2026, 1, 7, tzinfo=UTC)
BATCHES = [
    [(1, 10, "Applied", 0, D1, T1), (2, 11, "Applied", 0, D1, T1), (3, 10, "Screened", 1, D2, T1)],
    [(3, 10, "Screened", 1, D2, T1), (4, 12, "Applied", 0, None, T1), (5, 0, "Applied", 0, D1, T1)],
    [(6, 13, "applied ", 0, D1, T1), (7, 0, "Applied", 0, D1, T1), (2, 11, "Applied", 0, D1, T1)],
]
LATE = [(8, 14, "Applied", 0, D1, dt.datetime(2026, 5, 1, tzinfo=UTC)), (1, 10, "Applied", 0, D1, T1)]


def _expected(batches):
    seen = {}
    for rows in batches:
        for r in rows:
            seen[r[0]] = r
    counts = {}
    for r in seen.values():
        key = (r[4], r[3], r[2])
        counts[key] = counts.get(key, 0) + 1
    return counts


def _profile_file(folder: str, name: str, rows: list[tuple]) -> None:
    table = pa.table({
        "requested": pa.array([r[0] for r in rows], pa.string()),
        "run_id": pa.array([r[1] for r in rows], pa.string()),
        "fetched_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
        "status": pa.array([r[3] for r in rows], pa.int32()),
        "body": pa.array([r[4] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, f"profile_responses_{name}.parquet"))


def _write(folder: str, name: str, table: str, columns: dict) -> None:
    pq.write_table(pa.table(columns), os.path.join(folder, f"{table}_{name}.parquet"))


def _profiles(rows):
    return {"requested": pa.array([r[0] for r in rows], pa.string()),
            "run_id": pa.array([r[1] for r in rows], pa.string()),
            "fetched_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
            "status": pa.array([r[3] for r in rows], pa.int32()),
            "body": pa.array([r[4] for r in rows], pa.string())}


def _pages(rows):
    return {"requested": pa.array([r[0] for r in rows], pa.string()),
            "page": pa.array([r[1] for r in rows], pa.int32()),
            "run_id": pa.array([r[2] for r in rows], pa.string()),
            "fetched_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
            "status": pa.array([r[4] for r in rows], pa.int32()),
            "body": pa.array([r[5] for r in rows], pa.string())}


def _langs(rows):
    return {"requested": pa.array([r[0] for r in rows], pa.string()),
            "repo_name": pa.array([r[1] for r in rows], pa.string()),
            "run_id": pa.array([r[2] for r in rows], pa.string()),
            "fetched_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
            "status": pa.array([r[4] for r in rows], pa.int32()),
            "body": pa.array([r[5] for r in rows], pa.string())}


def glob_files(folder: str, table: str) -> list[str]:
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith(table + "_")]


def test_stalled_applicants_equal_the_reference_sql(spark, odd_dir):
    assert_same_rows(spark_rows(stalled.stream_stalled_applicants(spark, odd_dir)),
                     duck_rows(duck_for(odd_dir), stalled.STALLED_APPLICANTS_SQL))


def _table_of_parts(source: str, table: str) -> str:
    """A landing folder in which ``table`` of the folder ``source`` is a folder of two part files."""
    landing = tempfile.mkdtemp(prefix="landing-")
    rows = pq.read_table(f"{source}/{table}.parquet")
    os.mkdir(f"{landing}/{table}.parquet")
    for i, part in enumerate((rows.slice(0, len(rows) // 2), rows.slice(len(rows) // 2))):
        pq.write_table(part, f"{landing}/{table}.parquet/part-{i}.parquet")
    return landing


def test_funnel_counts_of_a_log_in_part_files(spark, tmp_path):
    _log_file(str(tmp_path), "all", [r for rows in BATCHES for r in rows])
    (tmp_path / "stage_transitions_all.parquet").rename(tmp_path / "stage_transitions.parquet")
    landing = _table_of_parts(str(tmp_path), "stage_transitions")
    pq.write_table(pa.table({"id": pa.array(range(10), pa.int64())}), f"{landing}/candidates.parquet")
    found = [tuple(r) for r in funnel.stream_funnel_conversion(spark, landing).collect()]
    assert sorted(found) == [("Applied", 4, 40.0), ("Screened", 1, 10.0), ("applied ", 1, 10.0)]


def test_screening_of_a_listing_in_part_files(spark, tmp_path):
    files = [(f"/landing/resumes/{name}", T1, len(text), text) for name, text in (
        ("a.txt", b"Ada Example\nada@example.org\nSQL and Excel"), ("b.md", b""), ("c.pdf", b"not a PDF"), ("d.exe", b"SQL"))]  # made up for the test
    pq.write_table(pa.table(dict(zip(("path", "modified_at", "length", "content"), map(list, zip(*files))))), tmp_path / "resume_files.parquet")
    found = resumes.stream_resume_screening(spark, _table_of_parts(str(tmp_path), "resume_files")).orderBy("file").collect()
    assert [r.file for r in found] == ["a.txt", "b.md", "c.pdf"]
    assert found == resume_jobs.screen_resumes(spark, str(tmp_path)).select(*found[0].__fields__).orderBy("file").collect()


def test_stage_entries_of_a_log_in_part_files(spark, tmp_path):
    _log_file(str(tmp_path), "all", [r for rows in BATCHES for r in rows])
    (tmp_path / "stage_transitions_all.parquet").rename(tmp_path / "stage_transitions.parquet")
    landing = _table_of_parts(str(tmp_path), "stage_transitions")
    _log_file(landing, "late", LATE)  # a later load, as a single file
    found = funnel.stream_stage_entries(spark, landing).collect()
    assert {(r.entered_date, r.stage_order, r.stage_name): r.entries for r in found} == _expected([*BATCHES, LATE])


def test_screening_of_a_listing_in_partition_folders(spark, tmp_path):
    for day, name in enumerate(("a.txt", "b.md")):
        os.makedirs(tmp_path / f"resume_files.parquet/day={day}")
        row = {"path": f"/landing/resumes/{name}", "modified_at": T1, "length": 11, "content": b"Ada Example"}  # made up for the test
        pq.write_table(pa.Table.from_pylist([row]), tmp_path / f"resume_files.parquet/day={day}/part-0.parquet")
    found = resumes.stream_resume_screening(spark, str(tmp_path)).collect()
    assert sorted((r.file, r.name) for r in found) == [("a.txt", "Ada Example"), ("b.md", "Ada Example")]


def test_stage_entries_of_a_log_partitioned_by_stage(spark, tmp_path):
    rows = [r for batch in BATCHES for r in batch]
    for order in (0, 1):
        part = tmp_path / f"stage_transitions.parquet/stage_order={order}"
        part.mkdir(parents=True)
        _log_file(str(part), "part", [r for r in rows if r[3] == order])
        file = part / "stage_transitions_part.parquet"
        pq.write_table(pq.ParquetFile(file).read().drop_columns(["stage_order"]), file)  # kept in the folder's name only
    found = funnel.stream_stage_entries(spark, str(tmp_path)).collect()
    assert {(r.entered_date, r.stage_order, r.stage_name): r.entries for r in found} == _expected(BATCHES)
