"""Stage histories held as lists, and resume folders read from storage."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from hiresight.operators import history
from hiresight.plans import resumes
from hiresight.sources import resumes as files

D = dt.date


def _histories(spark):
    rows = [(1, [D(2026, 1, 1), D(2026, 1, 5), None], ["SQL", "Excel"]),
            (2, [D(2026, 2, 1)] * 9, None),
            (3, [], ["x"])]
    return spark.createDataFrame(rows, "id long, stage_dates array<date>, skills array<string>")


def test_explode_lists(spark):
    got = sorted(tuple(r) for r in history.explode_stage_dates(_histories(spark)).collect())
    assert got[:3] == [(1, 0, "Applied", D(2026, 1, 1)), (1, 1, "Screened", D(2026, 1, 5)),
                       (1, 2, "Tech Round 1", None)]
    assert len([r for r in got if r[0] == 2]) == 7 and not [r for r in got if r[0] == 3]


def test_summarize_lists(spark):
    got = {r.id: tuple(r)[1:] for r in history.summarize_stage_dates(_histories(spark)).collect()}
    assert got == {1: ("Tech Round 1", D(2026, 1, 1), None, None, "SQL, Excel"),
                   2: ("Hired", D(2026, 2, 1), D(2026, 2, 1), 0, None)}


def test_folder_read_and_single_file(spark):
    folder = tempfile.mkdtemp(prefix="resumes-")
    # Resume text made up for the test.
    with open(os.path.join(folder, "a.TXT"), "wb") as f:
        f.write(b"Ana Lima\r\nana@example.org\r\nSQL and Python\r\n")
    with open(os.path.join(folder, "b.pdf"), "wb") as f:
        f.write(b"%PDF-1.4\ntruncated")
    os.makedirs(os.path.join(folder, "archive"))
    with open(os.path.join(folder, "archive", "c.txt"), "wb") as f:
        f.write(b"Old One\nexcel")
    table = files.read_resume_folder(spark, folder)
    listed = files.scan_resume_files(table, folder)
    assert sorted(r.file for r in listed.collect()) == ["a.TXT", "b.pdf"]
    one = json.loads(resumes.screen_single_file(spark, os.path.join(folder, "a.TXT")).collect()[0].json)
    assert (one["name"], one["email"], one["match_score"]) == ("Ana Lima", "ana@example.org", 20)
    assert "error" not in one
    bad = json.loads(resumes.screen_single_file(spark, os.path.join(folder, "b.pdf")).collect()[0].json)
    assert bad["name"] == "ERROR" and bad["email"] is None and bad["error"]


def _resume(folder: str, name: str, text: bytes) -> None:
    with open(os.path.join(folder, name), "wb") as f:
        f.write(text)


def test_stored_folder_job_and_folder_stream(spark):
    from hiresight.streaming import resumes as resume_streams
    folder = tempfile.mkdtemp(prefix="dropbox-")
    out = tempfile.mkdtemp(prefix="screening-")
    # Resume texts made up for the test.
    _resume(folder, "a.txt", b"Ana Lima\nSQL, Excel and Tableau")
    _resume(folder, "b.md", b"Bo Chen\nPython")
    ranked = resumes.screen_stored_folder(spark, folder, out).orderBy("rank").collect()
    assert [(r.rank, r.file, r.match_score) for r in ranked] == [(1, "a.txt", 38), (2, "b.md", 5)]
    table, checkpoint = f"{out}/stream_table", f"{out}/stream_checkpoint"
    resume_streams.keep_folder_screening(spark, folder, table, checkpoint)
    _resume(folder, "c.txt", b"Cy Diaz\nmachine learning")
    resume_streams.keep_folder_screening(spark, folder, table, checkpoint)
    got = sorted((r.file, r.match_score) for r in spark.read.parquet(table).collect())
    assert got == [("a.txt", 38), ("b.md", 5), ("c.txt", 8)]
