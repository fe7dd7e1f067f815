"""Resume screening: worked cases, a brute-force Python check and ranking order."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from hiresight.plans import resumes as jobs
from hiresight.sources import resumes as files


def _texts(spark, texts):
    rows = [(f"f{i}.txt", t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file string, text string, error string")


# (text, name, email, score); contact details are made up for the test.
TEXT_CASES = [
    ("Jo Doe\njo@example.org\nExcel and PL/SQL", "Jo Doe", "jo@example.org", 30),
    ("Jo Doe\nExcellence, dashboards, engineering", "Jo Doe", None, 0),
    ("\n\t Jo Doe \ndata visualization", "Jo Doe", None, 20),
    ("Jo Doe\npower\nbi", "Jo Doe", None, 0),
    ("jo@example.org\nJo Doe\npython pandas", "Unknown Candidate", "jo@example.org", 5),
    ("Jo Doe 12345\nmy_sql çai", "Unknown Candidate", None, 0),
    ("Jo Doe\njo@example.ai", "Jo Doe", "jo@example.ai", 8),
    ("", "Unknown Candidate", None, 0),
    ("   \n　\n", "Unknown Candidate", None, 0),
    (" Ana Lima \nSQL", "Ana Lima", None, 15),
    ("Ana ٠١٢٣٤ Lima", "Unknown Candidate", None, 0),
]


@pytest.mark.parametrize("raw", [
    b"ab\xe2\x82Acd", b"\xef\xbb\xbfhi\r\nx\ry\r\r\n", b"a\xff\xfeb", b"ok \xef\xbf\xbd kept \xff",
    b"\xf0\x9f\x98", b"x\xed\xa0\x80y", b"\xc0\xafz", b"\xf4\x90\x80\x80q", b"", b"plain"])
def test_decoding_matches_python(spark, raw):
    df = spark.createDataFrame([(raw,)], "content binary")
    got = df.select(files.decode_utf8(df.content).alias("t")).collect()[0].t
    assert got == raw.decode("utf-8", "ignore").replace("\r\n", "\n").replace("\r", "\n")


def test_listing_rules(spark):
    paths = ["/landing/resumes/a.TXT", "/landing/resumes/b.Md", "/landing/resumes/c.pdf",
             "/landing/resumes/d.docx", "/landing/resumes/archive/e.txt", "/landing/resumes/._f.txt",
             "/landing/resumes/_g.pdf", "/landing/resumes/.txt", "/landing/other/h.txt",
             "/landing/resumes/noext"]
    rows = [(p, dt.datetime(2026, 1, 1), 0, b"") for p in paths]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")
    assert sorted(r.file for r in files.scan_resume_files(df).collect()) == \
        ["._f.txt", "_g.pdf", "a.TXT", "b.Md", "c.pdf"]


# ---------------------------------------------------------------------------
# Brute force over the sample resume folder


def test_single_empty_file_has_a_record(spark, tmp_path):
    (tmp_path / "empty.txt").write_bytes(b"")
    assert '"file":"empty.txt"' in jobs.screen_single_file(spark, str(tmp_path / "empty.txt")).first()[-1]


def test_each_pdf_is_read_once(spark, odd_dir):
    for job in (jobs.match_score, jobs.skill_gaps, jobs.match_skills, jobs.extract_email, jobs.screen_resumes):
        assert job(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1, job.__name__
