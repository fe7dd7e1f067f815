"""Developer ingestion and scoring on small hand-built inputs with worked answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hiresight.operators import ingest

AS_OF = "2026-07-01"


def _day(days_before: int) -> str:
    return (dt.date(2026, 7, 1) - dt.timedelta(days=days_before)).isoformat() + "T12:00:00Z"


# (username, repos, stars per repo list, forks, last push text, language bytes, activity, diversity, overall)
CASES = [
    ("tie_down", 1, [1], 0, _day(30), [100], 32, 5, 21),
    ("tie_up", 1, [3], 0, _day(31), [50, 50], 24, 70, 42),
    ("caps", 13, [60] + [0] * 12, 25, "2027-01-01T00:00:00Z", [7] * 9, 100, 100, 100),
    ("no_repos", 0, [], 0, None, [], 0, 0, 0),
    ("bad_date", 1, [0], 0, "not-a-date", [0], 7, 0, 4),
    ("zero_byte", 2, [0, 0], 0, _day(365), [100, 0], 14, 10, 12),
    ("stale", 1, [0], 0, _day(366), [75, 25], 5, 59, 27),
]


@pytest.fixture(scope="module")
def tables(spark):
    profiles, repos, langs = [], [], []
    for user, n, stars, forks, push, lang_bytes, *_ in CASES:
        profiles.append((user,))
        for i in range(n):
            repos.append((user, f"r{i}", stars[i], forks if i == 0 else 0, push if i == 0 else None))
        for j, b in enumerate(lang_bytes):
            langs.append((user, "r0", f"L{j}", b))
    return (spark.createDataFrame(profiles, "username string"),
            spark.createDataFrame(repos, "username string, repo_name string, stars int, forks int, pushed_at string"),
            spark.createDataFrame(langs, "username string, repo_name string, language string, bytes long"))


def _pages(spark, rows):
    return spark.createDataFrame(rows, "requested string, page int, run_id string, status int, body string")


def _page(prefix: str, n: int, forks: set[int] = frozenset()) -> str:
    return json.dumps([{"name": f"{prefix}{i}", "fork": i in forks} for i in range(n)])


def test_pages_stop_after_short_page(spark):
    df = _pages(spark, [("U", 1, "r1", 200, _page("a", 100)), ("u", 2, "r1", 200, _page("b", 40)),
                        ("u", 3, "r1", 200, _page("c", 100))])
    assert ingest.assemble_pages(df).count() == 140


def test_pages_stop_at_failed_page(spark):
    df = _pages(spark, [("u", 1, "r1", 200, _page("a", 100)), ("u", 2, "r1", 502, None),
                        ("u", 3, "r1", 200, _page("c", 100)), ("u", 1, "r1", 200, _page("a", 100))])
    out = ingest.assemble_pages(df)
    assert out.count() == 100
    assert {r.requested_key for r in out.collect()} == {"u"}


def test_pages_ignore_objects_and_later_pages(spark):
    df = _pages(spark, [("v", 1, "r1", 200, '{"name": "x"}'),
                        ("w", 1, "r1", 200, _page("a", 100)), ("w", 2, "r1", 200, _page("b", 100)),
                        ("w", 3, "r1", 200, _page("c", 100)), ("w", 4, "r1", 200, _page("d", 5))])
    out = ingest.assemble_pages(df)
    assert out.filter("requested_key = 'v'").count() == 0
    assert out.filter("requested_key = 'w'").count() == 300


def test_first_ten_skip_forks(spark):
    df = _pages(spark, [("u", 1, "r1", 200, _page("a", 30, forks={0, 2, 4}))])
    first = ingest.first_repos_per_user(ingest.normalize_repos(ingest.page_elements(df))).collect()
    assert [r.repo_name for r in sorted(first, key=lambda r: r.repo_rank)] == \
        ["a1", "a3", "a5", "a6", "a7", "a8", "a9", "a10", "a11", "a12"]


def test_language_shares(spark):
    df = spark.createDataFrame(
        [("u", "a", "r1", 200, '{"C": 0}'), ("u", "b", "r1", 200, "{}"), ("u", "c", "r1", 404, None),
         ("u", "d", "r1", 200, '{"Go": 1, "C": 2}'), ("u", "e", "r1", 200, '{"Go": 1, "C"')],
        "requested string, repo_name string, run_id string, status int, body string")
    got = sorted((r.repo_name, r.language, r.bytes, r.percentage) for r in ingest.language_shares(df).collect())
    assert got == [("a", "C", 0, 0.0), ("d", "C", 2, 66.7), ("d", "Go", 1, 33.3)]


def test_profiles_latest_usable_wins(spark):
    rows = [("Ann", "r1", dt.datetime(2026, 6, 1), 200, json.dumps({"login": "ann", "followers": 3})),
            ("ann", "r2", dt.datetime(2026, 6, 9), 200, json.dumps({"login": "ann", "followers": None,
                                                                      "company": "  Acme "})),
            ("ann", "r3", dt.datetime(2026, 6, 20), 502, None),
            ("bob", "r1", dt.datetime(2026, 6, 1), 200, "{}"),
            ("cy", "r1", dt.datetime(2026, 6, 1), 200, '{"login": "cy", "name": "C'),
            ("dee", "r1", dt.datetime(2026, 6, 1), 404, '{"message": "Not Found"}')]
    df = spark.createDataFrame(rows, "requested string, run_id string, fetched_at timestamp, status int, body string")
    got = ingest.normalize_profiles(df).collect()
    assert len(got) == 1
    assert (got[0].username, got[0].run_id, got[0].followers, got[0].company) == ("ann", "r2", 0, "  Acme ")


def test_profile_body_is_one_whole_object(spark):
    # Made-up response bodies: white space may surround the object, nothing else may.
    when = dt.datetime(2026, 6, 1)
    bodies = {"lf": '{"login": "lf"}\n', "crlf": '\r\n{"login": "crlf"}\r\n', "tab": '{"login": "tab"}\t ',
              "two": '{"login": "two"} {"a": 1}', "more": '{"login": "more"}, {}', "cut": '{"login": "cut", "a": {}', "tail": '{"login": "tail"} x'}
    df = spark.createDataFrame([(k, "run-1", when, 200, b) for k, b in bodies.items()],
                               "requested string, run_id string, fetched_at timestamp, status int, body string")
    assert {r.username for r in ingest.normalize_profiles(df).collect()} == {"lf", "crlf", "tab"}
