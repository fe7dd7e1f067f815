"""Jobs about applicants against reference SQL, brute force and their laws; odd rows included."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from hiresight.operators import cleaning, identity, ingest, likelihood
from hiresight.operators.skew import join_facts
from hiresight.plans import loading
from hiresight.sources.storage import read_published
from hiresight.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for, duck_rows, spark_rows


def test_facts_reach_frequent_rare_and_null_keys(spark):
    rows = spark.createDataFrame([(1,)] * 3000 + [(None,)] * 10 + [(k,) for k in range(2, 2000)], "k int")
    facts = spark.createDataFrame([(k, f"f{k}") for k in range(0, 1500)], "k int, f string")
    found = Counter(tuple(r) for r in join_facts(rows, facts, "k").collect())
    assert found == Counter({(1, "f1"): 3000, (None, None): 10, **{(k, f"f{k}" if k < 1500 else None): 1 for k in range(2, 2000)}})


def test_people_are_joined_over_any_number_of_steps(spark):
    # Made-up contacts: a chain of 70 applications, one phone shared by 3,000, and pairs that only look alike.
    rng, rows = random.Random(1), []
    rows += [(i, f"Link{i // 2}@example.org ", f"+1 (0) {5000 + (i + 1) // 2}") for i in range(70)]
    rows += [(i, f"own{i}@example.org", " 00-11 22") for i in range(100, 3100)]
    rows += [(4000, None, "none"), (4001, " ", ""), (4002, None, None), (4003, "none", None), (4004, "7", None), (4005, None, "7")]
    rng.shuffle(rows)
    person = {i: i for i, *_ in rows}

    def root(i: int) -> int:
        while person[i] != i:
            i = person[i]
        return i
    first: dict = {}
    for i, email, phone in rows:
        for key in [("e", (email or "").strip(" ").lower()), ("p", re.sub("[^0-9]", "", phone or ""))]:
            if key[1]:
                a, b = sorted((root(i), root(first.setdefault(key, i))))
                person[b] = a
    sizes = Counter(map(root, person))
    found = identity.resolve_applicants(spark.createDataFrame(rows, "id bigint, email string, phone string"))
    assert {tuple(r) for r in found.collect()} == {(i, root(i), sizes[root(i)]) for i in person}
    assert sizes[0] == 70 and sizes[100] == 3000 and sizes[4000] == 1


def test_clean_tables_are_replaced_as_a_whole(spark, odd_dir, tmp_path):
    expected = duck_rows(duck_for(odd_dir), cleaning.CLEAN_STAGE_LOG_SQL)
    for _ in range(2):
        assert_same_rows(spark_rows(loading.clean_funnel_tables(spark, odd_dir, str(tmp_path))), expected)
        clean = read_published(spark, f"{tmp_path}/stage_transitions")
        assert clean.count() == clean.select("candidate_id", "stage_order").distinct().count() == sum(r[-1] is None for r in expected)
        assert read_published(spark, f"{tmp_path}/quarantined_transitions").where("issue IS NULL").count() == 0
        people = read_published(spark, f"{tmp_path}/candidates")
        assert people.count() == read_table(spark, odd_dir, "candidates").count()
        assert people.select("source").distinct().count() == people.select(F.lower(F.trim("source"))).distinct().count()


def test_spelling_of_the_majority_wins(spark):
    rows = [("Sales",)] * 3 + [(" sales ",)] * 4 + [("HR",), ("hr",), (None,)]
    found = cleaning.unify_spelling(spark.createDataFrame(rows, "department string"), "department")
    assert Counter(r[0] for r in found.collect()) == {"sales": 7, "HR": 2, None: 1}


def test_issues_of_log_rows(spark):
    day = dt.date(2026, 1, 1)
    log = [(1, 7, 9, day), (2, 0, 1, day), (3, 7, 1, None), (4, 7, 1, day), (5, 7, 1, day), (5, 7, 1, day), (6, 7, 1, day - dt.timedelta(1))]
    people = spark.createDataFrame([(7, "Sales")], "id bigint, department string")
    found = cleaning.judge_log(spark.createDataFrame(log, "id bigint, candidate_id bigint, stage_order int, entered_date date"), people)
    assert {r.id: r.issue for r in found.collect()} == {
        1: "unknown_stage", 2: "unknown_applicant", 3: "no_date", 4: "repeated_stage", 5: "repeated_stage", 6: None}


def test_hire_likelihood_depends_on_traits_alone(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["Sales", None]), "Rep", "Agency", rng.choice([None, 3, 9]), rng.choice(["a, B", "b", None, " , "]),
             rng.choice([None, 50, 90]), rng.choice(["Hired", "Applied"])) for i in range(300)]
    columns = "id bigint, department string, role string, source string, experience_years int, skills string, quality_score int, current_stage string"
    table = spark.createDataFrame(rows, columns)
    model = likelihood.learn_hire_likelihood(table.where("id < 200"))
    found, seen = {r[0]: r[1] for r in likelihood.score_hire_likelihood(table, model).collect()}, defaultdict(set)
    for row in rows:
        seen[row[1:7]].add(found[row[0]])
    assert all(len(values) == 1 for values in seen.values()) and len(found) == 300
    # What later applications came to changes nothing.
    again = likelihood.learn_hire_likelihood(table.withColumn("current_stage", F.when(F.col("id") < 200, F.col("current_stage")).otherwise("x")).where("id < 200"))
    assert {r[0]: r[1] for r in likelihood.score_hire_likelihood(table, again).collect()} == found


def brute_shortlist(texts: list[tuple], openings: list[tuple], hits) -> set[tuple]:
    roles = defaultdict(dict)
    for role, skill, weight in openings:
        roles[role][skill] = weight
    found = set()
    for role, skills in roles.items():
        scored = sorted((-sum(w for s, w in skills.items() if hits(text, s)), file) for file, text in texts)
        found |= {(role, i, file, -score, 100.0 * -score / sum(skills.values())) for i, (score, file) in enumerate(scored[:10], 1) if score}
    return found


def test_text_after_a_body_makes_it_unusable(spark):
    when = dt.datetime(2026, 6, 1)
    # Made-up responses: the second of each pair has text after its value.
    pages = spark.createDataFrame([("a", 1, "r", when, 200, '[{"name": "x"}]\n'), ("b", 1, "r", when, 200, '[{"name": "x"}] junk'), ("c", 1, "r", when, 200, '{"name": "x"}')],
                                  "requested string, page int, run_id string, fetched_at timestamp, status int, body string")
    assert [r.requested_key for r in ingest.assemble_pages(pages).collect()] == ["a"]
    languages = spark.createDataFrame([("a", "p", "r", when, 200, '{"C": 1}'), ("b", "p", "r", when, 200, '{"C": 1} junk'), ("c", "q", "r", when, 502, None)],
                                      "requested string, repo_name string, run_id string, fetched_at timestamp, status int, body string")
    assert [r.requested_key for r in ingest.language_shares(languages).collect()] == ["a"]
    profiles = spark.createDataFrame([("A", "r", when, 200, "{}"), ("c", "r", when, 404, None), ("d", "q", when, 200, '{"login": "d"'), ("d", "r", when, 502, None)],
                                     "requested string, run_id string, fetched_at timestamp, status int, body string")
    found = {tuple(r) for r in ingest.refetch_queue(profiles, pages, languages).collect()}
    assert found == {("b", "r", "page", 1, None), ("b", "r", "languages", None, "p"), ("d", "r", "profile", None, None)}
