"""Declared schemas of the raw tables and of the parsed API payloads."""

from __future__ import annotations

from pyspark.sql import types as T

# Funnel stages in order; a stage's position is its stage_order (0..6).
STAGES = ["Applied", "Screened", "Tech Round 1", "Tech Round 2", "Managerial", "Offered", "Hired"]
HIRED = "Hired"
OFFERED = "Offered"

CANDIDATES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("experience_years", T.IntegerType()),
    T.StructField("skills", T.StringType()),
    T.StructField("quality_score", T.IntegerType()),
    T.StructField("current_stage", T.StringType()),
    T.StructField("applied_date", T.DateType()),
    T.StructField("last_stage_date", T.DateType()),
    T.StructField("time_in_pipeline_days", T.IntegerType()),
])

STAGE_TRANSITIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("candidate_id", T.LongType()),
    T.StructField("stage_name", T.StringType()),
    T.StructField("stage_order", T.IntegerType()),
    T.StructField("entered_date", T.DateType()),
    T.StructField("recorded_at", T.TimestampType()),
])

RESUME_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PROFILE_RESPONSES = T.StructType([
    T.StructField("requested", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

REPO_PAGES = T.StructType([
    T.StructField("requested", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LANGUAGE_RESPONSES = T.StructType([
    T.StructField("requested", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DEV_PROFILES = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("bio", T.StringType()),
    T.StructField("public_repos", T.IntegerType()),
    T.StructField("followers", T.IntegerType()),
    T.StructField("following", T.IntegerType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

OFFER_DECLINES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("candidate_id", T.LongType()),
    T.StructField("declined_on", T.DateType()),
    T.StructField("reason", T.StringType()),
])

CHANNEL_COSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("spent_on", T.DateType()),
    T.StructField("amount_cents", T.LongType()),
])

TABLES: dict[str, T.StructType] = {
    "candidates": CANDIDATES,
    "stage_transitions": STAGE_TRANSITIONS,
    "resume_files": RESUME_FILES,
    "profile_responses": PROFILE_RESPONSES,
    "repo_pages": REPO_PAGES,
    "language_responses": LANGUAGE_RESPONSES,
    "dev_profiles": DEV_PROFILES,
    "offer_declines": OFFER_DECLINES,
    "channel_costs": CHANNEL_COSTS,
}

# The fields of a user-profile payload that the profile table keeps.
PROFILE_BODY = T.StructType([
    T.StructField("login", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("bio", T.StringType()),
    T.StructField("public_repos", T.IntegerType()),
    T.StructField("followers", T.IntegerType()),
    T.StructField("following", T.IntegerType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("company", T.StringType()),
])

# One element of a repository-list page.
REPO_ELEMENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("fork", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stargazers_count", T.IntegerType()),
    T.StructField("forks_count", T.IntegerType()),
    T.StructField("open_issues_count", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("pushed_at", T.StringType()),
])
REPO_PAGE = T.ArrayType(REPO_ELEMENT)

# A repository's language -> bytes object.
LANGUAGE_BYTES = T.MapType(T.StringType(), T.LongType())

# Tables the developer ingestion writes.
PROFILES = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("bio", T.StringType()),
    T.StructField("public_repos", T.IntegerType()),
    T.StructField("followers", T.IntegerType()),
    T.StructField("following", T.IntegerType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCORES = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("activity_score", T.IntegerType()),
    T.StructField("diversity_score", T.IntegerType()),
    T.StructField("overall_score", T.IntegerType()),
    T.StructField("computed_at", T.TimestampType()),
])
