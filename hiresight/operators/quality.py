"""Data-quality reports: NOT NULL, primary-key and foreign-key violations.

File tables do not enforce constraints, so these jobs count violations and
drop nothing. Each report is one row per declared constraint, zeros included.
Counting is aggregate-first: a table is scanned once for all NOT NULL checks,
keys are counted per value (map-side partial aggregation absorbs hot keys) and
foreign keys are checked on the distinct key values, not on every row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REPORT_COLUMNS = ["table_name", "constraint_type", "column_name", "violations"]


def _rows(table: str, kind: str, named_counts: list[tuple[str, F.Column]], source: DataFrame) -> DataFrame:
    """One aggregate pass over ``source`` -> one report row per named count."""
    aggregated = source.agg(*[count.alias(f"c{i}") for i, (_, count) in enumerate(named_counts)])
    stacked = F.stack(F.lit(len(named_counts)),
                      *[x for i, (name, _) in enumerate(named_counts) for x in (F.lit(name), F.col(f"c{i}"))])
    return aggregated.select(stacked.alias("column_name", "violations")).select(
        F.lit(table).alias("table_name"), F.lit(kind).alias("constraint_type"),
        "column_name", F.coalesce(F.col("violations").cast("long"), F.lit(0).cast("long")).alias("violations"))


def not_null_violations(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    return _rows(table, "not_null", [(c, F.count_if(F.col(c).isNull())) for c in columns], df)


def primary_key_violations(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Rows whose non-NULL key occurs on more than one row (every such row counts)."""
    per_key = (df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
               .groupBy(*key).agg(F.count(F.lit(1)).alias("_n")))
    return _rows(table, "primary_key", [(",".join(key), F.sum(F.when(F.col("_n") > 1, F.col("_n"))))], per_key)


def foreign_key_violations(df: DataFrame, table: str, column: str,
                           parent: DataFrame, parent_column: str, label: str | None = None) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``parent_column`` value."""
    per_value = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_column).alias(column)).distinct()
    orphans = per_value.join(parents, column, "left_anti")
    return _rows(table, "foreign_key", [(label or column, F.sum("_n"))], orphans)


def check_constraints(candidates: DataFrame, transitions: DataFrame) -> DataFrame:
    """The 18 declared constraints of the applicant table and the stage log."""
    parts = [
        not_null_violations(candidates, "candidates",
                            ["id", "name", "email", "department", "role", "location", "source",
                             "current_stage", "applied_date", "last_stage_date"]),
        primary_key_violations(candidates, "candidates", ["id"]),
        not_null_violations(transitions, "stage_transitions",
                            ["id", "candidate_id", "stage_name", "stage_order", "entered_date"]),
        primary_key_violations(transitions, "stage_transitions", ["id"]),
        foreign_key_violations(transitions, "stage_transitions", "candidate_id", candidates, "id"),
    ]
    return reduce(DataFrame.unionByName, parts).select(*_REPORT_COLUMNS)


def check_developer_tables(profiles: DataFrame, repos: DataFrame, languages: DataFrame) -> DataFrame:
    """Key checks of the ingested profile, repository and language tables."""
    parts = [
        not_null_violations(profiles, "profiles", ["username"]),
        primary_key_violations(profiles, "profiles", ["username"]),
        not_null_violations(repos, "repos", ["username", "repo_name"]),
        primary_key_violations(repos, "repos", ["username", "repo_name"]),
        foreign_key_violations(repos, "repos", "username", profiles, "username"),
        not_null_violations(languages, "languages", ["username", "repo_name", "language"]),
        primary_key_violations(languages, "languages", ["username", "repo_name", "language"]),
        foreign_key_violations(languages, "languages", "username", profiles, "username"),
    ]
    return reduce(DataFrame.unionByName, parts).select(*_REPORT_COLUMNS)


CHECK_CONSTRAINTS_SQL = """
SELECT 'candidates' AS table_name, 'not_null' AS constraint_type, c AS column_name, v AS violations FROM (
  SELECT unnest(['id','name','email','department','role','location','source','current_stage','applied_date','last_stage_date']) AS c,
         unnest([count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE name IS NULL),
                 count(*) FILTER (WHERE email IS NULL), count(*) FILTER (WHERE department IS NULL),
                 count(*) FILTER (WHERE role IS NULL), count(*) FILTER (WHERE location IS NULL),
                 count(*) FILTER (WHERE source IS NULL), count(*) FILTER (WHERE current_stage IS NULL),
                 count(*) FILTER (WHERE applied_date IS NULL), count(*) FILTER (WHERE last_stage_date IS NULL)]) AS v
  FROM candidates)
UNION ALL
SELECT 'candidates', 'primary_key', 'id', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM candidates WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'stage_transitions', 'not_null', c, v FROM (
  SELECT unnest(['id','candidate_id','stage_name','stage_order','entered_date']) AS c,
         unnest([count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE candidate_id IS NULL),
                 count(*) FILTER (WHERE stage_name IS NULL), count(*) FILTER (WHERE stage_order IS NULL),
                 count(*) FILTER (WHERE entered_date IS NULL)]) AS v
  FROM stage_transitions)
UNION ALL
SELECT 'stage_transitions', 'primary_key', 'id', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM stage_transitions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'stage_transitions', 'foreign_key', 'candidate_id', count(*) FROM stage_transitions t
WHERE t.candidate_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM candidates c WHERE c.id = t.candidate_id)
"""
