"""Developer ingestion and scoring jobs over a landing folder.

Reads ``profile_responses``, ``repo_pages``, ``language_responses`` (and
``dev_profiles``, the existing profile store). Scoring jobs take ``as_of``,
the scoring date; it defaults to the date the sample landing folder was
scored on, and production runs pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiresight.operators import ingest, profile_history, quality, scoring, similarity
from hiresight.session import job_dir, run_dir
from hiresight.sources import storage
from hiresight.sources.tables import read_table

AS_OF = "2026-07-01"


def _responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "profile_responses"),
            read_table(spark, data_dir, "repo_pages"),
            read_table(spark, data_dir, "language_responses"))


def developer_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Profiles, repositories and languages built from the landed responses."""
    return ingest.build_developer_tables(*_responses(spark, data_dir))


def normalize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per login from usable profile responses."""
    return ingest.normalize_profiles(read_table(spark, data_dir, "profile_responses"))


def assemble_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetch's repository list, following the crawl's page rules."""
    return ingest.assemble_pages(read_table(spark, data_dir, "repo_pages"))


def normalize_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository rows (forks dropped, counters defaulted) from the pages."""
    return ingest.normalize_repos(ingest.page_elements(read_table(spark, data_dir, "repo_pages")))


def first_repos_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetch's first ten non-fork repositories."""
    return ingest.first_repos_per_user(normalize_repos(spark, data_dir))


def language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per language of each usable language response, with its share."""
    return ingest.language_shares(read_table(spark, data_dir, "language_responses"))


def ingest_accounts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and publish the profile, repository and language tables.

    The three tables are published under ``output_dir`` (``profiles``,
    ``repos``, ``languages``); a rerun publishes new versions that replace the
    old ones. Returns repositories and language rows per account, counted on
    the published tables.
    """
    out = output_dir or job_dir(spark, "developer_tables")
    return ingest.account_counts(*publish_developer_tables(spark, data_dir, out))


def publish_developer_tables(spark: SparkSession, data_dir: str, out: str) -> list[DataFrame]:
    """Publish profiles, repos and languages under ``out``; return them read back."""
    names = ("profiles", "repos", "languages")
    return storage.publish_all([(table, f"{out}/{name}")
                                for name, table in zip(names, developer_tables(spark, data_dir))])


def check_developer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key checks of the ingested profile, repository and language tables."""
    return quality.check_developer_tables(*developer_tables(spark, data_dir))


def repo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository count, stars, forks and latest push text per account."""
    profiles, repos, _ = developer_tables(spark, data_dir)
    return scoring.repo_rollup(profiles, repos)


def recency_score(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Push-recency score per account."""
    return scoring.recency_score(repo_rollup(spark, data_dir), as_of)


def activity_score(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Activity score per account."""
    return scoring.activity_score(repo_rollup(spark, data_dir), as_of)


def language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per account and language, largest first."""
    _, _, languages = developer_tables(spark, data_dir)
    return scoring.language_totals(languages)


def language_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy of each account's language mix."""
    return scoring.language_entropy(language_totals(spark, data_dir))


def diversity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-diversity score per account."""
    profiles, _, languages = developer_tables(spark, data_dir)
    return scoring.diversity_score(profiles, scoring.language_entropy(scoring.language_totals(languages)))


def developer_scores(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Activity, diversity and overall score per account."""
    return scoring.developer_scores(*developer_tables(spark, data_dir), as_of)


def top_developers(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 100 best-scored accounts."""
    return scoring.top_developers(developer_scores(spark, data_dir, as_of))


def primary_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's language with the most bytes."""
    return scoring.primary_languages(language_totals(spark, data_dir))


def repo_language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language bytes by repository creation year."""
    _, repos, languages = developer_tables(spark, data_dir)
    return scoring.repo_language_trend(repos, languages)


def language_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and bytes per language across scored accounts."""
    return scoring.language_popularity(language_totals(spark, data_dir))


def score_developer_accounts(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                             output_dir: str | None = None) -> DataFrame:
    """Whole scoring job: ingest, score every profile, publish the score table.

    The score table replaces the previous one at ``output_dir/scores``; with
    no usable profile it is published empty. Returns the published table.
    """
    out = output_dir or job_dir(spark, "developer_tables")
    tables = publish_developer_tables(spark, data_dir, out)
    return storage.publish_and_read(scoring.developer_scores(*tables, as_of), f"{out}/scores")


def upsert_by_key(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the newest fetched profiles into the profile store ``dev_profiles``.

    The merged store is published under ``output_dir``, never over the store
    being read; re-applying the same batch gives the same store.
    """
    out = output_dir or job_dir(spark, "profile_store")
    store = read_table(spark, data_dir, "dev_profiles")
    batch = ingest.profile_store_rows(normalize_profiles(spark, data_dir))
    return storage.publish_and_read(storage.upsert_by_key(store, batch, ["username"], "loaded_at"), out)


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """API requests of each account's latest run that failed and must be sent again."""
    return ingest.refetch_queue(*_responses(spark, data_dir))


def similar_developers(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """For each of the 100 best-scored accounts, the ten accounts with the most similar language mix."""
    profiles, repos, languages = developer_tables(spark, data_dir)
    scores = scoring.developer_scores(profiles, repos, languages, as_of)
    return similarity.similar_accounts(scoring.language_totals(languages), scores, scoring.top_developers(scores))


def keep_profile_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of each developer profile with its period of validity.

    Extends the history published under ``output_dir``, or starts one from the profile store ``dev_profiles``.
    Without ``output_dir``, a new history is written to a folder of its own.
    """
    out = f"{output_dir or run_dir(spark, 'profile_history')}/profile_history"
    history = (profile_history.start_history(read_table(spark, data_dir, "dev_profiles")) if storage.current_version(spark, out) is None
               else storage.read_published(spark, out))
    return storage.publish_and_read(profile_history.extend_history(history, read_table(spark, data_dir, "profile_responses")), out)
