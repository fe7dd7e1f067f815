"""Developer-profile ingestion from landed code-hosting API responses.

Three landed tables hold raw HTTP responses: user profiles, pages of a user's
repository list (100 per page) and per-repository language -> bytes objects.
A *fetch* is one crawl of one account: ``(requested_key, run_id)`` with
``requested_key`` the lower-cased requested login. JSON is parsed JVM-side with
``from_json`` under explicit schemas, keeping only the fields used.

Scale notes: every per-fetch window is bounded by the crawl itself (at most
``max_pages`` pages and ``max_pages * page_size`` repositories per fetch), and
"latest response per account" is an aggregate (``max_by``) with a map-side
partial step rather than a window, so an account fetched very often cannot
overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hiresight import schemas

PAGE_SIZE = 100   # repositories per full page of the list endpoint
MAX_PAGES = 3     # pages crawled per account
FIRST_REPOS = 10  # repositories per account whose languages are fetched
DESCRIPTION_CHARS = 200

_PROFILE_TEXT = ["name", "bio", "created_at", "location", "company"]
_PROFILE_COUNTERS = ["public_repos", "followers", "following"]


def _requested_key() -> Column:
    return F.lower(F.col("requested"))


def _ok(status: str = "status") -> Column:
    return F.col(status) == 200


# --------------------------------------------------------------------------
# Profiles


def whole_json(body: Column, kind: T.DataType) -> Column:
    """``p``, the value in ``body``, and ``whole``, true when the body is one JSON value and nothing else.

    The parser stops at the end of a value, so the body is read as a member that another one must follow.
    """
    member = T.StructType([T.StructField("p", kind), T.StructField("whole", T.BooleanType())])
    return F.from_json(F.concat(F.lit('{"p":'), body, F.lit(',"whole":true}')), member)


def parse_profile(body: Column) -> Column:
    """The profile in ``body``, as :func:`whole_json` gives it."""
    return whole_json(body, schemas.PROFILE_BODY)


def normalize_profiles(profile_responses: DataFrame) -> DataFrame:
    """One profile row per login from usable profile responses.

    A response is usable when its status is 200 and its body is a JSON object
    with a non-empty ``login``; per login the latest ``fetched_at`` wins.
    Counters default to 0 when absent or null; text fields are kept verbatim.
    """
    parsed = (profile_responses
              .filter(_ok())
              .select("run_id", "fetched_at", "requested", parse_profile(F.col("body")).alias("b")))
    usable = F.col("b.whole") & (F.length(F.col("b.p.login")) > 0)
    record = F.struct(
        *[F.col(f"b.p.{c}").alias(c) for c in _PROFILE_TEXT],
        *[F.coalesce(F.col(f"b.p.{c}"), F.lit(0)).alias(c) for c in _PROFILE_COUNTERS],
        F.col("run_id"), F.col("fetched_at"))
    # Unusable responses get no ordering key, so max_by never picks them and a
    # login with only unusable responses ends with a NULL record. Filtering on
    # that aggregate (not on the parsed login) keeps the body parsed once.
    latest = (parsed
              .groupBy(F.col("b.p.login").alias("username"))
              .agg(F.max_by(record, F.when(usable, F.struct("fetched_at", "run_id", "requested"))).alias("r"))
              .filter(F.col("r").isNotNull()))
    return latest.select(
        "username", *[F.col(f"r.{c}").alias(c) for c in
                      ["name", "bio", "public_repos", "followers", "following", "created_at",
                       "location", "company", "run_id", "fetched_at"]])


# --------------------------------------------------------------------------
# Repository pages


def page_elements(repo_pages: DataFrame, max_pages: int = MAX_PAGES,
                  page_size: int = PAGE_SIZE) -> DataFrame:
    """Elements of the kept pages of every fetch, in response order.

    Page p is kept when its status is 200, its body is a non-empty JSON array
    and every page before it was kept with exactly ``page_size`` elements; so
    a fetch's list stops at the first missing, failed or empty page and after
    the first short page. Pages past ``max_pages`` are ignored.
    """
    # One page per (fetch, page number): repeated deliveries are copies; should
    # two spellings of a login disagree, the greatest requested text wins.
    pages = (repo_pages
             .filter(F.col("page").between(1, max_pages))
             .select(_requested_key().alias("requested_key"), "run_id", "page", "requested",
                     F.when(_ok(), whole_json(F.col("body"), schemas.REPO_PAGE)).alias("_page"))
             .groupBy("requested_key", "run_id", "page")
             .agg(F.max_by(F.struct("_page"), "requested")["_page"].alias("_page"))
             .select("requested_key", "run_id", "page", F.when(F.col("_page.whole"), F.col("_page.p")).alias("items")))
    n = F.coalesce(F.size("items"), F.lit(-1))
    before = Window.partitionBy("requested_key", "run_id").orderBy("page").rowsBetween(
        Window.unboundedPreceding, -1)
    full_before = F.coalesce(F.sum((n == page_size).cast("int")).over(before), F.lit(0))
    kept = (pages.withColumn("_full_before", full_before)
            .filter((n >= 1) & (F.col("_full_before") == F.col("page") - 1)))
    return kept.select("requested_key", "run_id", "page",
                       F.posexplode("items").alias("pos0", "item")).select(
        "requested_key", "run_id", "page", (F.col("pos0") + 1).alias("pos"), "item")


def assemble_pages(repo_pages: DataFrame, max_pages: int = MAX_PAGES,
                   page_size: int = PAGE_SIZE) -> DataFrame:
    """The concatenated repository list of every fetch: one row per element."""
    return page_elements(repo_pages, max_pages, page_size).select(
        "requested_key", "run_id", "page", "pos", F.col("item.name").alias("name"))


def normalize_repos(elements: DataFrame) -> DataFrame:
    """Repository rows from page elements: forks dropped, counters defaulted.

    A missing or null ``fork`` is not a fork. The description is cut to 200
    characters ('' when null); timestamps stay as the given text.
    """
    def item(field: str) -> Column:
        return F.col(f"item.{field}")

    return (elements
            .filter(~F.coalesce(item("fork"), F.lit(False)))
            .select("requested_key", "run_id", "page", "pos",
                    item("name").alias("repo_name"),
                    F.coalesce(F.substring(item("description"), 1, DESCRIPTION_CHARS), F.lit("")).alias("description"),
                    item("language").alias("language"),
                    F.coalesce(item("stargazers_count"), F.lit(0)).alias("stars"),
                    F.coalesce(item("forks_count"), F.lit(0)).alias("forks"),
                    F.coalesce(item("open_issues_count"), F.lit(0)).alias("open_issues"),
                    F.coalesce(item("size"), F.lit(0)).alias("size_kb"),
                    item("created_at").alias("created_at"),
                    item("updated_at").alias("updated_at"),
                    item("pushed_at").alias("pushed_at")))


def first_repos_per_user(repos: DataFrame, k: int = FIRST_REPOS) -> DataFrame:
    """Each fetch's first ``k`` non-fork repositories in response order."""
    order = Window.partitionBy("requested_key", "run_id").orderBy("page", "pos")
    return (repos.withColumn("repo_rank", F.row_number().over(order))
            .filter(F.col("repo_rank") <= k)
            .select("requested_key", "run_id", "repo_name", "page", "pos",
                    F.col("repo_rank").cast("int").alias("repo_rank")))


# --------------------------------------------------------------------------
# Requests to send again


def refetch_queue(profiles: DataFrame, pages: DataFrame, languages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Requests of each account's latest run that have no final response: ``requested_key, run_id, kind, page, repo_name``.

    A response is final with status 404, or with status 200 and a body that is one whole JSON object (for
    pages: array). The latest run is that of the account's newest response of any kind. Accounts that do
    not exist (404 for the profile) have nothing to fetch again.
    """
    def requests(responses: DataFrame, kind: str, page: Column, repo_name: Column, body: T.DataType) -> DataFrame:
        parsed = whole_json(F.col("body"), body)
        return responses.select(_requested_key().alias("requested_key"), "run_id", "fetched_at", F.lit(kind).alias("kind"),
                                page.cast("int").alias("page"), repo_name.cast("string").alias("repo_name"), "status",
                                F.when(_ok(), parsed).alias("_b"))
    no, parts = F.lit(None), T.MapType(T.StringType(), T.StringType())
    landed = (requests(profiles, "profile", no, no, parts).unionByName(requests(languages, "languages", no, F.col("repo_name"), parts))
              .select("*", (F.col("_b.whole") & F.col("_b.p").isNotNull()).alias("_whole")).drop("_b"))
    listed = requests(pages, "page", F.col("page"), no, T.ArrayType(T.StringType()))
    landed = landed.unionByName(listed.select("*", (F.col("_b.whole") & F.col("_b.p").isNotNull()).alias("_whole")).drop("_b"))
    missing = F.col("status") == 404
    answers = landed.groupBy("requested_key", "run_id", "kind", "page", "repo_name").agg(
        F.max("fetched_at").alias("_at"), F.max(F.coalesce(missing | F.col("_whole"), F.lit(False))).alias("_final"),
        F.max((F.col("kind") == "profile") & missing).alias("_gone"))
    latest = answers.groupBy("requested_key").agg(F.max(F.struct("_at", "run_id"))["run_id"].alias("run_id"))
    current = answers.join(latest, ["requested_key", "run_id"])
    gone = current.where("_gone").select("requested_key")
    return (current.where(~F.col("_final") & (F.col("page").isNull() | F.col("page").between(1, max_pages)))
            .join(gone, "requested_key", "left_anti").select("requested_key", "run_id", "kind", "page", "repo_name"))


# --------------------------------------------------------------------------
# Languages


def language_shares(language_responses: DataFrame) -> DataFrame:
    """One row per language of every usable language response, with its share.

    Usable: status 200 and a JSON object of language -> integer bytes. The
    percentage is 100 x bytes / total rounded half to even to one decimal, the
    total counting as 1 when it is 0.
    """
    langs = F.col("_b.p")
    usable = F.col("_b.whole") & langs.isNotNull() & ~F.exists(F.map_values(langs), lambda v: v.isNull())
    # One usable map per (fetch, repository): repeated deliveries collapse in
    # the aggregate, and the body is parsed once in the projection below it
    # (no filter on the parsed map is pushed under the parse).
    parsed = (language_responses
              .filter(_ok())
              .select(_requested_key().alias("requested_key"), "run_id", "repo_name", "requested",
                      whole_json(F.col("body"), schemas.LANGUAGE_BYTES).alias("_b"))
              .groupBy("requested_key", "run_id", "repo_name")
              .agg(F.max_by(langs, F.when(usable, F.col("requested"))).alias("m")))
    total = F.aggregate(F.map_values("m"), F.lit(0).cast("long"), lambda acc, v: acc + v)
    with_total = parsed.select("requested_key", "run_id", "repo_name", "m",
                               F.when(total == 0, F.lit(1)).otherwise(total).alias("_total"))
    return (with_total
            .select("requested_key", "run_id", "repo_name", "_total",
                    F.explode("m").alias("language", "bytes"))
            .select("requested_key", "run_id", "repo_name", "language", "bytes",
                    F.bround(F.col("bytes") * 100.0 / F.col("_total"), 1).alias("percentage")))


# --------------------------------------------------------------------------
# The three tables


def build_developer_tables(profile_responses: DataFrame, repo_pages: DataFrame,
                           language_responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Profiles, repositories and languages of every account with a usable profile.

    Each account uses the fetch of its kept profile; pages and language
    responses of other runs are ignored. Languages are kept only for the
    account's first ten repositories. Responses of other runs are dropped
    before their bodies are parsed.
    """
    profiles = normalize_profiles(profile_responses)
    fetches = profiles.select(F.lower("username").alias("requested_key"), "run_id", "username")

    def of_kept_runs(responses: DataFrame) -> DataFrame:
        keyed = responses.withColumn("requested_key", _requested_key())
        return keyed.join(fetches, ["requested_key", "run_id"], "left_semi").select(responses.columns)

    repos_all = normalize_repos(page_elements(of_kept_runs(repo_pages)))
    repos = (repos_all.join(fetches, ["requested_key", "run_id"])
             .select("username", "repo_name", "description", "language", "stars", "forks",
                     "open_issues", "size_kb", "created_at", "updated_at", "pushed_at",
                     "run_id", "page", "pos"))
    first = first_repos_per_user(repos_all).select("requested_key", "run_id", "repo_name")
    languages = (language_shares(of_kept_runs(language_responses))
                 .join(first, ["requested_key", "run_id", "repo_name"], "left_semi")
                 .join(fetches, ["requested_key", "run_id"])
                 .select("username", "repo_name", "language", "bytes", "percentage", "run_id"))
    return profiles, repos, languages


def account_counts(profiles: DataFrame, repos: DataFrame, languages: DataFrame) -> DataFrame:
    """Repositories and language rows per account (0 when none)."""
    repo_n = repos.groupBy("username").agg(F.count(F.lit(1)).alias("repos"))
    lang_n = languages.groupBy("username").agg(F.count(F.lit(1)).alias("language_rows"))
    zero = F.lit(0).cast("long")
    return (profiles.select("username")
            .join(repo_n, "username", "left").join(lang_n, "username", "left")
            .select("username", F.coalesce("repos", zero).alias("repos"),
                    F.coalesce("language_rows", zero).alias("language_rows")))


def profile_store_rows(profiles: DataFrame) -> DataFrame:
    """Normalised profiles shaped as profile-store rows (``loaded_at`` = fetch time)."""
    return profiles.select("username", "name", "bio", "public_repos", "followers", "following",
                           "created_at", "location", "company", F.col("fetched_at").alias("loaded_at"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what ingestion returns; tests compare them.


def _sql_int(json_expr: str, field: str) -> str:
    """A JSON integer field as INTEGER, NULL for any other JSON type."""
    return (f"CASE WHEN json_type({json_expr}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST({json_expr}->>'$.{field}' AS INTEGER) END")


DEVELOPER_TABLES_CTES = f"""
profile_usable AS (
  SELECT DISTINCT requested, run_id, fetched_at, body FROM profile_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND length(body->>'$.login') > 0),
profile_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY body->>'$.login'
                               ORDER BY fetched_at DESC, run_id DESC, requested DESC) AS rn
  FROM profile_usable),
profiles AS (
  SELECT body->>'$.login' AS username, body->>'$.name' AS name, body->>'$.bio' AS bio,
         coalesce({_sql_int('body', 'public_repos')}, 0) AS public_repos,
         coalesce({_sql_int('body', 'followers')}, 0) AS followers,
         coalesce({_sql_int('body', 'following')}, 0) AS following,
         body->>'$.created_at' AS created_at, body->>'$.location' AS location, body->>'$.company' AS company,
         run_id, fetched_at
  FROM profile_ranked WHERE rn = 1),
pages AS (
  SELECT DISTINCT lower(requested) AS requested_key, run_id, page,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS items
  FROM repo_pages WHERE page BETWEEN 1 AND 3),
page_sizes AS (SELECT *, coalesce(json_array_length(items), -1) AS n FROM pages),
kept_pages AS (
  SELECT p.* FROM page_sizes p
  WHERE p.n >= 1 AND p.page - 1 = (SELECT count(*) FROM page_sizes q
                                   WHERE q.requested_key = p.requested_key AND q.run_id = p.run_id
                                     AND q.page < p.page AND q.n = 100)),
elements AS (
  SELECT requested_key, run_id, page, CAST(i + 1 AS INTEGER) AS pos, json_extract(items, '$[' || i || ']') AS item
  FROM kept_pages, range(CAST(kept_pages.n AS BIGINT)) t(i)),
repos_all AS (
  SELECT requested_key, run_id, page, pos, item->>'$.name' AS repo_name,
         coalesce(substring(item->>'$.description', 1, 200), '') AS description,
         item->>'$.language' AS language,
         coalesce({_sql_int('item', 'stargazers_count')}, 0) AS stars,
         coalesce({_sql_int('item', 'forks_count')}, 0) AS forks,
         coalesce({_sql_int('item', 'open_issues_count')}, 0) AS open_issues,
         coalesce({_sql_int('item', 'size')}, 0) AS size_kb,
         item->>'$.created_at' AS created_at, item->>'$.updated_at' AS updated_at, item->>'$.pushed_at' AS pushed_at
  FROM elements
  WHERE NOT coalesce(json_type(item, '$.fork') = 'BOOLEAN' AND item->>'$.fork' = 'true', false)),
first_repos AS (
  SELECT requested_key, run_id, repo_name, page, pos,
         CAST(row_number() OVER (PARTITION BY requested_key, run_id ORDER BY page, pos) AS INTEGER) AS repo_rank
  FROM repos_all QUALIFY repo_rank <= 10),
lang_usable AS (
  SELECT DISTINCT lower(requested) AS requested_key, run_id, repo_name, body FROM language_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
lang_typed AS (
  SELECT requested_key, run_id, repo_name, language,
         json_type(body, '$."' || language || '"') AS t,
         TRY_CAST(json_extract_string(body, '$."' || language || '"') AS BIGINT) AS bytes
  FROM (SELECT *, unnest(json_keys(body)) AS language FROM lang_usable)),
lang_good AS (
  SELECT * FROM lang_typed l
  WHERE NOT EXISTS (SELECT 1 FROM lang_typed b WHERE b.requested_key = l.requested_key AND b.run_id = l.run_id
                    AND b.repo_name = l.repo_name AND b.t NOT IN ('BIGINT', 'UBIGINT'))),
language_shares AS (
  SELECT requested_key, run_id, repo_name, language, bytes,
         round_even(100e0 * bytes / CASE WHEN total = 0 THEN 1 ELSE total END, 1) AS percentage
  FROM (SELECT *, sum(bytes) OVER (PARTITION BY requested_key, run_id, repo_name) AS total FROM lang_good)),
fetches AS (SELECT lower(username) AS requested_key, run_id, username FROM profiles),
repos AS (
  SELECT f.username, r.repo_name, r.stars, r.forks, r.pushed_at
  FROM repos_all r JOIN fetches f USING (requested_key, run_id)),
languages AS (
  SELECT f.username, s.repo_name, s.language, s.bytes, s.percentage
  FROM language_shares s JOIN fetches f USING (requested_key, run_id)
  WHERE EXISTS (SELECT 1 FROM first_repos fr WHERE fr.requested_key = s.requested_key AND fr.run_id = s.run_id
                AND fr.repo_name = s.repo_name))
"""

NORMALIZE_PROFILES_SQL = f"WITH {DEVELOPER_TABLES_CTES} SELECT * FROM profiles"
ASSEMBLE_PAGES_SQL = (f"WITH {DEVELOPER_TABLES_CTES} "
                      "SELECT requested_key, run_id, page, pos, item->>'$.name' AS name FROM elements")
NORMALIZE_REPOS_SQL = f"WITH {DEVELOPER_TABLES_CTES} SELECT * FROM repos_all"
FIRST_REPOS_PER_USER_SQL = f"WITH {DEVELOPER_TABLES_CTES} SELECT * FROM first_repos"
LANGUAGE_SHARES_SQL = f"WITH {DEVELOPER_TABLES_CTES} SELECT * FROM language_shares"
INGEST_ACCOUNTS_SQL = f"""WITH {DEVELOPER_TABLES_CTES}
SELECT p.username,
       (SELECT count(*) FROM repos r WHERE r.username = p.username) AS repos,
       (SELECT count(*) FROM languages l WHERE l.username = p.username) AS language_rows
FROM profiles p"""
UPSERT_BY_KEY_SQL = f"""WITH {DEVELOPER_TABLES_CTES}
SELECT username, name, bio, public_repos, followers, following, created_at, location, company,
       fetched_at AS loaded_at FROM profiles
UNION ALL
SELECT d.* FROM dev_profiles d WHERE d.username NOT IN (SELECT username FROM profiles)"""

CHECK_DEVELOPER_TABLES_SQL = f"""WITH {DEVELOPER_TABLES_CTES}
SELECT 'profiles' AS table_name, 'not_null' AS constraint_type, 'username' AS column_name,
       count(*) FILTER (WHERE username IS NULL) AS violations FROM profiles
UNION ALL SELECT 'profiles', 'primary_key', 'username', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM profiles WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)
UNION ALL SELECT 'repos', 'not_null', 'username', count(*) FILTER (WHERE username IS NULL) FROM repos
UNION ALL SELECT 'repos', 'not_null', 'repo_name', count(*) FILTER (WHERE repo_name IS NULL) FROM repos
UNION ALL SELECT 'repos', 'primary_key', 'username,repo_name', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM repos WHERE username IS NOT NULL AND repo_name IS NOT NULL
   GROUP BY username, repo_name HAVING count(*) > 1)
UNION ALL SELECT 'repos', 'foreign_key', 'username', count(*) FROM repos r
  WHERE r.username IS NOT NULL AND NOT EXISTS (SELECT 1 FROM profiles p WHERE p.username = r.username)
UNION ALL SELECT 'languages', 'not_null', 'username', count(*) FILTER (WHERE username IS NULL) FROM languages
UNION ALL SELECT 'languages', 'not_null', 'repo_name', count(*) FILTER (WHERE repo_name IS NULL) FROM languages
UNION ALL SELECT 'languages', 'not_null', 'language', count(*) FILTER (WHERE language IS NULL) FROM languages
UNION ALL SELECT 'languages', 'primary_key', 'username,repo_name,language', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM languages WHERE username IS NOT NULL AND repo_name IS NOT NULL AND language IS NOT NULL
   GROUP BY username, repo_name, language HAVING count(*) > 1)
UNION ALL SELECT 'languages', 'foreign_key', 'username', count(*) FROM languages l
  WHERE l.username IS NOT NULL AND NOT EXISTS (SELECT 1 FROM profiles p WHERE p.username = l.username)"""

REFETCH_QUEUE_SQL = """
WITH landed AS (
  SELECT lower(requested) AS requested_key, run_id, fetched_at, status, body, 'profile' AS kind,
    CAST(NULL AS INT) AS page, CAST(NULL AS VARCHAR) AS repo_name, 'OBJECT' AS shape FROM profile_responses
  UNION ALL SELECT lower(requested), run_id, fetched_at, status, body, 'page', page, NULL, 'ARRAY' FROM repo_pages
  UNION ALL SELECT lower(requested), run_id, fetched_at, status, body, 'languages', NULL, repo_name, 'OBJECT' FROM language_responses
), latest AS (
  SELECT requested_key, arg_max(run_id, (fetched_at, run_id)) AS run_id FROM landed GROUP BY requested_key
), answers AS (
  SELECT requested_key, run_id, kind, page, repo_name, bool_or(kind = 'profile' AND status = 404) AS gone,
    bool_or(status = 404 OR (status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = shape, false))) AS final
  FROM landed SEMI JOIN latest USING (requested_key, run_id) GROUP BY ALL
)
SELECT requested_key, run_id, kind, page, repo_name FROM answers
WHERE NOT final AND (page IS NULL OR page BETWEEN 1 AND 3) AND requested_key NOT IN (SELECT requested_key FROM answers WHERE gone)
"""
