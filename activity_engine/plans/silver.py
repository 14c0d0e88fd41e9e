"""Silver jobs: typed projections, latest versions, lookups and dedup.

Each job takes ``(spark, data_dir)``, reads the record tables of that folder
and returns a lazy DataFrame.  Beside each job is the SQL that states the
same result over the record tables (views named after the tables); tests run
it on DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.functions.timestamps import ISO_INSTANT_PATTERN, parse_timestamp
from activity_engine.operators import silver as ops
from activity_engine.session import configure, workspace
from activity_engine.sources import tables


def parse_sql(text: str) -> str:
    """SQL of the strict timestamp rule applied to the expression ``text``."""
    return (
        f"CASE WHEN regexp_matches({text}, '{ISO_INSTANT_PATTERN}') "
        f"THEN try_cast({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


# --- SQL building blocks (common table expressions) ----------------------

PROJECT_REPOS_CTE = f"""
project_repos AS (
  SELECT org, id AS repo_id, name AS repo_name, full_name, language,
         stargazers_count, forks_count, open_issues_count, archived, disabled,
         {parse_sql('created_at')} AS created_at,
         {parse_sql('updated_at')} AS updated_at,
         {parse_sql('pushed_at')} AS pushed_at,
         extract_date
  FROM repo_records)"""

LATEST_REPO_VERSION_CTE = """
latest_repo_version AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org, repo_id
      ORDER BY extract_date DESC NULLS LAST, pushed_at DESC NULLS LAST,
               repo_name NULLS LAST, full_name NULLS LAST, language NULLS LAST,
               stargazers_count NULLS LAST, forks_count NULLS LAST,
               open_issues_count NULLS LAST, archived NULLS LAST, disabled NULLS LAST,
               created_at NULLS LAST, updated_at NULLS LAST) AS rn
    FROM project_repos)
  WHERE rn = 1)"""


def silver_repositories_cte(limit: int = ops.DEFAULT_REPO_LIMIT) -> str:
    return f"""
silver_repositories AS (
  SELECT org, repo_id, repo_name, full_name, language, stargazers_count, forks_count,
         open_issues_count, created_at, updated_at, pushed_at, extract_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org
      ORDER BY pushed_at DESC NULLS LAST, repo_name NULLS LAST, repo_id NULLS LAST) AS rn
    FROM latest_repo_version
    WHERE NOT archived AND NOT disabled)
  WHERE rn <= {limit})"""


SILVER_REPOSITORIES_CTE = silver_repositories_cte()

FLATTEN_COMMITS_CTE = f"""
flatten_commits AS (
  SELECT org, repo AS repo_name, sha,
         author.login AS author_login, author.id AS author_id,
         "commit".author.name AS commit_author_name,
         "commit".author.email AS commit_author_email,
         {parse_sql('"commit".author.date')} AS commit_timestamp,
         "commit".message AS message, extract_date
  FROM commit_records)"""

COMMITS_WITH_REPO_ID_CTE = """
commits_with_repo_id AS (
  SELECT c.*, s.repo_id
  FROM flatten_commits c
  LEFT JOIN silver_repositories s ON c.org = s.org AND c.repo_name = s.repo_name)"""

SILVER_COMMITS_CTE = """
silver_commits AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org, repo_id, sha
      ORDER BY extract_date NULLS LAST, repo_name NULLS LAST, author_login NULLS LAST,
               author_id NULLS LAST, commit_author_name NULLS LAST,
               commit_author_email NULLS LAST, commit_timestamp NULLS LAST,
               message NULLS LAST) AS rn
    FROM commits_with_repo_id)
  WHERE rn = 1)"""

PROJECT_CONTRIBUTORS_CTE = """
project_contributors AS (
  SELECT org, repo AS repo_name, login AS contributor_login, id AS contributor_id,
         name AS contributor_name, contributions, type, extract_date AS snapshot_date,
         login IS NULL AS is_anonymous,
         coalesce(login, 'anonymous:' || coalesce(name, 'unknown')
                  || coalesce(':' || CAST(contributions AS VARCHAR), '')) AS contributor_key
  FROM contributor_records)"""

CONTRIBUTORS_WITH_REPO_ID_CTE = """
contributors_with_repo_id AS (
  SELECT c.*, s.repo_id
  FROM project_contributors c
  LEFT JOIN silver_repositories s ON c.org = s.org AND c.repo_name = s.repo_name)"""

SILVER_CONTRIBUTORS_CTE = """
silver_contributors AS (
  SELECT org, repo_name, contributor_login, contributor_id, contributor_name,
         contributions, type, snapshot_date, is_anonymous, repo_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org, repo_id, contributor_key, snapshot_date, is_anonymous
      ORDER BY contributor_id NULLS LAST, contributor_name NULLS LAST,
               contributions NULLS LAST, type NULLS LAST, repo_name NULLS LAST) AS rn
    FROM contributors_with_repo_id)
  WHERE rn = 1)"""

SILVER_REPOS_CTES = [PROJECT_REPOS_CTE, LATEST_REPO_VERSION_CTE, SILVER_REPOSITORIES_CTE]
SILVER_COMMITS_CTES = SILVER_REPOS_CTES + [FLATTEN_COMMITS_CTE, COMMITS_WITH_REPO_ID_CTE, SILVER_COMMITS_CTE]
SILVER_CONTRIBUTORS_CTES = SILVER_REPOS_CTES + [
    PROJECT_CONTRIBUTORS_CTE, CONTRIBUTORS_WITH_REPO_ID_CTE, SILVER_CONTRIBUTORS_CTE,
]


def with_ctes(ctes: list[str], body: str) -> str:
    """``WITH`` the given CTEs (duplicates dropped, order kept), then ``body``."""
    seen: list[str] = []
    for cte in ctes:
        if cte not in seen:
            seen.append(cte)
    return "WITH " + ",".join(seen) + "\n" + body


# --- result SQL of each silver query -----------------------------------

PROJECT_REPOS_SQL = with_ctes([PROJECT_REPOS_CTE], "SELECT * FROM project_repos")
ACTIVE_REPOS_STRICT_SQL = with_ctes(
    [PROJECT_REPOS_CTE],
    "SELECT org, extract_date, repo_id, repo_name FROM project_repos WHERE NOT archived AND NOT disabled",
)
ACTIVE_REPOS_LENIENT_SQL = with_ctes(
    [PROJECT_REPOS_CTE],
    "SELECT org, extract_date, repo_id, repo_name FROM project_repos "
    "WHERE NOT coalesce(archived, false) AND NOT coalesce(disabled, false)",
)
LATEST_REPO_VERSION_SQL = with_ctes(
    [PROJECT_REPOS_CTE, LATEST_REPO_VERSION_CTE], "SELECT * FROM latest_repo_version"
)
REPO_VERSIONS_SQL = with_ctes(
    [PROJECT_REPOS_CTE],
    """SELECT org, repo_id, extract_date, repo_name, stargazers_count, forks_count,
       open_issues_count, archived, disabled, pushed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY org, repo_id, extract_date
    ORDER BY pushed_at DESC NULLS LAST, repo_name NULLS LAST, stargazers_count NULLS LAST,
             forks_count NULLS LAST, open_issues_count NULLS LAST, archived NULLS LAST,
             disabled NULLS LAST) AS rn
  FROM project_repos)
WHERE rn = 1""",
)
SILVER_REPOSITORIES_SQL = with_ctes(SILVER_REPOS_CTES, "SELECT * FROM silver_repositories")
FLATTEN_COMMITS_SQL = with_ctes([FLATTEN_COMMITS_CTE], "SELECT * FROM flatten_commits")
SCOPE_REPOS_SQL = with_ctes(
    [FLATTEN_COMMITS_CTE],
    "SELECT org, repo_name, sha, extract_date FROM flatten_commits "
    "WHERE repo_name IN ('engine', 'connectors', 'sdk-python', '007', 'ui.kit')",
)
COMMITS_WITH_REPO_ID_SQL = with_ctes(
    SILVER_REPOS_CTES + [FLATTEN_COMMITS_CTE, COMMITS_WITH_REPO_ID_CTE],
    "SELECT org, repo_name, sha, extract_date, repo_id FROM commits_with_repo_id",
)
SILVER_COMMITS_SQL = with_ctes(SILVER_COMMITS_CTES, "SELECT * FROM silver_commits")
LOSSLESS_COMMIT_DEDUP_SQL = with_ctes(
    [FLATTEN_COMMITS_CTE],
    """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY org, repo_name, sha
    ORDER BY extract_date NULLS LAST, author_login NULLS LAST, author_id NULLS LAST,
             commit_author_name NULLS LAST, commit_author_email NULLS LAST,
             commit_timestamp NULLS LAST, message NULLS LAST) AS rn
  FROM flatten_commits)
WHERE rn = 1""",
)
COMMITS_SINCE_SQL = with_ctes(
    SILVER_COMMITS_CTES,
    "SELECT org, repo_name, repo_id, sha, commit_timestamp FROM silver_commits "
    "WHERE commit_timestamp >= TIMESTAMP '2026-05-15 00:00:00' - INTERVAL 30 DAY",
)
ATTRIBUTED_COMMITS_SQL = with_ctes(
    SILVER_COMMITS_CTES,
    "SELECT org, repo_name, repo_id, sha, author_login FROM silver_commits WHERE author_login IS NOT NULL",
)
PARSE_COMMIT_TIMESTAMPS_SQL = f"""SELECT raw_date, {parse_sql('raw_date')} AS parsed
FROM (SELECT DISTINCT "commit".author.date AS raw_date FROM commit_records)"""
PROJECT_CONTRIBUTORS_SQL = with_ctes([PROJECT_CONTRIBUTORS_CTE], "SELECT * FROM project_contributors")
CONTRIBUTORS_WITH_REPO_ID_SQL = with_ctes(
    SILVER_REPOS_CTES + [PROJECT_CONTRIBUTORS_CTE, CONTRIBUTORS_WITH_REPO_ID_CTE],
    "SELECT org, repo_name, contributor_key, snapshot_date, is_anonymous, repo_id "
    "FROM contributors_with_repo_id",
)
SILVER_CONTRIBUTORS_SQL = with_ctes(SILVER_CONTRIBUTORS_CTES, "SELECT * FROM silver_contributors")


# --- inputs shared by the jobs --------------------------------------------


def projected_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.project_repos(tables.repo_records(spark, data_dir))


def flat_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_commits(tables.commit_records(spark, data_dir))


def projected_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.project_contributors(tables.contributor_records(spark, data_dir))


def selected_repos(spark: SparkSession, data_dir: str, limit: int = ops.DEFAULT_REPO_LIMIT) -> DataFrame:
    return ops.silver_repositories(projected_repos(spark, data_dir), limit)


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write a silver table to a fresh folder and read it back."""
    path = f"{workspace(df.sparkSession, 'silver')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected repositories as a written table.

    Its size is known when a join with it is planned, so the far larger commit
    and contributor tables are not shuffled to find out that it is small.
    """
    return written_table(selected_repos(spark, data_dir), "repositories")


def silver_commit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.silver_commits(flat_commits(spark, data_dir), repo_lookup(spark, data_dir))


def silver_contributor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.silver_contributors(projected_contributors(spark, data_dir), repo_lookup(spark, data_dir))


# --- jobs -----------------------------------------------------------------


def project_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed repository records, repeats kept."""
    configure(spark)
    return projected_repos(spark, data_dir)


def active_repos_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository records with both flags false; an unknown flag excludes."""
    configure(spark)
    return ops.active_repos_strict(projected_repos(spark, data_dir)).select(
        "org", "extract_date", "repo_id", "repo_name"
    )


def active_repos_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository records not flagged archived or disabled; an unknown flag keeps."""
    configure(spark)
    return ops.active_repos_lenient(projected_repos(spark, data_dir)).select(
        "org", "extract_date", "repo_id", "repo_name"
    )


def latest_repo_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest record of every repository id over all snapshots."""
    configure(spark)
    return ops.latest_repo_version(projected_repos(spark, data_dir))


def repo_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version per repository and snapshot: popularity and status history."""
    configure(spark)
    return ops.repo_versions(projected_repos(spark, data_dir))


def silver_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest active version of each repository, top 200 per org by push time."""
    configure(spark)
    return repo_lookup(spark, data_dir)


def flatten_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat typed commit rows, repeats kept."""
    configure(spark)
    return flat_commits(spark, data_dir)


def scope_repos(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = ops.DEFAULT_DEEP_DIVE
) -> DataFrame:
    """Commit rows of the deep-dive repositories; of all if ``names`` is null."""
    configure(spark)
    raw = ops.scope_repos(tables.commit_records(spark, data_dir), names, column="repo")
    return ops.flatten_commits(raw).select("org", "repo_name", "sha", "extract_date")


def commits_with_repo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commit row with its selected repository's id (null when none)."""
    configure(spark)
    linked = ops.commits_with_repo_id(flat_commits(spark, data_dir), repo_lookup(spark, data_dir))
    return linked.select("org", "repo_name", "sha", "extract_date", "repo_id")


def silver_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated commits of all snapshots with repository ids."""
    configure(spark)
    return written_table(silver_commit_rows(spark, data_dir), "commits")


def lossless_commit_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits deduplicated per (org, repo_name, sha)."""
    configure(spark)
    return ops.lossless_commit_dedup(flat_commits(spark, data_dir))


def commits_since(
    spark: SparkSession, data_dir: str, as_of: str = ops.DEFAULT_AS_OF, days: int = ops.DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Silver commits authored in the ``days`` before ``as_of`` (no upper bound)."""
    configure(spark)
    return ops.commits_since(silver_commit_rows(spark, data_dir), as_of, days).select(
        "org", "repo_name", "repo_id", "sha", "commit_timestamp"
    )


def attributed_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver commits with an account login."""
    configure(spark)
    return ops.attributed_commits(silver_commit_rows(spark, data_dir)).select(
        "org", "repo_name", "repo_id", "sha", "author_login"
    )


def parse_commit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct commit author date text with the UTC instant it denotes (null if malformed)."""
    configure(spark)
    raw = tables.commit_records(spark, data_dir).select(F.col("commit.author.date").alias("raw_date")).distinct()
    return raw.select("raw_date", parse_timestamp("raw_date").alias("parsed"))


def project_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed contributor rows with anonymity flag and contributor key."""
    configure(spark)
    return projected_contributors(spark, data_dir)


def contributors_with_repo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contributor row with its selected repository's id."""
    configure(spark)
    linked = ops.contributors_with_repo_id(
        projected_contributors(spark, data_dir), repo_lookup(spark, data_dir)
    )
    return linked.select("org", "repo_name", "contributor_key", "snapshot_date", "is_anonymous", "repo_id")


def silver_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contributor listings with repository ids, one row per contributor key."""
    configure(spark)
    return written_table(silver_contributor_rows(spark, data_dir), "contributors")
