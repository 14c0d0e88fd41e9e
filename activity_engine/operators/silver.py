"""Silver layer: typed projections, latest versions, lookups and dedup.

Inputs are record DataFrames in the landed shapes (payload fields plus the
lineage columns ``org``, ``extract_date`` and, for commits and contributors,
``repo``), whether read from Parquet or scanned from landed JSON pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_engine.functions.contributors import contributor_key, is_anonymous
from activity_engine.functions.timestamps import as_of_timestamp, days_before, parse_timestamp
from activity_engine.operators.common import ascending, first_per_key, lookup, top_per_group

DEFAULT_REPO_LIMIT = 200
DEFAULT_WINDOW_DAYS = 30
DEFAULT_AS_OF = "2026-05-15T00:00:00Z"
# Deep-dive repositories whose commits are analysed in detail.
DEFAULT_DEEP_DIVE = ["engine", "connectors", "sdk-python", "007", "ui.kit"]

PROJECTED_REPO_COLUMNS = [
    "org", "repo_id", "repo_name", "full_name", "language", "stargazers_count",
    "forks_count", "open_issues_count", "archived", "disabled", "created_at",
    "updated_at", "pushed_at", "extract_date",
]
SILVER_REPO_COLUMNS = [c for c in PROJECTED_REPO_COLUMNS if c not in ("archived", "disabled")]
FLAT_COMMIT_COLUMNS = [
    "org", "repo_name", "sha", "author_login", "author_id", "commit_author_name",
    "commit_author_email", "commit_timestamp", "message", "extract_date",
]
SILVER_COMMIT_COLUMNS = FLAT_COMMIT_COLUMNS + ["repo_id"]
PROJECTED_CONTRIBUTOR_COLUMNS = [
    "org", "repo_name", "contributor_login", "contributor_id", "contributor_name",
    "contributions", "type", "snapshot_date", "is_anonymous", "contributor_key",
]
SILVER_CONTRIBUTOR_COLUMNS = [
    "org", "repo_name", "contributor_login", "contributor_id", "contributor_name",
    "contributions", "type", "snapshot_date", "is_anonymous", "repo_id",
]


# --- projections ---------------------------------------------------------


def project_repos(raw: DataFrame) -> DataFrame:
    """Typed repository rows: ``id``/``name`` renamed, timestamps parsed.

    Repeated records are kept; text is copied exactly.
    """
    return raw.select(
        "org",
        F.col("id").alias("repo_id"),
        F.col("name").alias("repo_name"),
        "full_name",
        "language",
        "stargazers_count",
        "forks_count",
        "open_issues_count",
        "archived",
        "disabled",
        parse_timestamp("created_at").alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        parse_timestamp("pushed_at").alias("pushed_at"),
        "extract_date",
    )


def flatten_commits(raw: DataFrame) -> DataFrame:
    """One flat row per commit record: account and git identity side by side.

    ``repo_name`` is the path value ``repo`` (text, so ``007`` stays ``007``).
    A null account gives null login and id.
    """
    return raw.select(
        "org",
        F.col("repo").alias("repo_name"),
        "sha",
        F.col("author.login").alias("author_login"),
        F.col("author.id").alias("author_id"),
        F.col("commit.author.name").alias("commit_author_name"),
        F.col("commit.author.email").alias("commit_author_email"),
        parse_timestamp(F.col("commit.author.date")).alias("commit_timestamp"),
        F.col("commit.message").alias("message"),
        "extract_date",
    )


def project_contributors(raw: DataFrame) -> DataFrame:
    """Typed contributor rows with the anonymity flag and contributor key."""
    return raw.select(
        "org",
        F.col("repo").alias("repo_name"),
        F.col("login").alias("contributor_login"),
        F.col("id").alias("contributor_id"),
        F.col("name").alias("contributor_name"),
        "contributions",
        "type",
        F.col("extract_date").alias("snapshot_date"),
        is_anonymous("login").alias("is_anonymous"),
        contributor_key("login", "name", "contributions").alias("contributor_key"),
    )


# --- filters -------------------------------------------------------------


def active_repos_strict(repos: DataFrame) -> DataFrame:
    """Rows with both flags false; a null flag drops the row."""
    return repos.filter(~F.col("archived") & ~F.col("disabled"))


def active_repos_lenient(repos: DataFrame) -> DataFrame:
    """Rows not flagged archived or disabled; a null flag keeps the row."""
    return repos.filter(
        ~F.coalesce(F.col("archived"), F.lit(False)) & ~F.coalesce(F.col("disabled"), F.lit(False))
    )


def scope_repos(df: DataFrame, names: Sequence[str] | None, column: str = "repo_name") -> DataFrame:
    """Rows whose repository name is in ``names`` (exact match).

    ``None`` means every repository; an empty list is an error.  On a landed
    layout the filter prunes ``repo=`` partitions; on Parquet it is pushed to
    the scan.
    """
    if names is None:
        return df
    names = list(names)
    if not names:
        raise ValueError("names must not be empty; pass None for all repositories")
    return df.filter(F.col(column).isin(names))


def commits_since(
    commits: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    days: int = DEFAULT_WINDOW_DAYS,
    ts: str = "commit_timestamp",
    since: str | None = None,
) -> DataFrame:
    """Commits authored at or after ``as_of`` minus ``days`` x 24 hours.

    An explicit ``since`` instant wins over ``as_of`` and ``days``.
    Inclusive, with no upper bound; null timestamps drop.
    """
    if since is not None:
        cutoff = as_of_timestamp(since)
    else:
        if days < 0:
            raise ValueError("days must not be negative")
        cutoff = days_before(as_of_timestamp(as_of), days)
    return commits.filter(F.col(ts) >= cutoff)


def attributed_commits(commits: DataFrame) -> DataFrame:
    """Commits linked to an account login (an empty login counts)."""
    return commits.filter(F.col("author_login").isNotNull())


# --- repositories --------------------------------------------------------

_REPO_TIEBREAK = [
    "repo_name", "full_name", "language", "stargazers_count", "forks_count",
    "open_issues_count", "archived", "disabled", "created_at", "updated_at",
]


def latest_repo_version(repos: DataFrame) -> DataFrame:
    """Newest row per (org, repo_id) over all snapshots, flags kept.

    Latest ``extract_date``, then latest ``pushed_at`` (null last), then the
    smallest remaining columns.  Chosen before any activity filter, so a
    repository whose newest row is archived is not replaced by an older one.
    """
    order = [
        F.col("extract_date").desc_nulls_last(),
        F.col("pushed_at").desc_nulls_last(),
        *ascending(_REPO_TIEBREAK),
    ]
    return first_per_key(repos, ["org", "repo_id"], order).select(*PROJECTED_REPO_COLUMNS)


def repo_versions(repos: DataFrame) -> DataFrame:
    """One version of each repository per snapshot (popularity and status history)."""
    cols = ["repo_name", "stargazers_count", "forks_count", "open_issues_count", "archived", "disabled"]
    order = [F.col("pushed_at").desc_nulls_last(), *ascending(cols)]
    return first_per_key(repos, ["org", "repo_id", "extract_date"], order).select(
        "org", "repo_id", "extract_date", *cols, "pushed_at"
    )


def top_recent_repos(repos: DataFrame, limit: int = DEFAULT_REPO_LIMIT) -> DataFrame:
    """The ``limit`` most recently pushed repositories of each org.

    Null push time last, ties by name then id.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    order = [F.col("pushed_at").desc_nulls_last(), *ascending(["repo_name", "repo_id"])]
    return top_per_group(repos, ["org"], order, limit)


def silver_repositories(projected: DataFrame, limit: int = DEFAULT_REPO_LIMIT) -> DataFrame:
    """Latest active version of each repository, top ``limit`` per org by push time."""
    latest = active_repos_strict(latest_repo_version(projected))
    return top_recent_repos(latest, limit).select(*SILVER_REPO_COLUMNS)


def repo_ids(silver_repos: DataFrame) -> DataFrame:
    """The (org, repo_name) -> repo_id lookup of the selected repositories."""
    return silver_repos.select("org", "repo_name", "repo_id")


# --- commits -------------------------------------------------------------


def commits_with_repo_id(flat: DataFrame, silver_repos: DataFrame) -> DataFrame:
    """Every commit row with the id of the selected repository of its name.

    No match gives a null id; a name matching k repositories gives k rows.
    """
    return lookup(flat, repo_ids(silver_repos), ["org", "repo_name"]).select(*SILVER_COMMIT_COLUMNS)


def dedup_commits(linked: DataFrame, keys: Sequence[str] = ("org", "repo_id", "sha")) -> DataFrame:
    """One row per commit key, nulls equal.

    The survivor has the earliest ``extract_date``, then the smallest other
    columns, nulls last.  The deterministic order makes the result
    independent of partitioning.
    """
    rest = [c for c in SILVER_COMMIT_COLUMNS if c not in keys and c != "extract_date"]
    order = [F.col("extract_date").asc_nulls_last(), *ascending(rest)]
    return first_per_key(linked, list(keys), order).select(*linked.columns)


def silver_commits(flat: DataFrame, silver_repos: DataFrame) -> DataFrame:
    """Commits of all snapshots linked to repository ids, one per (org, repo_id, sha)."""
    return dedup_commits(commits_with_repo_id(flat, silver_repos))


def lossless_commit_dedup(flat: DataFrame) -> DataFrame:
    """One row per (org, repo_name, sha): equal shas in two repositories never merge."""
    keys = ["org", "repo_name", "sha"]
    rest = [c for c in FLAT_COMMIT_COLUMNS if c not in keys and c != "extract_date"]
    order = [F.col("extract_date").asc_nulls_last(), *ascending(rest)]
    return first_per_key(flat, keys, order).select(*FLAT_COMMIT_COLUMNS)


# --- contributors --------------------------------------------------------


def contributors_with_repo_id(projected: DataFrame, silver_repos: DataFrame) -> DataFrame:
    """Every contributor row with the id of the selected repository of its name."""
    return lookup(projected, repo_ids(silver_repos), ["org", "repo_name"]).select(
        *PROJECTED_CONTRIBUTOR_COLUMNS, "repo_id"
    )


def dedup_contributors(linked: DataFrame) -> DataFrame:
    """One row per (org, repo_id, contributor_key, snapshot_date, is_anonymous).

    The survivor is smallest in id, name, contributions, type, then
    repository name, nulls last; so equal anonymous records merge and a login
    listed twice keeps its smaller count.  The key is dropped.
    """
    keys = ["org", "repo_id", "contributor_key", "snapshot_date", "is_anonymous"]
    order = ascending(["contributor_id", "contributor_name", "contributions", "type", "repo_name"])
    return first_per_key(linked, keys, order).select(*SILVER_CONTRIBUTOR_COLUMNS)


def silver_contributors(projected: DataFrame, silver_repos: DataFrame) -> DataFrame:
    """Contributor listings linked to repository ids, one row per contributor key."""
    return dedup_contributors(contributors_with_repo_id(projected, silver_repos))
