"""Gold jobs: activity, trends, languages, author concentration and checks.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the SQL
beside it states the same result over the record tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_engine.operators import gold as ops
from activity_engine.operators import quality
from activity_engine.operators import silver as silver_ops
from activity_engine.plans.silver import (
    FLATTEN_COMMITS_CTE,
    SILVER_COMMITS_CTES,
    SILVER_CONTRIBUTORS_CTES,
    SILVER_REPOS_CTES,
    flat_commits,
    projected_contributors,
    projected_repos,
    repo_lookup,
    selected_repos,
    silver_commit_rows,
    silver_contributor_rows,
    with_ctes,
    written_table,
)
from activity_engine.session import configure

# --- SQL building blocks ---------------------------------------------------

REPO_ACTIVITY_CTE = """
repo_activity AS (
  SELECT org, repo_name, count(*) AS commit_count_30d
  FROM silver_commits GROUP BY org, repo_name)"""

TIMELINE_CTE = """
weekly_author AS (
  SELECT org, repo_name, author_login, date_trunc('week', commit_timestamp) AS activity_week,
         count(*) AS weekly_commit_count
  FROM silver_commits WHERE author_login IS NOT NULL
  GROUP BY ALL),
contributor_timeline AS (
  SELECT org, repo_name, author_login, activity_week, weekly_commit_count,
         min(activity_week) OVER (PARTITION BY org, repo_name, author_login) AS first_active_week,
         CASE WHEN activity_week = min(activity_week) OVER (PARTITION BY org, repo_name, author_login)
              THEN 'new' ELSE 'returning' END AS contributor_status
  FROM weekly_author)"""

CONCENTRATION_CTE = """
author_totals AS (
  SELECT org, repo_name, author_login, count(*) AS total_commits
  FROM silver_commits WHERE author_login IS NOT NULL
  GROUP BY ALL),
contributor_concentration AS (
  SELECT org, repo_name, author_login, total_commits,
         CAST(row_number() OVER (PARTITION BY org, repo_name
                                 ORDER BY total_commits DESC, author_login) AS INTEGER) AS contributor_rank,
         CAST(sum(total_commits) OVER (PARTITION BY org, repo_name) AS BIGINT) AS repo_commit_total,
         total_commits / sum(total_commits) OVER (PARTITION BY org, repo_name) AS contribution_share
  FROM author_totals)"""

BEHAVIOR_CTE = """
contributor_behavior AS (
  SELECT t.*, c.contributor_rank, c.total_commits, c.repo_commit_total, c.contribution_share
  FROM contributor_timeline t
  LEFT JOIN contributor_concentration c
    ON t.org = c.org AND t.repo_name = c.repo_name AND t.author_login = c.author_login)"""

WEEKLY_TRENDS_CTE = """
weekly_trends AS (
  SELECT org, repo_name, date_trunc('week', commit_timestamp) AS activity_week, count(*) AS commit_count
  FROM silver_commits GROUP BY ALL)"""

MONTHLY_TRENDS_CTE = """
monthly_trends AS (
  SELECT org, repo_name, date_trunc('month', commit_timestamp) AS activity_month, count(*) AS commit_count
  FROM silver_commits GROUP BY ALL)"""

LANGUAGE_DISTRIBUTION_CTE = """
language_distribution AS (
  SELECT org, coalesce(language, 'Unknown') AS language, repository_count
  FROM (SELECT org, language, count(*) AS repository_count FROM silver_repositories GROUP BY ALL))"""

CONTRIBUTOR_COUNTS_CTE = """
contributor_counts AS (
  SELECT org, repo_name, snapshot_date, count(*) AS contributor_count_snapshot
  FROM silver_contributors GROUP BY ALL)"""

POPULARITY_CTE = """
popularity_vs_activity AS (
  SELECT r.org, r.repo_name, r.repo_id, r.stargazers_count, r.forks_count,
         CAST(coalesce(a.commit_count_30d, 0) AS BIGINT) AS commit_count_30d
  FROM silver_repositories r
  LEFT JOIN repo_activity a ON r.org = a.org AND r.repo_name = a.repo_name)"""

GOLD_COMMIT_CTES = SILVER_COMMITS_CTES

# --- result SQL of each gold query --------------------------------------

REPO_ACTIVITY_SQL = with_ctes(GOLD_COMMIT_CTES + [REPO_ACTIVITY_CTE], "SELECT * FROM repo_activity")
WEEKLY_TRENDS_SQL = with_ctes(GOLD_COMMIT_CTES + [WEEKLY_TRENDS_CTE], "SELECT * FROM weekly_trends")
MONTHLY_TRENDS_SQL = with_ctes(GOLD_COMMIT_CTES + [MONTHLY_TRENDS_CTE], "SELECT * FROM monthly_trends")
LANGUAGE_DISTRIBUTION_SQL = with_ctes(
    SILVER_REPOS_CTES + [LANGUAGE_DISTRIBUTION_CTE], "SELECT * FROM language_distribution"
)
CONTRIBUTOR_COUNTS_SQL = with_ctes(
    SILVER_CONTRIBUTORS_CTES + [CONTRIBUTOR_COUNTS_CTE], "SELECT * FROM contributor_counts"
)
POPULARITY_VS_ACTIVITY_SQL = with_ctes(
    GOLD_COMMIT_CTES + [REPO_ACTIVITY_CTE, POPULARITY_CTE], "SELECT * FROM popularity_vs_activity"
)
CONTRIBUTOR_TIMELINE_SQL = with_ctes(GOLD_COMMIT_CTES + [TIMELINE_CTE], "SELECT * FROM contributor_timeline")
CONTRIBUTOR_CONCENTRATION_SQL = with_ctes(
    GOLD_COMMIT_CTES + [CONCENTRATION_CTE], "SELECT * FROM contributor_concentration"
)
CONTRIBUTOR_BEHAVIOR_SQL = with_ctes(
    GOLD_COMMIT_CTES + [TIMELINE_CTE, CONCENTRATION_CTE, BEHAVIOR_CTE], "SELECT * FROM contributor_behavior"
)
TOP_CONTRIBUTORS_SQL = with_ctes(
    GOLD_COMMIT_CTES + [CONCENTRATION_CTE],
    "SELECT * FROM contributor_concentration WHERE contributor_rank <= 3",
)
WEEKLY_ACTIVE_AUTHORS_SQL = with_ctes(
    GOLD_COMMIT_CTES + [TIMELINE_CTE],
    """SELECT org, repo_name, activity_week, count(*) AS active_authors,
       count(*) FILTER (WHERE contributor_status = 'new') AS new_authors,
       CAST(sum(weekly_commit_count) AS BIGINT) AS attributed_commits
FROM contributor_timeline WHERE activity_week IS NOT NULL GROUP BY ALL""",
)
REPO_ACTIVITY_30D_SQL = with_ctes(
    GOLD_COMMIT_CTES,
    """SELECT org, repo_name, count(*) AS commit_count FROM silver_commits
WHERE commit_timestamp >= TIMESTAMP '2026-05-15 00:00:00' - INTERVAL 30 DAY GROUP BY ALL""",
)
ORDERED_REPORT_SQL = with_ctes(
    GOLD_COMMIT_CTES + [REPO_ACTIVITY_CTE],
    """SELECT CAST(row_number() OVER (ORDER BY commit_count_30d DESC, org, repo_name) AS INTEGER) AS report_rank,
       org, repo_name, commit_count_30d
FROM repo_activity ORDER BY commit_count_30d DESC, org, repo_name LIMIT 20""",
)
DUPLICATE_COMMIT_KEYS_SQL = with_ctes(
    GOLD_COMMIT_CTES,
    """SELECT 'before_dedup' AS stage,
       (SELECT count(*) FROM (SELECT org, repo_id, sha FROM commits_with_repo_id
                              GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'silver', (SELECT count(*) FROM (SELECT org, repo_id, sha FROM silver_commits
                                        GROUP BY ALL HAVING count(*) > 1))""",
)
NULL_COMMIT_TIMESTAMPS_SQL = with_ctes(
    GOLD_COMMIT_CTES,
    """SELECT org, count(*) AS commits, count(*) FILTER (WHERE commit_timestamp IS NULL) AS null_timestamps
FROM silver_commits GROUP BY org""",
)
ANONYMOUS_CONTRIBUTORS_SQL = with_ctes(
    SILVER_CONTRIBUTORS_CTES,
    """SELECT org, repo_name, snapshot_date, count(*) AS contributors,
       count(*) FILTER (WHERE is_anonymous) AS anonymous_by_login,
       count(*) FILTER (WHERE type = 'Anonymous') AS anonymous_by_type
FROM silver_contributors GROUP BY ALL""",
)
UNMATCHED_REPO_NAMES_SQL = with_ctes(
    SILVER_REPOS_CTES + [FLATTEN_COMMITS_CTE],
    """SELECT f.org, f.repo_name, count(*) AS commit_rows,
       EXISTS (SELECT 1 FROM repo_records r WHERE r.org = f.org AND r.name = f.repo_name) AS listed
FROM flatten_commits f
WHERE NOT EXISTS (SELECT 1 FROM silver_repositories s WHERE s.org = f.org AND s.repo_name = f.repo_name)
GROUP BY f.org, f.repo_name""",
)
DATASET_ROW_COUNTS_SQL = with_ctes(
    SILVER_COMMITS_CTES + SILVER_CONTRIBUTORS_CTES + [
        REPO_ACTIVITY_CTE, WEEKLY_TRENDS_CTE, MONTHLY_TRENDS_CTE, LANGUAGE_DISTRIBUTION_CTE,
        CONTRIBUTOR_COUNTS_CTE, POPULARITY_CTE, TIMELINE_CTE, CONCENTRATION_CTE, BEHAVIOR_CTE,
    ],
    """SELECT 'repositories' AS dataset, (SELECT count(*) FROM silver_repositories) AS row_count
UNION ALL SELECT 'commits', (SELECT count(*) FROM silver_commits)
UNION ALL SELECT 'contributors', (SELECT count(*) FROM silver_contributors)
UNION ALL SELECT 'repo_activity', (SELECT count(*) FROM repo_activity)
UNION ALL SELECT 'weekly_trends', (SELECT count(*) FROM weekly_trends)
UNION ALL SELECT 'monthly_trends', (SELECT count(*) FROM monthly_trends)
UNION ALL SELECT 'language_distribution', (SELECT count(*) FROM language_distribution)
UNION ALL SELECT 'contributor_counts', (SELECT count(*) FROM contributor_counts)
UNION ALL SELECT 'popularity_vs_activity', (SELECT count(*) FROM popularity_vs_activity)
UNION ALL SELECT 'contributor_behavior', (SELECT count(*) FROM contributor_behavior)""",
)

# --- jobs --------------------------------------------------------------------


def repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit count per repository over the silver commits."""
    configure(spark)
    return ops.repo_activity(silver_commit_rows(spark, data_dir))


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository and Monday-start UTC week."""
    configure(spark)
    return ops.weekly_trends(silver_commit_rows(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository and UTC calendar month."""
    configure(spark)
    return ops.monthly_trends(silver_commit_rows(spark, data_dir))


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected repositories per language and org."""
    configure(spark)
    return ops.language_distribution(selected_repos(spark, data_dir))


def contributor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributor rows per repository listing."""
    configure(spark)
    return ops.contributor_counts(silver_contributor_rows(spark, data_dir))


def popularity_vs_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars and forks beside commit count for every selected repository."""
    configure(spark)
    repos = selected_repos(spark, data_dir)
    commits = silver_commit_rows(spark, data_dir)
    return ops.popularity_vs_activity(repos, ops.repo_activity(commits))


def contributor_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """New versus returning authors per repository and week."""
    configure(spark)
    return ops.contributor_timeline(silver_commit_rows(spark, data_dir))


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author totals, ranks and shares within each repository."""
    configure(spark)
    return ops.contributor_concentration(silver_commit_rows(spark, data_dir))


def contributor_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly author activity with each author's rank, total and share."""
    configure(spark)
    return ops.contributor_behavior(silver_commit_rows(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The top ``k`` authors of each repository."""
    configure(spark)
    return ops.top_contributors(silver_commit_rows(spark, data_dir), k)


def weekly_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and new authors per repository and week."""
    configure(spark)
    return ops.weekly_active_authors(ops.contributor_timeline(silver_commit_rows(spark, data_dir)))


def approx_weekly_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per repository and week."""
    configure(spark)
    return ops.approx_weekly_active_authors(silver_commit_rows(spark, data_dir))


def repo_activity_30d(
    spark: SparkSession,
    data_dir: str,
    as_of: str = silver_ops.DEFAULT_AS_OF,
    days: int = silver_ops.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Commits per repository in the trailing window before ``as_of``."""
    configure(spark)
    return ops.repo_activity_since(silver_commit_rows(spark, data_dir), as_of, days)


def ordered_report(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """The most active repositories, ranked."""
    configure(spark)
    return ops.ordered_report(ops.repo_activity(silver_commit_rows(spark, data_dir)), rows)


def duplicate_commit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate commit keys before dedup and after (expected 0)."""
    configure(spark)
    linked = silver_ops.commits_with_repo_id(flat_commits(spark, data_dir), repo_lookup(spark, data_dir))
    linked = written_table(linked, "linked-commits")
    return quality.duplicate_commit_keys(linked, silver_ops.dedup_commits(linked))


def null_commit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver commits without a usable author timestamp, per org."""
    configure(spark)
    return quality.null_commit_timestamps(silver_commit_rows(spark, data_dir))


def anonymous_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymous contributors per listing under both definitions."""
    configure(spark)
    return quality.anonymous_contributors(silver_contributor_rows(spark, data_dir))


def unmatched_repo_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit repository names matching no selected repository."""
    configure(spark)
    projected = projected_repos(spark, data_dir)
    return quality.unmatched_repo_names(
        flat_commits(spark, data_dir), silver_ops.silver_repositories(projected), projected
    )


def gold_frames(repos: DataFrame, commits: DataFrame, contributors: DataFrame) -> dict[str, DataFrame]:
    """The nine gold results from the three silver tables, by dataset name."""
    activity = ops.repo_activity(commits)
    return {
        "repo_activity": activity,
        "weekly_trends": ops.weekly_trends(commits),
        "monthly_trends": ops.monthly_trends(commits),
        "language_distribution": ops.language_distribution(repos),
        "contributor_counts": ops.contributor_counts(contributors),
        "popularity_vs_activity": ops.popularity_vs_activity(repos, activity),
        "contributor_timeline": ops.contributor_timeline(commits),
        "contributor_concentration": ops.contributor_concentration(commits),
        "contributor_behavior": ops.contributor_behavior(commits),
    }


# Datasets of the run summary, in its order.  The timeline and concentration
# feed contributor_behavior and are not listed on their own.
SUMMARY_DATASETS = (
    "repositories", "commits", "contributors", "repo_activity", "weekly_trends",
    "monthly_trends", "language_distribution", "contributor_counts",
    "popularity_vs_activity", "contributor_behavior",
)


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each silver and gold dataset of the run summary.

    The silver tables are written first, so that the ten counts do not
    recompute them and read only the columns that they need.
    """
    configure(spark)
    repos = repo_lookup(spark, data_dir)
    commits = written_table(silver_ops.silver_commits(flat_commits(spark, data_dir), repos), "commits")
    contributors = written_table(
        silver_ops.silver_contributors(projected_contributors(spark, data_dir), repos), "contributors"
    )
    frames = {"repositories": repos, "commits": commits, "contributors": contributors}
    frames.update(gold_frames(repos, commits, contributors))
    return quality.dataset_row_counts({name: frames[name] for name in SUMMARY_DATASETS})
