"""History jobs: how repositories and their contributor listings change between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_engine.operators import history as ops
from activity_engine.operators import silver as silver_ops
from activity_engine.plans.silver import (
    PROJECT_CONTRIBUTORS_CTE,
    PROJECT_REPOS_CTE,
    projected_contributors,
    projected_repos,
    with_ctes,
)
from activity_engine.session import configure

REPO_VERSIONS_CTE = """
repo_versions AS (
  SELECT org, repo_id, extract_date, repo_name, stargazers_count, forks_count,
         open_issues_count, archived, disabled, pushed_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY org, repo_id, extract_date
      ORDER BY pushed_at DESC NULLS LAST, repo_name NULLS LAST, stargazers_count NULLS LAST,
               forks_count NULLS LAST, open_issues_count NULLS LAST, archived NULLS LAST,
               disabled NULLS LAST) AS rn
    FROM project_repos)
  WHERE rn = 1)"""

REPO_POPULARITY_HISTORY_SQL = with_ctes(
    [PROJECT_REPOS_CTE, REPO_VERSIONS_CTE],
    """SELECT org, repo_id, extract_date, repo_name, stargazers_count, forks_count, open_issues_count, archived,
       lag(extract_date) OVER w AS previous_extract_date,
       stargazers_count - lag(stargazers_count) OVER w AS stars_change,
       forks_count - lag(forks_count) OVER w AS forks_change,
       open_issues_count - lag(open_issues_count) OVER w AS open_issues_change
FROM repo_versions WHERE repo_id IS NOT NULL
WINDOW w AS (PARTITION BY org, repo_id ORDER BY extract_date)""",
)

CONTRIBUTOR_GROWTH_SQL = with_ctes(
    [PROJECT_CONTRIBUTORS_CTE],
    """SELECT org, repo_name, snapshot_date, contributors, accounts, anonymous,
       lag(snapshot_date) OVER w AS previous_snapshot_date,
       contributors - lag(contributors) OVER w AS contributors_change,
       accounts - lag(accounts) OVER w AS accounts_change
FROM (
  SELECT org, repo_name, snapshot_date, count(*) AS contributors,
         count(*) FILTER (WHERE NOT is_anonymous) AS accounts,
         count(*) FILTER (WHERE is_anonymous) AS anonymous
  FROM (SELECT DISTINCT org, repo_name, snapshot_date, contributor_key, is_anonymous FROM project_contributors)
  GROUP BY ALL)
WINDOW w AS (PARTITION BY org, repo_name ORDER BY snapshot_date)""",
)

REPOSITORY_CHANGES_SQL = with_ctes(
    [
        PROJECT_REPOS_CTE,
        REPO_VERSIONS_CTE,
        """
snapshots AS (
  SELECT org, extract_date, lag(extract_date) OVER (PARTITION BY org ORDER BY extract_date) AS previous
  FROM (SELECT DISTINCT org, extract_date FROM project_repos))""",
        """
known AS (SELECT * FROM repo_versions WHERE repo_id IS NOT NULL)""",
        """
facts AS (
  SELECT org, repo_id, extract_date, 'repo_name' AS change, repo_name AS new_value FROM known
  UNION ALL SELECT org, repo_id, extract_date, 'archived', CAST(archived AS VARCHAR) FROM known
  UNION ALL SELECT org, repo_id, extract_date, 'disabled', CAST(disabled AS VARCHAR) FROM known)""",
    ],
    """SELECT k.org, k.repo_id, k.extract_date, 'listed' AS change, CAST(NULL AS VARCHAR) AS old_value,
       CAST(NULL AS VARCHAR) AS new_value
FROM known k JOIN snapshots s USING (org, extract_date)
WHERE s.previous IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM known o WHERE o.org = k.org AND o.repo_id = k.repo_id AND o.extract_date = s.previous)
UNION ALL
SELECT k.org, k.repo_id, s.extract_date, 'unlisted', NULL, NULL
FROM known k JOIN snapshots s ON s.org = k.org AND s.previous = k.extract_date
WHERE NOT EXISTS (
  SELECT 1 FROM known o WHERE o.org = k.org AND o.repo_id = k.repo_id AND o.extract_date = s.extract_date)
UNION ALL
SELECT org, repo_id, extract_date, change, old_value, new_value
FROM (
  SELECT *, lag(new_value) OVER (PARTITION BY org, repo_id, change ORDER BY extract_date) AS old_value
  FROM facts WHERE new_value IS NOT NULL)
WHERE old_value <> new_value""",
)


def repo_popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository snapshot: popularity and its change since the previous snapshot."""
    configure(spark)
    return ops.repo_popularity_history(silver_ops.repo_versions(projected_repos(spark, data_dir)))


def contributor_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository listing: contributors, accounts and anonymous, with growth."""
    configure(spark)
    return ops.contributor_growth(projected_contributors(spark, data_dir))


def repository_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of the repositories of each organization between snapshots."""
    configure(spark)
    return ops.repository_changes(projected_repos(spark, data_dir))
