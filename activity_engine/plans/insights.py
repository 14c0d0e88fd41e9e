"""Reports that look across repositories: sessions, common history, totals, renames and weekly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.operators import history, overlap, reach, search, sessions, totals
from activity_engine.operators import silver as silver_ops
from activity_engine.operators.gold import contributor_timeline
from activity_engine.operators.landing import page_files
from activity_engine.plans.history import REPO_VERSIONS_CTE
from activity_engine.plans.landing import PAGE_FILES_CTE
from activity_engine.plans.silver import (
    FLATTEN_COMMITS_CTE,
    LOSSLESS_COMMIT_DEDUP_SQL,
    PROJECT_REPOS_CTE,
    SILVER_COMMITS_CTES,
    flat_commits,
    projected_repos,
    repo_lookup,
    silver_commit_rows,
    with_ctes,
)
from activity_engine.session import configure, stored, workspace
from activity_engine.sources import tables


def author_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 120) -> DataFrame:
    """Each author's work sessions over all organizations and repositories."""
    configure(spark)
    return sessions.author_sessions(flat_commits(spark, data_dir), gap_minutes)


AUTHOR_SESSIONS_SQL = with_ctes(
    [
        FLATTEN_COMMITS_CTE,
        """
times AS (
  SELECT DISTINCT author_login, commit_timestamp AS made FROM flatten_commits
  WHERE author_login IS NOT NULL AND sha IS NOT NULL AND commit_timestamp IS NOT NULL)""",
        """
breaks AS (
  SELECT *, coalesce(made - lag(made) OVER (PARTITION BY author_login ORDER BY made) > INTERVAL 120 MINUTE, true) AS begins FROM times)""",
        """
numbered AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY author_login ORDER BY made) AS session FROM breaks)""",
    ],
    """SELECT author_login, min(made) AS session_start, max(made) AS session_end, count(DISTINCT sha) AS commit_count,
       count(DISTINCT (org, repo_name)) AS repo_count
FROM numbered n JOIN flatten_commits c USING (author_login)
WHERE c.commit_timestamp = n.made AND sha IS NOT NULL GROUP BY author_login, session""",
)


def shared_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories with commits in common."""
    configure(spark)
    return overlap.shared_history(tables.commit_records(spark, data_dir))


SHARED_HISTORY_SQL = """WITH held AS (SELECT DISTINCT org, repo, sha FROM commit_records WHERE sha <> ''),
sizes AS (SELECT org, repo, count(*) AS n FROM held GROUP BY org, repo),
pairs AS (
  SELECT a.org AS org_a, a.repo AS repo_a, b.org AS org_b, b.repo AS repo_b, count(*) AS shared_commits
  FROM held a JOIN held b ON a.sha = b.sha AND (a.org, a.repo) < (b.org, b.repo) GROUP BY ALL)
SELECT p.*, shared_commits / a.n AS share_a, shared_commits / b.n AS share_b
FROM pairs p JOIN sizes a ON (org_a, repo_a) = (a.org, a.repo) JOIN sizes b ON (org_b, repo_b) = (b.org, b.repo)"""


def activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and authors per month and in total, from all organizations down to one repository."""
    configure(spark)
    repos = repo_lookup(spark, data_dir)
    return totals.activity_totals(silver_ops.silver_commits(flat_commits(spark, data_dir), repos), repos)


def _level_sql(level: str, columns: list[str], period: str) -> str:
    shown = ", ".join(c if c in columns else f"CAST(NULL AS VARCHAR) AS {c}" for c in ("org", "language", "repo_name"))
    return (
        f"SELECT '{level}' AS level, {shown}, {period} AS period, count(*) AS commit_count, "
        "count(DISTINCT author_login) AS author_count FROM placed GROUP BY ALL HAVING count(*) > 0"
    )


ACTIVITY_TOTALS_SQL = with_ctes(
    [
        *SILVER_COMMITS_CTES,
        """
placed AS (
  SELECT c.org, coalesce(r.language, 'Unknown') AS language, c.repo_name, c.author_login,
         coalesce(strftime(c.commit_timestamp, '%Y-%m'), 'undated') AS month
  FROM silver_commits c LEFT JOIN silver_repositories r ON c.org = r.org AND c.repo_id = r.repo_id)""",
    ],
    "\nUNION ALL ".join(
        _level_sql(level, columns, period) for level, columns in totals.LEVELS.items() for period in ("'total'", "month")
    ),
)


def activity_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository over all names it has had."""
    configure(spark)
    versions = silver_ops.repo_versions(projected_repos(spark, data_dir))
    return history.activity_across_renames(tables.commit_records(spark, data_dir), versions)


ACTIVITY_ACROSS_RENAMES_SQL = with_ctes(
    [
        PROJECT_REPOS_CTE,
        REPO_VERSIONS_CTE,
        """
known AS (SELECT * FROM repo_versions WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL)""",
        """
landed AS (SELECT DISTINCT org, repo, extract_date FROM commit_records)""",
        """
owners AS (
  SELECT l.*, (
    SELECT k.repo_id FROM known k WHERE k.org = l.org AND k.repo_name = l.repo
    ORDER BY k.extract_date > l.extract_date, abs(k.extract_date - l.extract_date), k.repo_id LIMIT 1) AS repo_id
  FROM landed l)""",
        """
names AS (
  SELECT org, repo_id, max_by(repo_name, extract_date) AS latest_name, count(DISTINCT repo_name) AS name_count
  FROM known GROUP BY org, repo_id)""",
    ],
    """SELECT o.org, o.repo_id, coalesce(n.latest_name, o.repo) AS repo_name, coalesce(n.name_count, 1) AS name_count,
       count(DISTINCT c.sha) AS commit_count
FROM commit_records c JOIN owners o USING (org, repo, extract_date) LEFT JOIN names n ON n.org = o.org AND n.repo_id = o.repo_id
GROUP BY ALL""",
)


def weekly_activity_series(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Weekly commits of every repository without a week missing, beside the stars held then."""
    configure(spark)
    commits = silver_ops.lossless_commit_dedup(flat_commits(spark, data_dir))
    versions = silver_ops.repo_versions(projected_repos(spark, data_dir))
    return history.weekly_activity_series(page_files(tables.landing_files(spark, data_dir)), commits, versions, days)


WEEKLY_ACTIVITY_SERIES_SQL = with_ctes(
    [
        PAGE_FILES_CTE,
        PROJECT_REPOS_CTE,
        REPO_VERSIONS_CTE,
        f"""
kept AS ({LOSSLESS_COMMIT_DEDUP_SQL})""",
        """
covered AS (
  SELECT DISTINCT org, repo AS repo_name, CAST(extract_date - CAST(k AS INTEGER) AS DATE) AS day
  FROM page_files, range(1, 31) r(k) WHERE source = 'commits' AND extract_date IS NOT NULL)""",
        """
weeks AS (
  SELECT org, repo_name, unnest(range(date_trunc('week', min(day)), date_trunc('week', max(day)) + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS week
  FROM covered GROUP BY org, repo_name)""",
    ],
    """SELECT w.org, w.repo_name, CAST(week AS TIMESTAMP) AS activity_week,
       (SELECT count(*) FROM kept k WHERE k.org = w.org AND k.repo_name = w.repo_name AND date_trunc('week', k.commit_timestamp) = week) AS commit_count,
       (SELECT count(*) FROM covered c WHERE c.org = w.org AND c.repo_name = w.repo_name AND date_trunc('week', c.day) = week) = 7 AS complete,
       (SELECT v.stargazers_count FROM repo_versions v
        WHERE v.org = w.org AND v.repo_name = w.repo_name AND v.extract_date <= week + INTERVAL 6 DAY
        ORDER BY v.extract_date DESC, v.repo_id NULLS LAST LIMIT 1) AS stargazers_count
FROM weeks w""",
)


def author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated authors per organization over 1, 4 and 13 weeks, from stored weekly summaries.

    The latest week is added by itself, as a weekly job would.
    """
    configure(spark)
    root = workspace(spark, "author-weeks")
    timeline = stored(contributor_timeline(silver_commit_rows(spark, data_dir)).filter("activity_week IS NOT NULL"), "timeline")
    latest = timeline.agg(F.max("activity_week")).first()[0]
    reach.summarise_weeks(timeline.filter(F.col("activity_week") != F.lit(latest)), root)
    reach.summarise_weeks(timeline.filter(F.col("activity_week") == F.lit(latest)), root)
    return reach.author_reach(spark, root)


SEARCHES = ("memory leak", "flaky timezone test", "ÄRGER", "чтении страниц")


def commit_search(spark: SparkSession, data_dir: str, queries: Sequence[str] = SEARCHES, k: int = 20) -> DataFrame:
    """The best matches for each query among all commit messages.

    The latest snapshot is added to an index of the earlier ones.
    """
    configure(spark)
    root = workspace(spark, "message-index")
    commits = flat_commits(spark, data_dir)
    latest = commits.agg(F.max("extract_date")).first()[0]
    search.add_messages(commits.filter(F.col("extract_date") < F.lit(latest)), root)
    search.add_messages(commits.filter(F.col("extract_date") == F.lit(latest)), root)
    return search.search_messages(spark, root, queries, k)


COMMIT_SEARCH_SQL = f"""WITH docs AS (
  SELECT sha, regexp_extract_all(lower(min("commit".message)), '[\\p{{L}}\\p{{Nd}}]+') AS words
  FROM commit_records WHERE sha IS NOT NULL AND "commit".message IS NOT NULL GROUP BY sha),
stats AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean_length FROM docs),
found AS (SELECT word, sha, len(words) AS length, count(*) AS f FROM (SELECT sha, words, unnest(words) AS word FROM docs) GROUP BY ALL),
known AS (SELECT word, count(*) AS n FROM found GROUP BY word),
asked AS (SELECT DISTINCT query, unnest(regexp_extract_all(lower(query), '[\\p{{L}}\\p{{Nd}}]+')) AS word
          FROM (SELECT unnest([{", ".join(f"'{q}'" for q in SEARCHES)}]) AS query)),
scored AS (
  SELECT query, sha, round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
  FROM asked JOIN found USING (word) JOIN known USING (word), stats GROUP BY query, sha)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, sha) AS INTEGER) AS rank, sha, score
FROM scored QUALIFY rank <= 20"""
