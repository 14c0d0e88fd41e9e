"""Jobs on commit authors: bots, identities, retention and dependence on few people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.operators import gold, identities, influence, silver
from activity_engine.operators import people as ops
from activity_engine.plans.silver import FLATTEN_COMMITS_CTE, SILVER_COMMITS_CTES, flat_commits, silver_commit_rows, with_ctes
from activity_engine.session import configure
from activity_engine.sources import tables

BOT_SHARE_SQL = with_ctes(
    SILVER_COMMITS_CTES,
    """SELECT org, repo_name, activity_week, count(*) AS commit_count, count(*) FILTER (WHERE bot) AS bot_commits,
       count(*) FILTER (WHERE bot) / count(*) AS bot_share
FROM (
  SELECT org, repo_name, date_trunc('week', commit_timestamp) AS activity_week,
         coalesce(author_login IN (SELECT login FROM contributor_records WHERE type = 'Bot' AND login IS NOT NULL), false)
         OR coalesce(trim(commit_author_name, ' ') = 'Release Automation', false) AS bot
  FROM silver_commits)
GROUP BY ALL""",
)

COMMIT_IDENTITY_LINKS_SQL = with_ctes(
    [FLATTEN_COMMITS_CTE],
    """SELECT lower(trim(commit_author_email, ' ')) AS email, author_login, count(DISTINCT sha) AS commit_count
FROM flatten_commits
WHERE trim(commit_author_email, ' ') <> '' AND author_login <> ''
GROUP BY ALL""",
)

MERGED_IDENTITIES_SQL = with_ctes(
    [
        FLATTEN_COMMITS_CTE,
        """
carried AS (
  SELECT sha, CASE WHEN author_login <> '' THEN {'kind': 'login', 'identity': author_login} END AS u,
         CASE WHEN trim(commit_author_email, ' ') <> ''
              THEN {'kind': 'email', 'identity': lower(trim(commit_author_email, ' '))} END AS v
  FROM flatten_commits)""",
        """
links AS (
  SELECT u AS a, v AS b FROM carried WHERE u IS NOT NULL AND v IS NOT NULL
  UNION SELECT v, u FROM carried WHERE u IS NOT NULL AND v IS NOT NULL)""",
        """
nodes AS (
  SELECT u AS node FROM carried WHERE u IS NOT NULL UNION SELECT v FROM carried WHERE v IS NOT NULL)""",
        """
reached AS (
  SELECT node, node AS other FROM nodes
  UNION SELECT r.node, l.b FROM reached r JOIN links l ON l.a = r.other)""",
    ],
    """SELECT node.kind AS kind, node.identity AS identity,
       coalesce(min(other.identity) FILTER (WHERE other.kind = 'login'), min(other.identity)) AS person,
       count(DISTINCT sha) AS person_commits
FROM reached LEFT JOIN (SELECT u AS other, sha FROM carried WHERE u IS NOT NULL
                        UNION SELECT v, sha FROM carried WHERE v IS NOT NULL) USING (other)
GROUP BY node""",
).replace("WITH ", "WITH RECURSIVE ", 1)

AUTHOR_RETENTION_SQL = with_ctes(
    [
        *SILVER_COMMITS_CTES,
        """
weeks AS (
  SELECT DISTINCT org, repo_name, author_login, date_trunc('week', commit_timestamp) AS week
  FROM silver_commits WHERE author_login IS NOT NULL AND commit_timestamp IS NOT NULL)""",
        """
cohorts AS (SELECT *, min(week) OVER (PARTITION BY org, repo_name, author_login) AS cohort_week FROM weeks)""",
        """
sizes AS (SELECT org, repo_name, cohort_week, count(DISTINCT author_login) AS cohort_size FROM cohorts GROUP BY ALL)""",
    ],
    """SELECT org, repo_name, cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_since,
       count(*) AS active_authors, max(cohort_size) AS cohort_size, count(*) / max(cohort_size) AS retention
FROM cohorts JOIN sizes USING (org, repo_name, cohort_week)
GROUP BY ALL""",
)

BUS_FACTOR_SQL = with_ctes(
    SILVER_COMMITS_CTES,
    """SELECT org, repo_name, max(place) AS authors, max(total) AS repo_commit_total,
       min(place) FILTER (WHERE 2 * so_far >= total) AS bus_factor
FROM (
  SELECT org, repo_name, row_number() OVER w AS place, CAST(sum(n) OVER w AS BIGINT) AS so_far,
         CAST(sum(n) OVER (PARTITION BY org, repo_name) AS BIGINT) AS total
  FROM (SELECT org, repo_name, author_login, count(*) AS n FROM silver_commits
        WHERE author_login IS NOT NULL GROUP BY ALL)
  WINDOW w AS (PARTITION BY org, repo_name ORDER BY n DESC, author_login ROWS UNBOUNDED PRECEDING))
GROUP BY org, repo_name""",
)


def bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each repository's weekly commits made by bots."""
    configure(spark)
    return ops.bot_share(silver_commit_rows(spark, data_dir), tables.contributor_records(spark, data_dir))


def commit_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Git author emails linked to account logins."""
    configure(spark)
    return ops.commit_identity_links(flat_commits(spark, data_dir))


def merged_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account logins and git emails merged into persons, with each person's commits."""
    configure(spark)
    return identities.merged_identities(flat_commits(spark, data_dir))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each week's new authors commit in later weeks."""
    configure(spark)
    return ops.author_retention(gold.contributor_timeline(silver_commit_rows(spark, data_dir)))


def bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest number of authors with half of each repository's attributed commits."""
    configure(spark)
    return ops.bus_factor(gold.author_total_commits(silver_commit_rows(spark, data_dir)))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing of every author who is not a bot, across all repositories."""
    configure(spark)
    bots = tables.contributor_records(spark, data_dir).filter("type = 'Bot'").select(F.col("login").alias("author_login")).distinct()
    return influence.author_influence(silver.lossless_commit_dedup(flat_commits(spark, data_dir)), bots)
