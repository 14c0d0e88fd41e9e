"""The whole batch job: raw records to silver, gold and checks.

Silver tables are written as Parquet and read back before gold is built, so
the nine gold results and the checks reuse them instead of recomputing the
dedup and lookups; the gold tables are written too.  Figures are counted
from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.operators import quality
from activity_engine.operators import silver as ops
from activity_engine.plans.gold import (
    BEHAVIOR_CTE,
    CONCENTRATION_CTE,
    CONTRIBUTOR_COUNTS_CTE,
    LANGUAGE_DISTRIBUTION_CTE,
    MONTHLY_TRENDS_CTE,
    POPULARITY_CTE,
    REPO_ACTIVITY_CTE,
    SUMMARY_DATASETS,
    TIMELINE_CTE,
    WEEKLY_TRENDS_CTE,
    gold_frames,
)
from activity_engine.plans.silver import SILVER_COMMITS_CTES, SILVER_CONTRIBUTORS_CTES, with_ctes
from activity_engine.session import configure, workspace
from activity_engine.sources import landing, tables

DEFAULT_SNAPSHOT = "2026-05-15"
SILVER_TABLES = ("repositories", "commits", "contributors")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_batch(
    repo_raw: DataFrame,
    commit_raw: DataFrame,
    contributor_raw: DataFrame,
    out_root: str,
    limit: int = ops.DEFAULT_REPO_LIMIT,
) -> DataFrame:
    """Build and write silver and gold under ``out_root``; return the run figures.

    One row per figure (``metric``, ``value``): the three bronze input counts,
    the row count of each summary dataset, and the checks duplicate_commits
    (keys held by more than one silver commit, expected 0),
    null_commit_timestamps and anonymous_contributors.  Checks report; they
    never stop the job.
    """
    out = out_root.rstrip("/")
    repos = _write(ops.silver_repositories(ops.project_repos(repo_raw), limit), f"{out}/silver/repositories")
    commits = _write(ops.silver_commits(ops.flatten_commits(commit_raw), repos), f"{out}/silver/commits")
    contributors = _write(
        ops.silver_contributors(ops.project_contributors(contributor_raw), repos), f"{out}/silver/contributors"
    )
    gold = {name: _write(df, f"{out}/gold/{name}") for name, df in gold_frames(repos, commits, contributors).items()}
    datasets = {"repositories": repos, "commits": commits, "contributors": contributors, **gold}

    figures = {
        "bronze_repos": repo_raw,
        "bronze_commits": commit_raw,
        "bronze_contributors": contributor_raw,
        **{name: datasets[name] for name in SUMMARY_DATASETS},
    }
    counts = quality.dataset_row_counts(figures, label="metric", value="value")
    checks = (
        quality.duplicate_key_count(commits)
        .select(F.lit("duplicate_commits").alias("metric"), F.col("duplicate_keys").cast("long").alias("value"))
        .unionByName(quality.row_count(commits.filter(F.col("commit_timestamp").isNull()),
                                       "null_commit_timestamps", "metric", "value"))
        .unionByName(quality.row_count(contributors.filter(F.col("is_anonymous")),
                                       "anonymous_contributors", "metric", "value"))
    )
    return counts.unionByName(checks)


def run_pipeline(
    spark: SparkSession, root: str, out_root: str, org: str = "*", extract_date: str = "*"
) -> DataFrame:
    """The batch job over landed JSON pages under ``root`` (bronze read from the pages).

    ``org`` and ``extract_date`` select snapshots by path (globs allowed), so
    only those folders are listed and read.
    """
    configure(spark)
    return run_batch(
        landing.scan_repos(spark, root, org, extract_date),
        landing.scan_commits(spark, root, org, extract_date),
        landing.scan_contributors(spark, root, org, extract_date),
        out_root,
    )


def full_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job over all snapshots of the record tables."""
    configure(spark)
    return run_batch(
        tables.read_records(spark, data_dir, "repos"),
        tables.read_records(spark, data_dir, "commits"),
        tables.read_records(spark, data_dir, "contributors"),
        workspace(spark, "batch"),
    )


def snapshot_run(spark: SparkSession, data_dir: str, extract_date: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The batch job over one extraction date, reading only that snapshot."""
    configure(spark)
    return run_batch(
        tables.read_records(spark, data_dir, "repos", extract_date),
        tables.read_records(spark, data_dir, "commits", extract_date),
        tables.read_records(spark, data_dir, "contributors", extract_date),
        workspace(spark, "batch"),
    )


_RUN_FIGURES_BODY = """SELECT 'bronze_repos' AS metric, (SELECT count(*) FROM repo_records) AS value
UNION ALL SELECT 'bronze_commits', (SELECT count(*) FROM commit_records)
UNION ALL SELECT 'bronze_contributors', (SELECT count(*) FROM contributor_records)
UNION ALL SELECT 'repositories', (SELECT count(*) FROM silver_repositories)
UNION ALL SELECT 'commits', (SELECT count(*) FROM silver_commits)
UNION ALL SELECT 'contributors', (SELECT count(*) FROM silver_contributors)
UNION ALL SELECT 'repo_activity', (SELECT count(*) FROM repo_activity)
UNION ALL SELECT 'weekly_trends', (SELECT count(*) FROM weekly_trends)
UNION ALL SELECT 'monthly_trends', (SELECT count(*) FROM monthly_trends)
UNION ALL SELECT 'language_distribution', (SELECT count(*) FROM language_distribution)
UNION ALL SELECT 'contributor_counts', (SELECT count(*) FROM contributor_counts)
UNION ALL SELECT 'popularity_vs_activity', (SELECT count(*) FROM popularity_vs_activity)
UNION ALL SELECT 'contributor_behavior', (SELECT count(*) FROM contributor_behavior)
UNION ALL SELECT 'duplicate_commits', (SELECT count(*) FROM (SELECT org, repo_id, sha FROM silver_commits
                                                             GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'null_commit_timestamps', (SELECT count(*) FROM silver_commits WHERE commit_timestamp IS NULL)
UNION ALL SELECT 'anonymous_contributors', (SELECT count(*) FROM silver_contributors WHERE is_anonymous)"""

_RUN_CTES = SILVER_COMMITS_CTES + SILVER_CONTRIBUTORS_CTES + [
    REPO_ACTIVITY_CTE, WEEKLY_TRENDS_CTE, MONTHLY_TRENDS_CTE, LANGUAGE_DISTRIBUTION_CTE,
    CONTRIBUTOR_COUNTS_CTE, POPULARITY_CTE, TIMELINE_CTE, CONCENTRATION_CTE, BEHAVIOR_CTE,
]

FULL_BATCH_RUN_SQL = with_ctes(_RUN_CTES, _RUN_FIGURES_BODY)


def _one_snapshot(table: str) -> str:
    return f"\n{table} AS (SELECT * FROM main.{table} WHERE extract_date = DATE '{DEFAULT_SNAPSHOT}')"


SNAPSHOT_RUN_SQL = with_ctes(
    [_one_snapshot("repo_records"), _one_snapshot("commit_records"), _one_snapshot("contributor_records")]
    + _RUN_CTES,
    _RUN_FIGURES_BODY,
)

