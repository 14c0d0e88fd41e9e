"""Incremental commits table: snapshots merged one date at a time, restartable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_engine.operators import merge as ops
from activity_engine.plans.silver import FLATTEN_COMMITS_CTE, flat_commits, with_ctes
from activity_engine.session import configure, workspace

INCREMENTAL_COMMIT_MERGE_SQL = with_ctes(
    [FLATTEN_COMMITS_CTE],
    """SELECT r.org, r.repo_name, r.sha, r.author_login, r.author_id, r.commit_author_name,
       r.commit_author_email, r.commit_timestamp, r.message,
       a.first_extract_date, a.last_extract_date, a.snapshots_seen
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY org, repo_name, sha
    ORDER BY extract_date, author_login NULLS LAST, author_id NULLS LAST,
             commit_author_name NULLS LAST, commit_author_email NULLS LAST,
             commit_timestamp NULLS LAST, message NULLS LAST) AS rn
  FROM flatten_commits) r
JOIN (
  SELECT org, repo_name, sha, min(extract_date) AS first_extract_date,
         max(extract_date) AS last_extract_date, count(DISTINCT extract_date) AS snapshots_seen
  FROM flatten_commits GROUP BY org, repo_name, sha) a
  ON r.org = a.org AND r.repo_name = a.repo_name AND r.sha IS NOT DISTINCT FROM a.sha
WHERE r.rn = 1""",
)


def incremental_commit_merge(spark: SparkSession, data_dir: str, stop_after: int | None = 3) -> DataFrame:
    """Merge every snapshot into a persistent commits table, with a stop and a resume.

    The first call stops after ``stop_after`` snapshots, as an interrupted
    run would; the second resumes at the first unmerged snapshot; the third
    finds nothing left and changes nothing.  Returns the final table.
    """
    configure(spark)
    root = workspace(spark, "commits-table")
    flat = flat_commits(spark, data_dir)
    ops.merge_snapshots(flat, root, max_snapshots=stop_after)
    ops.merge_snapshots(flat, root)
    ops.merge_snapshots(flat, root)
    return ops.read_table(spark, root)
