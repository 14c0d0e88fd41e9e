"""Checked load of landed commits, accounting for every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_engine.operators import acceptance as ops
from activity_engine.plans.silver import FLATTEN_COMMITS_CTE, with_ctes
from activity_engine.session import configure, workspace
from activity_engine.sources import tables

VALIDATED_COMMIT_LOAD_SQL = with_ctes(
    [FLATTEN_COMMITS_CTE],
    """SELECT org, extract_date, repo_name, count(*) AS landed_rows,
       count(*) FILTER (WHERE fate = 'missing_sha') AS missing_sha,
       count(*) FILTER (WHERE fate = 'unusable_date') AS unusable_date,
       count(*) FILTER (WHERE fate = 'repeated') AS repeated_rows,
       count(*) FILTER (WHERE fate = 'accepted') AS accepted_rows
FROM (
  SELECT *, CASE WHEN coalesce(sha, '') = '' THEN 'missing_sha'
                 WHEN commit_timestamp IS NULL THEN 'unusable_date'
                 WHEN row_number() OVER (PARTITION BY org, repo_name, sha, commit_timestamp IS NULL
                                         ORDER BY extract_date) = 1 THEN 'accepted'
                 ELSE 'repeated' END AS fate
  FROM flatten_commits)
GROUP BY ALL""",
)


def validated_commit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load commits into a checked table and a quarantine; returns each listing's figures."""
    configure(spark)
    return ops.load_commits(tables.commit_records(spark, data_dir), workspace(spark, "validated-commits"))
