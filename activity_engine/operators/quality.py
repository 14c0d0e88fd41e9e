"""Data-quality checks.  Each returns a DataFrame of figures; none fails the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_key_count(df: DataFrame, keys: Sequence[str] = ("org", "repo_id", "sha")) -> DataFrame:
    """One row, ``duplicate_keys``: keys (nulls equal) held by more than one row."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("duplicate_keys"))
    )


def duplicate_commit_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Duplicate (org, repo_id, sha) keys before dedup and in the silver commits."""
    return duplicate_key_count(before).select(
        F.lit("before_dedup").alias("stage"), "duplicate_keys"
    ).unionByName(duplicate_key_count(after).select(F.lit("silver").alias("stage"), "duplicate_keys"))


def null_commit_timestamps(commits: DataFrame) -> DataFrame:
    """Per org: commit rows, and rows whose author date was missing or did not parse."""
    return commits.groupBy("org").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if(F.col("commit_timestamp").isNull()).alias("null_timestamps"),
    )


def anonymous_contributors(contributors: DataFrame) -> DataFrame:
    """Per listing: rows, anonymous by missing login, and anonymous by type."""
    return contributors.groupBy("org", "repo_name", "snapshot_date").agg(
        F.count(F.lit(1)).alias("contributors"),
        F.count_if(F.col("is_anonymous")).alias("anonymous_by_login"),
        F.count_if(F.col("type") == "Anonymous").alias("anonymous_by_type"),
    )


def unmatched_repo_names(flat: DataFrame, silver_repos: DataFrame, projected_repos: DataFrame) -> DataFrame:
    """Commit repository names that match no selected repository.

    The commits are counted per (org, repo_name) first, so the anti join and
    the ``listed`` lookup run on one row per name instead of one per commit.
    ``listed`` tells whether the name occurs in any repository record of the
    org (archived, disabled, renamed away or beyond the limit).
    """
    per_name = flat.groupBy("org", "repo_name").agg(F.count(F.lit(1)).alias("commit_rows"))
    unmatched = per_name.join(silver_repos.select("org", "repo_name"), ["org", "repo_name"], "left_anti")
    names = (
        projected_repos.select("org", "repo_name")
        .filter(F.col("repo_name").isNotNull())
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    return unmatched.join(names, ["org", "repo_name"], "left").select(
        "org", "repo_name", "commit_rows", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def row_count(df: DataFrame, name: str, label: str = "dataset", value: str = "row_count") -> DataFrame:
    """One row: ``name`` and the row count of ``df``."""
    return df.groupBy().agg(F.count(F.lit(1)).cast("long").alias(value)).select(
        F.lit(name).alias(label), value
    )


def dataset_row_counts(frames: Mapping[str, DataFrame], label: str = "dataset", value: str = "row_count") -> DataFrame:
    """Row count of each named frame, one row each, as a single Spark job."""
    out = None
    for name, df in frames.items():
        part = row_count(df, name, label, value)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no frames to count")
    return out
