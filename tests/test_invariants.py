"""Invariants of the gold results over the dirty data."""

from __future__ import annotations

from pyspark.sql import functions as F

from activity_engine.operators import gold, silver
from activity_engine.plans.silver import flat_commits, selected_repos, silver_commit_rows


def test_trend_counts_sum_to_activity(spark, odd_dir):
    commits = silver_commit_rows(spark, odd_dir).cache()
    activity = {(r.org, r.repo_name): r.commit_count_30d for r in gold.repo_activity(commits).collect()}
    for trends in (gold.weekly_trends(commits), gold.monthly_trends(commits)):
        sums = trends.groupBy("org", "repo_name").agg(F.sum("commit_count").alias("n")).collect()
        assert {(r.org, r.repo_name): r.n for r in sums} == activity
    assert sum(activity.values()) == commits.count()
    commits.unpersist()


def test_shares_ranks_and_new_weeks(spark, odd_dir):
    commits = silver_commit_rows(spark, odd_dir).cache()
    conc = gold.contributor_concentration(commits)
    per_repo = conc.groupBy("org", "repo_name").agg(
        F.sum("contribution_share").alias("share"),
        F.count(F.lit(1)).alias("n"),
        F.min("contributor_rank").alias("lo"),
        F.max("contributor_rank").alias("hi"),
        F.countDistinct("contributor_rank").alias("ranks"),
    ).collect()
    for r in per_repo:
        assert abs(r.share - 1.0) < 1e-9
        assert (r.lo, r.hi, r.ranks) == (1, r.n, r.n)
    timeline = gold.contributor_timeline(commits)
    new_weeks = (
        timeline.groupBy("org", "repo_name", "author_login")
        .agg(F.count_if(F.col("contributor_status") == "new").alias("new"),
             F.count(F.col("activity_week")).alias("dated"))
        .collect()
    )
    assert all(r.new == (1 if r.dated else 0) for r in new_weeks)
    commits.unpersist()


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    flat = flat_commits(spark, odd_dir)
    repos = selected_repos(spark, odd_dir)
    base = silver.silver_commits(flat, repos)
    other = silver.silver_commits(flat.repartition(13, "sha"), repos.repartition(3))
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    assert gold.contributor_behavior(base).exceptAll(gold.contributor_behavior(other)).count() == 0
