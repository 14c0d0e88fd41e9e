"""Physical plans: built-ins only, pushdown and pruning, map-side reduction of hot keys."""

from __future__ import annotations

import pytest

from activity_engine.plans import gold, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [silver.silver_commits, silver.silver_contributors, gold.contributor_behavior, gold.weekly_trends,
      gold.approx_weekly_active_authors],
)
def test_no_python_in_the_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_dedup_is_reduced_before_the_shuffle(spark, small_dir):
    plan = _plan(silver.silver_commit_rows(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_repository_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(silver.scope_repos(spark, small_dir))
    assert "PushedFilters: [In(repo" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(gold.language_distribution(spark, small_dir))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("source_file" not in line for line in read)


def test_snapshot_filter_is_pushed(spark, small_dir):
    from activity_engine.sources import tables

    plan = _plan(tables.read_records(spark, small_dir, "commits", "2026-05-15"))
    assert "PushedFilters: [IsNotNull(extract_date), EqualTo(extract_date" in plan


def test_approximate_authors_stay_within_error(spark, odd_dir):
    exact = {
        (r.org, r.repo_name, r.activity_week): r.active_authors
        for r in gold.weekly_active_authors(spark, odd_dir).collect()
    }
    approx = {
        (r.org, r.repo_name, r.activity_week): r.approx_active_authors
        for r in gold.approx_weekly_active_authors(spark, odd_dir).collect()
    }
    assert set(exact) == set(approx)
    within_5 = sum(abs(approx[k] - v) <= max(0.05 * v, 1) for k, v in exact.items())
    assert within_5 >= 0.95 * len(exact)
    assert all(abs(approx[k] - v) <= max(0.15 * v, 1) for k, v in exact.items())
