"""Whole jobs over a few hand-written records, with every figure worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from records import DAY, commit, contributor, frame, repo

from activity_engine.operators import gold, landing, people, quality, silver
from activity_engine.plans import gold as gold_jobs
from activity_engine.plans import history as history_jobs
from activity_engine.plans import pipeline
from activity_engine.plans import silver as silver_jobs
from activity_engine.sources.schemas import RECORD_TABLES

BEFORE = DAY - dt.timedelta(weeks=1)
NOBODY = {"login": None, "account_id": None}

ROWS = {
    "repos": [repo(1, "r", stars=7), repo(1, "r", stars=7), repo(1, "r", stars=5, extract_date=BEFORE), repo(2, "s", archived=True), repo(3, "t", language=None)],
    "commits": [
        commit("r", "s1", extract_date=BEFORE), commit("r", "s1"), commit("r", "s2", "soon", **NOBODY),
        commit("r", "s3", "2026-04-30T00:00:00Z", login="dev-b"), commit("lost", "s1"), commit("lost-too", "s1"),
    ],
    "contributors": [contributor("r", "dev-a", 1, contributions=3), *[contributor("r", name="Ann", type="Anonymous")] * 2],
}

DATASETS = {
    "repositories": 2,  # r and t
    "commits": 4,  # three of r; the two lost repositories share a missing id and one sha
    "contributors": 2,
    "repo_activity": 2,  # r and lost
    "weekly_trends": 4,  # r in two weeks and undated, lost in one
    "monthly_trends": 4,
    "language_distribution": 2,
    "contributor_counts": 1,
    "popularity_vs_activity": 2,
    "contributor_behavior": 3,  # dev-a and dev-b in r, dev-a in lost
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("records")
    for source, rows in ROWS.items():
        frame(spark, source, rows).write.parquet(f"{folder}/{RECORD_TABLES[source]}.parquet")
    return str(folder)


def figures(df) -> dict:
    return dict(map(tuple, df.collect()))


def test_all_figures_of_a_run(spark, data_dir):
    checks = {"duplicate_commits": 0, "null_commit_timestamps": 1, "anonymous_contributors": 1}
    bronze = {"bronze_repos": 5, "bronze_commits": 6, "bronze_contributors": 3}
    assert figures(pipeline.full_batch_run(spark, data_dir)) == bronze | DATASETS | checks
    one = pipeline.snapshot_run(spark, data_dir, str(DAY))
    assert figures(one) == bronze | {"bronze_repos": 4, "bronze_commits": 5} | DATASETS | checks


def test_dataset_counts_and_repeated_keys(spark, data_dir):
    assert figures(gold_jobs.dataset_row_counts(spark, data_dir)) == DATASETS
    assert figures(gold_jobs.duplicate_commit_keys(spark, data_dir)) == {"before_dedup": 2, "silver": 0}


@pytest.mark.parametrize(("job", "rows"), [("silver_repositories", 2), ("silver_commits", 4), ("silver_contributors", 2)])
def test_silver_jobs_leave_a_table(spark, data_dir, job, rows):
    files = getattr(silver_jobs, job)(spark, data_dir).inputFiles()
    assert files and data_dir not in files[0]
    assert spark.read.parquet(*files).count() == rows


def test_unmatched_names_and_versions(spark, data_dir):
    assert sorted(map(tuple, gold_jobs.unmatched_repo_names(spark, data_dir).collect())) == [
        ("acme", "lost", 1, False), ("acme", "lost-too", 1, False)
    ]
    versions = silver_jobs.repo_versions(spark, data_dir).filter("repo_id = 1").collect()
    assert sorted((r.extract_date, r.stargazers_count) for r in versions) == [(BEFORE, 5), (DAY, 7)]
    changes = history_jobs.repo_popularity_history(spark, data_dir).filter("repo_id = 1").orderBy("extract_date").collect()
    assert [2 in tuple(r) for r in changes] == [False, True]


def test_anonymous_people_count_as_contributors(spark):
    rows = [contributor("r", "dev", 1), contributor("r", name="Ann", type="Anonymous"), contributor("r", extract_date=BEFORE)]
    found = gold.contributor_counts(silver.project_contributors(frame(spark, "contributors", rows))).collect()
    assert {r.snapshot_date: r.contributor_count_snapshot for r in found} == {DAY: 2, BEFORE: 1}


def test_report_breaks_ties_by_name(spark):
    activity = spark.createDataFrame([("o", "b", 3), ("o", "a", 3), ("n", "z", 3), ("o", "top", 9), ("o", "low", 1)], "org string, repo_name string, commit_count_30d long")
    assert list(map(tuple, gold.ordered_report(activity, 4).orderBy("report_rank").collect())) == [
        (1, "o", "top", 9), (2, "n", "z", 3), (3, "o", "a", 3), (4, "o", "b", 3)
    ]


def test_missing_and_junk_dates_are_counted(spark):
    dates = [None, "", "n/a", "2026-02-30T00:00:00Z", "2026-05-14T10:00:00Z", "2026-05-14T10:00:00+02:00"]
    flat = silver.flatten_commits(frame(spark, "commits", [commit("r", f"s{i}", d) for i, d in enumerate(dates)]))
    assert [tuple(r) for r in quality.null_commit_timestamps(flat).collect()] == [("acme", 6, 4)]


def test_window_start_as_time_and_text(spark):
    found = landing.window_cutoffs(frame(spark, "commits", [commit("r", "s")] * 2), 30).collect()
    assert [(str(r.since_ts), r.since_text) for r in found] == [("2026-04-15 00:00:00", "2026-04-15T00:00:00Z")]


def test_authors_by_week_rank_and_return(spark):
    weeks = ["2026-04-20", "2026-04-27", "2026-05-04"]
    rows = [("amy", 0), ("amy", 2), ("amy", 2), ("bob", 0), ("cat", 2), ("bob", 1)]
    flat = silver.flatten_commits(frame(spark, "commits", [commit("r", f"s{i}", f"{weeks[w]}T00:00:00Z", login=a) for i, (a, w) in enumerate(rows)]))
    timeline = gold.contributor_timeline(flat)
    active = {str(r.activity_week)[:10]: (r.active_authors, r.new_authors) for r in gold.weekly_active_authors(timeline).collect()}
    assert active == dict(zip(weeks, [(2, 2), (1, 0), (2, 1)], strict=True))
    kept = {(str(r.cohort_week)[:10], r.weeks_since): (r.active_authors, r.cohort_size) for r in people.author_retention(timeline).collect()}
    assert kept == {(weeks[0], 0): (2, 2), (weeks[0], 1): (1, 2), (weeks[0], 2): (1, 2), (weeks[2], 0): (1, 1)}
    top = gold.top_contributors(flat, 2).orderBy("contributor_rank").collect()
    assert [(r.author_login, r.total_commits, r.contribution_share) for r in top] == [("amy", 3, 0.5), ("bob", 2, 2 / 6)]


def test_bots_and_identity_links(spark):
    rows = [
        commit("r", "s1", login="robot", email=" A@x "), commit("r", "s1", login="robot", email="a@x"),
        commit("r", "s2", name=" Release Automation ", **NOBODY), commit("r", "s3", login="dev", email="a@x"), commit("r", "s4", login="dev", email=None),
    ]
    flat = silver.flatten_commits(frame(spark, "commits", rows))
    accounts = frame(spark, "contributors", [contributor("r", "robot", 1, type="Bot"), contributor("r", "dev", 2)])
    share = people.bot_share(flat, accounts).first()
    assert (share.commit_count, share.bot_commits, share.bot_share) == (5, 3, 0.6)
    assert sorted(map(tuple, people.commit_identity_links(flat).collect())) == [("a@x", "dev", 1), ("a@x", "robot", 1)]
