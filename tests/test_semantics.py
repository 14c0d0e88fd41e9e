"""Hand-built edge cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from records import DAY, commit, contributor, frame, repo

from activity_engine.functions.timestamps import parse_timestamp, week_start
from activity_engine.operators import gold, quality, silver


def _silver_repos(spark, rows, limit=200):
    return silver.silver_repositories(silver.project_repos(frame(spark, "repos", rows)), limit)


def test_parse_timestamp_accepts_only_the_strict_shape(spark):
    cases = {
        "2026-04-14T10:00:00Z": dt.datetime(2026, 4, 14, 10, 0, 0),
        "2026-04-14T10:00:00+05:30": dt.datetime(2026, 4, 14, 4, 30, 0),
        "2026-04-14T10:00:00-08:00": dt.datetime(2026, 4, 14, 18, 0, 0),
        "2026-04-14T10:00:00.5Z": dt.datetime(2026, 4, 14, 10, 0, 0, 500000),
        "2026-04-14T10:00:00.123456Z": dt.datetime(2026, 4, 14, 10, 0, 0, 123456),
        "2024-02-29T00:00:00Z": dt.datetime(2024, 2, 29),
        "2026-02-30T10:00:00Z": None,
        "2026-04-14T24:00:00Z": None,
        "2026-04-14 10:00:00Z": None,
        " 2026-04-14T10:00:00Z": None,
        "2026-04-14T10:00:00Z ": None,
        "2026-04-14": None,
        "2026/04/01 10:00": None,
        "1714567890": None,
        "": None,
        "unknown": None,
        "n/a": None,
        "2026-04-14T10:00:00.1234567Z": None,
        "2026-04-14T10:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["p"] for r in df.select("s", parse_timestamp("s").alias("p")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_week_starts_on_monday_utc(spark):
    df = spark.createDataFrame(
        [("2026-05-10T23:59:59Z",), ("2026-05-11T00:00:00Z",), ("junk",)], "s string"
    ).select(week_start(parse_timestamp("s")).alias("w"))
    weeks = sorted((r["w"] for r in df.collect()), key=lambda w: (w is None, w))
    assert weeks == [dt.datetime(2026, 5, 4), dt.datetime(2026, 5, 11), None]


def test_null_flag_drops_in_strict_and_keeps_in_lenient(spark):
    rows = [repo(1, "a", archived=None), repo(2, "b", disabled=None), repo(3, "c")]
    projected = silver.project_repos(frame(spark, "repos", rows))
    assert {r.repo_id for r in silver.active_repos_strict(projected).collect()} == {3}
    assert {r.repo_id for r in silver.active_repos_lenient(projected).collect()} == {1, 2, 3}


def test_newly_archived_repository_vanishes(spark):
    rows = [
        repo(1, "a", extract_date=dt.date(2026, 5, 8)),
        repo(1, "a", extract_date=DAY, archived=True),
        repo(2, "b"),
    ]
    assert [r.repo_id for r in _silver_repos(spark, rows).collect()] == [2]


def test_limit_ties_go_by_name_and_null_push_sorts_last(spark):
    rows = [repo(1, "b"), repo(2, "a"), repo(3, "c", pushed_at=None), repo(4, "d", pushed_at="2026-05-01T00:00:00Z")]
    kept = _silver_repos(spark, rows, limit=3).orderBy(F.col("pushed_at").desc_nulls_last(), "repo_name")
    assert [r.repo_name for r in kept.collect()] == ["a", "b", "d"]


def test_shared_sha_in_unselected_repositories_collapses_unless_keyed_by_name(spark):
    repos = _silver_repos(spark, [repo(1, "kept")])
    flat = silver.flatten_commits(frame(spark, "commits", [commit("x", "s1"), commit("y", "s1")]))
    assert silver.silver_commits(flat, repos).count() == 1
    assert silver.lossless_commit_dedup(flat).count() == 2


def test_dedup_survivor_does_not_depend_on_partitioning(spark):
    repos = _silver_repos(spark, [repo(1, "r")])
    rows = [commit("r", "s1", message=m) for m in ("zeta", "alpha", "mid")]
    rows += [commit("r", "s1", message="early", extract_date=dt.date(2026, 5, 8))]
    flat = silver.flatten_commits(frame(spark, "commits", rows))
    for n in (1, 3, 7):
        got = silver.silver_commits(flat.repartition(n), repos).collect()
        assert [(r.message, r.extract_date) for r in got] == [("early", dt.date(2026, 5, 8))]


def test_contributor_keys_and_anonymous_merging(spark):
    rows = [
        contributor("r", name="Ann", contributions=3, type="Anonymous"),
        contributor("r", name="Ann", contributions=3, type="Anonymous"),
        contributor("r", name=None, contributions=2, type="Anonymous"),
        contributor("r", name="Bo", contributions=None, type="Anonymous"),
        contributor("r", login=None, id=None, name=None, contributions=1, type="User"),
        contributor("r", login="dev", id=7, contributions=5),
        contributor("r", login="dev", id=7, contributions=4),
    ]
    projected = silver.project_contributors(frame(spark, "contributors", rows))
    keys = sorted(r.contributor_key for r in projected.collect())
    assert keys == ["anonymous:Ann:3", "anonymous:Ann:3", "anonymous:Bo", "anonymous:unknown:1",
                    "anonymous:unknown:2", "dev", "dev"]
    repos = _silver_repos(spark, [repo(1, "r")])
    merged = silver.silver_contributors(projected, repos)
    assert merged.count() == 5
    assert [r.contributions for r in merged.filter("contributor_login = 'dev'").collect()] == [4]
    checks = quality.anonymous_contributors(merged).collect()[0]
    assert (checks.anonymous_by_login, checks.anonymous_by_type) == (4, 3)


def test_window_keeps_the_cutoff_and_drops_one_second_earlier(spark):
    repos = _silver_repos(spark, [repo(1, "r")])
    rows = [commit("r", "a", "2026-05-01T00:00:00Z"), commit("r", "b", "2026-04-30T23:59:59Z"),
            commit("r", "c", "2031-01-01T00:00:00Z"), commit("r", "d", None)]
    commits = silver.silver_commits(silver.flatten_commits(frame(spark, "commits", rows)), repos)
    kept = silver.commits_since(commits, "2026-05-15T00:00:00Z", 14)
    assert sorted(r.sha for r in kept.collect()) == ["a", "c"]


def test_null_and_literal_unknown_language_give_two_rows(spark):
    rows = [repo(1, "a", language=None), repo(2, "b", language="Unknown"), repo(3, "c", language="Go")]
    got = sorted(tuple(r) for r in gold.language_distribution(_silver_repos(spark, rows)).collect())
    assert got == [("acme", "Go", 1), ("acme", "Unknown", 1), ("acme", "Unknown", 1)]


def test_selected_repository_without_commits_counts_zero(spark):
    repos = _silver_repos(spark, [repo(1, "busy"), repo(2, "idle")])
    commits = silver.silver_commits(silver.flatten_commits(frame(spark, "commits", [commit("busy", "s")])), repos)
    activity = gold.repo_activity(commits)
    assert [r.repo_name for r in activity.collect()] == ["busy"]
    pop = {r.repo_name: r.commit_count_30d for r in gold.popularity_vs_activity(repos, activity).collect()}
    assert pop == {"busy": 1, "idle": 0}


def test_new_then_returning_and_null_week_is_returning(spark):
    repos = _silver_repos(spark, [repo(1, "r")])
    rows = [commit("r", "a", "2026-05-04T10:00:00Z"), commit("r", "b", "2026-05-12T10:00:00Z"),
            commit("r", "c", "garbage")]
    commits = silver.silver_commits(silver.flatten_commits(frame(spark, "commits", rows)), repos)
    got = sorted(
        ((r.activity_week is None, r.activity_week, r.contributor_status)
         for r in gold.contributor_timeline(commits).collect()),
        key=lambda t: (t[0], t[1] or dt.datetime.min),
    )
    assert [s for *_, s in got] == ["new", "returning", "returning"]


def test_share_excludes_unattributed_commits(spark):
    repos = _silver_repos(spark, [repo(1, "r")])
    rows = [commit("r", "a"), commit("r", "b", login=None, account_id=None)]
    commits = silver.silver_commits(silver.flatten_commits(frame(spark, "commits", rows)), repos)
    conc = gold.contributor_concentration(commits).collect()
    assert [(r.contributor_rank, r.total_commits, r.repo_commit_total, r.contribution_share) for r in conc] == [
        (1, 1, 1, 1.0)
    ]
    assert gold.repo_activity(commits).collect()[0].commit_count_30d == 2


def test_behavior_equals_timeline_joined_with_concentration(spark, odd_dir):
    from activity_engine.plans.silver import silver_commit_rows

    commits = silver_commit_rows(spark, odd_dir).cache()
    joined = gold.contributor_timeline(commits).join(
        gold.contributor_concentration(commits).drop(), ["org", "repo_name", "author_login"], "left"
    ).select(*gold.BEHAVIOR_COLUMNS)
    behavior = gold.contributor_behavior(commits)
    assert joined.exceptAll(behavior).count() == 0
    assert behavior.exceptAll(joined).count() == 0
    commits.unpersist()


def test_duplicate_check_is_positive_before_dedup_and_zero_after(spark):
    repos = _silver_repos(spark, [repo(1, "r")])
    flat = silver.flatten_commits(frame(spark, "commits", [commit("r", "s"), commit("r", "s"), commit("r", "t")]))
    linked = silver.commits_with_repo_id(flat, repos)
    got = {r.stage: r.duplicate_keys for r in quality.duplicate_commit_keys(linked, silver.dedup_commits(linked)).collect()}
    assert got == {"before_dedup": 1, "silver": 0}


def test_empty_names_and_negative_limits_are_errors(spark):
    flat = silver.flatten_commits(frame(spark, "commits", [commit("r", "s")]))
    with pytest.raises(ValueError):
        silver.scope_repos(flat, [])
    with pytest.raises(ValueError):
        silver.top_recent_repos(silver.project_repos(frame(spark, "repos", [repo(1, "a")])), -1)
    assert silver.scope_repos(flat, None).count() == 1


def test_preview_keeps_presentation_order(spark):
    repos = _silver_repos(spark, [repo(i, f"r{i}", stars=i) for i in range(1, 30)])
    activity = gold.repo_activity(silver.silver_commits(silver.flatten_commits(
        frame(spark, "commits", [commit("r1", "a")])), repos))
    top = gold.preview(gold.popularity_vs_activity(repos, activity), "popularity_vs_activity", 5).collect()
    assert [r.stargazers_count for r in top] == [29, 28, 27, 26, 25]


def test_hot_key_dedup_keeps_one_exact_survivor(spark):
    # one commit key repeated thousands of times beside ordinary keys
    repos = _silver_repos(spark, [repo(1, "hot")])
    rows = [commit("hot", "same", message=f"m{i:05d}") for i in range(4000)]
    rows += [commit("hot", f"s{i}") for i in range(200)]
    flat = silver.flatten_commits(frame(spark, "commits", rows)).repartition(8)
    got = silver.silver_commits(flat, repos)
    assert got.count() == 201
    assert [r.message for r in got.filter("sha = 'same'").collect()] == ["m00000"]
