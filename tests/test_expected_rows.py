"""Hand-written rows for rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from records import DAY, commit, contributor, frame, repo

from activity_engine.functions import timestamps
from activity_engine.operators import acceptance, history, identities, landing, merge, people, silver
from activity_engine.plans import silver as silver_jobs


def test_timestamps(spark):
    texts = {
        "2026-05-15T10:00:00Z": "2026-05-15 10:00:00",
        "2026-05-15T10:00:00Z\n": None,
        "2026-05-15T10:00:00+19:00": "2026-05-14 15:00:00",
        "2026-05-15T10:00:00.5-05:30": "2026-05-15 15:30:00.5",
        "2026-02-30T10:00:00Z": None,
        "2026-05-15T10:00:00+5:00": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select("t", timestamps.parse_timestamp("t").cast("string").alias("ts")).collect()
    assert {r.t: r.ts for r in found} == texts


def test_last_microsecond_of_a_month(spark):
    df = spark.sql("SELECT timestamp'9999-11-30 23:59:59.999999' AS ts")
    assert str(df.select(timestamps.month_start("ts").cast("string")).first()[0]) == "9999-11-01 00:00:00"


@pytest.mark.parametrize("text", ["2026-05-15", "2026-02-30T00:00:00Z", ""])
def test_bad_parameters_are_errors(text):
    with pytest.raises(ValueError):
        timestamps.as_of_timestamp(text)


def test_late_snapshots_give_the_same_table(spark, tmp_path):
    days = [DAY - dt.timedelta(weeks=k) for k in (2, 1, 0)]
    rows = [commit("a", "s1", extract_date=d, message=f"seen {d}") for d in days] + [commit("a", "s2", extract_date=days[1])]
    flat = silver.flatten_commits(frame(spark, "commits", rows))
    tables = []
    for order in ([0, 1, 2], [2, 0, 1]):
        root = f"{tmp_path}/{order[0]}"
        for k in order:
            merge.merge_snapshots(flat, root, dates=[days[k]])
        assert merge.merge_snapshots(flat, root) == []
        tables.append(sorted(map(tuple, merge.read_table(spark, root).collect())))
    assert tables[0] == tables[1]
    first = tables[1][0]
    assert first[2] == "s1" and f"seen {days[0]}" in first and first[-3:] == (days[0], days[2], 3)


def test_snapshot_choice_takes_the_org_first(spark):
    at = "file:/land/org={}/extract_date={}/source=repos/page=001.json"
    files = spark.createDataFrame([(at.format("alpha", "2026-05-08"),), (at.format("beta", "2026-05-15"),)], "path string")
    assert landing.resolve_snapshot(files).first().org == "beta"
    with pytest.raises(FileNotFoundError, match="org=beta extract_date=2026-05-08"):
        landing.resolve_snapshot(files, extract_date="2026-05-08")


def test_identities_merge_through_chains(spark):
    rows = [
        commit("a", "s1", login="zoe", email=" One@x "), commit("a", "s2", login="amy", email="one@x"),
        commit("b", "s3", login="amy", email="two@x"), commit("b", "s4", login=None, account_id=None, email="two@x"),
        commit("b", "s4", login=None, account_id=None, email="two@x"), commit("b", None, login="amy", email=None),
        commit("b", "s5", login=None, account_id=None, email="alone@x"), commit("b", "s6", login="", email=" "),
    ]
    found = identities.merged_identities(silver.flatten_commits(frame(spark, "commits", rows)))
    assert sorted(map(tuple, found.collect())) == [
        ("email", "alone@x", "alone@x", 1), ("email", "one@x", "amy", 4), ("email", "two@x", "amy", 4),
        ("login", "amy", "amy", 4), ("login", "zoe", "amy", 4),
    ]


def test_listings_count_people_once(spark):
    rows = [contributor(r, "dev", 1) for r in ("x", "y")] + [contributor("x", "dev", 1, contributions=5), contributor("x", "other", 2)]
    found = history.contributor_growth(silver.project_contributors(frame(spark, "contributors", rows))).collect()
    assert {r.repo_name: r.contributors for r in found} == {"x": 2, "y": 1}


def test_bus_factor(spark):
    rows = [("o", "half", "a", 5), ("o", "half", "b", 3), ("o", "half", "c", 2), ("o", "even", "a", 1), ("o", "even", "b", 1), ("o", "even", "c", 1)]
    totals = spark.createDataFrame(rows, "org string, repo_name string, author_login string, total_commits long")
    found = people.bus_factor(totals).collect()
    assert sorted(tuple(r)[1:] for r in found) == [("even", 3, 3, 2), ("half", 3, 10, 1)]


def test_all_repositories_by_null_names(spark, small_dir):
    everything = spark.read.parquet(f"{small_dir}/commit_records.parquet").count()
    assert silver_jobs.scope_repos(spark, small_dir, None).count() == everything


def test_repository_changes(spark):
    first, second, third = (DAY - dt.timedelta(weeks=k) for k in (2, 1, 0))
    rows = [
        repo(1, "old", extract_date=first), repo(1, "new", extract_date=second, archived=None),
        repo(1, "new", extract_date=third, archived=True), repo(2, "brief", extract_date=second),
    ]
    found = history.repository_changes(silver.project_repos(frame(spark, "repos", rows)))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (1, second, "repo_name", "old", "new"), (1, third, "archived", "false", "true"),
        (2, second, "listed", None, None), (2, third, "unlisted", None, None),
    ]


def test_checked_load_accounts_for_every_row(spark, tmp_path):
    before = DAY - dt.timedelta(weeks=1)
    rows = [
        commit("a", "s1", "soon", extract_date=before), commit("a", "s1"), commit("a", "s1"),
        commit("a", ""), commit("a", None, None), commit("a", "s2", extract_date=before),
    ]
    found = acceptance.load_commits(frame(spark, "commits", rows), str(tmp_path))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(before, "a", 2, 0, 1, 0, 1), (DAY, "a", 4, 2, 0, 1, 1)]
    kept = spark.read.parquet(f"{tmp_path}/quarantine").filter("reason = 'unusable_date'").first()
    assert kept["commit"]["author"]["date"] == "soon"
