"""Landing: numbering, paths, page scans, snapshot choice, writers and round trips."""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid

import pytest
from records import DAY, commit, frame, repo

from activity_engine.operators import landing, merge, silver


def test_path_partitions_decode_and_keep_text(spark):
    files = spark.createDataFrame(
        [
            ("file:/l/org=acme/extract_date=2026-05-15/source=commits/repo=007/page=003.json", 10),
            ("file:/l/org=acme/extract_date=2026-05-15/source=commits/repo=a%20b+c/page=1.json", 10),
            ("file:/l/org=acme/extract_date=2026-02-30/source=repos/_SUCCESS", 0),
            ("file:/l/org=acme/notes.txt", 5),
        ],
        "path string, size_bytes long",
    )
    got = {r.path.rsplit("/", 2)[-2]: r for r in landing.path_partitions(files).collect()}
    assert got["repo=007"].repo == "007" and got["repo=007"].page == 3
    assert got["repo=a%20b+c"].repo == "a b+c" and got["repo=a%20b+c"].page == 1
    assert got["source=repos"].extract_date is None and got["source=repos"].page is None
    assert got["org=acme"].source is None and got["org=acme"].file_name == "notes.txt"


def test_page_files_keep_only_pages_of_known_sources(spark):
    base = "file:/l/org=o/extract_date=2026-05-15"
    files = spark.createDataFrame(
        [
            (f"{base}/source=repos/page=001.json", 10),
            (f"{base}/source=repos/page=002.json", 0),
            (f"{base}/source=commits/page=001.json", 10),
            (f"{base}/source=commits/repo=r/part-00000-x.c000.txt", 10),
            (f"{base}/source=issues/repo=r/page=001.json", 10),
            (f"{base}/source=contributors/repo=r/notes.txt", 10),
        ],
        "path string, size_bytes long",
    )
    got = sorted((r.source, r.repo) for r in landing.page_files(files).collect())
    assert got == [("commits", "r"), ("repos", None)]


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_resolve_snapshot_defaults_and_errors(spark):
    files = spark.createDataFrame(
        [
            ("file:/l/org=alpha/extract_date=2026-05-15/source=repos/page=001.json", 300),
            ("file:/l/org=beta/extract_date=2026-05-08/source=repos/page=001.json", 300),
            ("file:/l/org=beta/extract_date=2026-05-15/source=repos/page=001.json", 2),
        ],
        "path string, size_bytes long",
    )
    assert tuple(landing.resolve_snapshot(files).collect()[0]) == ("beta", DAY)
    assert tuple(landing.resolve_snapshot(files, "alpha").collect()[0]) == ("alpha", DAY)
    got = landing.resolve_snapshot(files, "beta", "2026-05-08").collect()[0]
    assert got.extract_date == dt.date(2026, 5, 8)
    with pytest.raises(FileNotFoundError, match="gamma"):
        landing.resolve_snapshot(files, "gamma")
    with pytest.raises(FileNotFoundError, match="2026-01-01"):
        landing.resolve_snapshot(files, "beta", "2026-01-01")


def test_incremental_merge_resumes_and_rerun_changes_nothing(spark, tmp_path):
    rows = [
        commit("r", "s1", extract_date=dt.date(2026, 5, 1), message="first"),
        commit("r", "s1", extract_date=dt.date(2026, 5, 8), message="later copy"),
        commit("r", "s2", extract_date=dt.date(2026, 5, 8)),
        commit("r", "s1", extract_date=dt.date(2026, 5, 15), message="again"),
    ]
    flat = silver.flatten_commits(frame(spark, "commits", rows))
    root = str(tmp_path / "table")
    assert merge.merge_snapshots(flat, root, max_snapshots=1) == [dt.date(2026, 5, 1)]
    assert merge.merge_snapshots(flat, root) == [dt.date(2026, 5, 8), dt.date(2026, 5, 15)]
    before = sorted(tuple(r) for r in merge.read_table(spark, root).collect())
    assert merge.merge_snapshots(flat, root) == []
    after = sorted(tuple(r) for r in merge.read_table(spark, root).collect())
    assert before == after
    s1 = [r for r in merge.read_table(spark, root).collect() if r.sha == "s1"][0]
    assert (s1.message, s1.first_extract_date, s1.last_extract_date, s1.snapshots_seen) == (
        "first", dt.date(2026, 5, 1), dt.date(2026, 5, 15), 3
    )


def test_explicit_since_wins_over_the_window(spark):
    rows = [commit("r", "a", "2026-05-01T00:00:00Z"), commit("r", "b", "2026-03-01T00:00:00Z")]
    flat = silver.flatten_commits(frame(spark, "commits", rows))
    kept = silver.commits_since(flat, "2026-05-15T00:00:00Z", 1, since="2026-02-01T00:00:00Z")
    assert kept.count() == 2


_PARTS = ["org", "extract_date", "source", "repo"]


def _built_pages(spark, *rows):
    rows = [("acme", DAY, "commits", *row) for row in rows]
    return spark.createDataFrame(rows, "org string, extract_date date, source string, repo string, page int, value string")
