"""Cross-repository reports, against SQL on the given tables and on hand-written records."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same
from records import DAY, commit, frame, repo

from activity_engine.operators import history, overlap, reach, search, sessions, silver, totals
from activity_engine.plans import insights

BEFORE = DAY - dt.timedelta(weeks=1)


@pytest.mark.parametrize("name", ["author_sessions", "shared_history", "activity_totals", "activity_across_renames", "weekly_activity_series", "commit_search"])
def test_equals_sql(spark, small_dir, odd_dir, name):
    for folder in (small_dir, odd_dir):
        assert assert_same(getattr(insights, name)(spark, folder), folder, getattr(insights, f"{name.upper()}_SQL"))


def flat(spark, *rows):
    return silver.flatten_commits(frame(spark, "commits", list(rows)))


def test_sessions_run_past_midnight(spark):
    times = ["13T20:00", "13T22:00", "13T23:59", "14T01:59", "14T04:00", "16T00:00"]
    rows = [commit("a" if i % 2 else "b", f"s{i}", f"2026-05-{t}:00Z") for i, t in enumerate(times)]
    found = sessions.author_sessions(flat(spark, *rows, rows[0], commit("c", "s0", "2026-05-13T20:00:00Z"), commit("a", None))).collect()
    assert sorted((str(r.session_start)[8:16], str(r.session_end)[8:16], r.commit_count, r.repo_count) for r in found) == [
        ("13 20:00", "14 01:59", 4, 3), ("14 04:00", "14 04:00", 1, 1), ("16 00:00", "16 00:00", 1, 1)
    ]


def test_forks_share_their_past(spark):
    rows = [commit(r, f"s{i}") for r, shas in (("main", range(4)), ("fork", [0, 1, 9]), ("mirror", range(4)), ("own", [7])) for i in shas]
    found = overlap.shared_history(frame(spark, "commits", [*rows, rows[0], commit("own", ""), commit("main", "")])).collect()
    assert sorted((r.repo_a, r.repo_b, r.shared_commits, r.share_a, r.share_b) for r in found) == [
        ("fork", "main", 2, 2 / 3, 0.5), ("fork", "mirror", 2, 2 / 3, 0.5), ("main", "mirror", 4, 1.0, 1.0)
    ]


def test_authors_count_once_per_level(spark):
    repos = silver.silver_repositories(silver.project_repos(frame(spark, "repos", [repo(1, "a", language="Go"), repo(2, "b", language=None)])))
    rows = [commit("a", "s1"), commit("a", "s2", "2026-04-01T00:00:00Z"), commit("b", "s3"), commit("c", "s4", None, login=None, account_id=None)]
    found = totals.activity_totals(silver.silver_commits(flat(spark, *rows), repos), repos).collect()
    figures = {tuple(r)[:5]: tuple(r)[5:] for r in found}
    assert len(figures) == len(found)
    assert figures["all", None, None, None, "total"] == (4, 1)
    assert figures["language", "acme", "Unknown", None, "total"] == (2, 1)
    assert figures["repository", "acme", "Go", "a", "2026-04"] == (1, 1)
    assert figures["org", "acme", None, None, "undated"] == (1, 0)


def test_a_renamed_repository_keeps_its_commits(spark):
    versions = silver.repo_versions(silver.project_repos(frame(spark, "repos", [
        repo(1, "old", extract_date=BEFORE), repo(1, "new"), repo(2, "old")  # the old name is taken by another one
    ])))
    rows = [commit("old", "s1", extract_date=BEFORE), commit("new", "s1"), commit("new", "s2"), commit("old", "s3"), commit("never", "s4")]
    found = history.activity_across_renames(frame(spark, "commits", rows), versions).collect()
    assert sorted(tuple(r)[1:] for r in found if r.repo_id) == [(1, "new", 2, 2), (2, "old", 1, 1)]
    assert [tuple(r)[1:] for r in found if not r.repo_id] == [(None, "never", 1, 1)]


def test_weeks_without_commits_differ_from_weeks_not_collected(spark):
    pages = spark.createDataFrame([("acme", d, "commits", "r") for d in (DAY, dt.date(2026, 3, 2))], "org string, extract_date date, source string, repo string")
    versions = silver.repo_versions(silver.project_repos(frame(spark, "repos", [repo(1, "r", stars=5, extract_date=BEFORE), repo(1, "r", stars=9)])))
    found = history.weekly_activity_series(pages, flat(spark, commit("r", "s1"), commit("r", "s2", "2020-01-01T00:00:00Z")), versions)
    weeks = {str(r.activity_week)[5:10]: (r.commit_count, r.complete, r.stargazers_count) for r in found.collect()}
    assert len(weeks) == 16 and min(weeks) == "01-26"
    assert weeks["03-09"] == (0, False, None)
    assert weeks["02-02"] == (0, True, None)
    assert weeks["05-04"] == (0, True, 5)
    assert weeks["05-11"] == (1, False, 9)


def test_messages_are_found_and_replaced(spark, tmp_path):
    root = str(tmp_path)
    first = [commit("r", "s1", message="Fix memory leak, memory!"), commit("r", "s2", message="zzz leak"), commit("r", "s3", message=None), commit("r", None, message="leak")]
    assert search.add_messages(flat(spark, *first), root) == 2
    more = [commit("r", "s2", message="another text"), commit("x", "s1", message="later copy"), commit("x", "s4", message="LEAK"), commit("x", "s5", message="...")]
    assert search.add_messages(flat(spark, *more), root) == 3
    assert search.add_messages(flat(spark, *more, *first), root) == 0
    found = search.search_messages(spark, root, ["Leak", "memory leak", "zzz", "?"], 5).orderBy("query", "rank").collect()
    assert [(r.query, r.rank, r.sha) for r in found] == [("Leak", 1, "s4"), ("Leak", 2, "s1"), ("memory leak", 1, "s1"), ("memory leak", 2, "s4")]


def test_only_smaller_messages_replace_and_words_stand_without_shas(spark, tmp_path):
    root = str(tmp_path)
    assert [search.add_messages(flat(spark, commit("r", "s1", message=m)), root) for m in ("cherry", "apple", "banana", "aa aa")] == [1, 1, 0, 1]
    found = search.search_messages(spark, root, ["cherry", "apple", "banana", "aa"]).collect()
    assert [(r.query, r.rank, r.sha) for r in found] == [("aa", 1, "s1")]
    assert "sha" not in spark.read.parquet(f"{root}/words").columns


def test_reach_is_close_to_the_exact_count(spark, tmp_path):
    monday = dt.datetime(2026, 1, 5)
    rows = [("o", f"dev{(i * 37 + w * 200) % 3000}", monday + dt.timedelta(weeks=w)) for w in (0, 1, 2, 5, 13) for i in range(1000)]
    rows += [("p", "dev1", monday), ("p", "dev1", monday + dt.timedelta(weeks=3)), ("p", "dev1", None)]
    timeline = spark.createDataFrame(rows, "org string, author_login string, activity_week timestamp")
    reach.summarise_weeks(timeline.filter("activity_week < '2026-03-01'"), str(tmp_path))
    reach.summarise_weeks(timeline.filter("activity_week >= '2026-03-01'"), str(tmp_path))
    found = reach.author_reach(spark, str(tmp_path)).collect()
    assert len(found) == 7
    for r in found:
        for n in (1, 4, 13):
            since = r.activity_week - dt.timedelta(weeks=n)
            exact = len({a for o, a, w in rows if o == r.org and w and since < w <= r.activity_week})
            assert abs(r[f"authors_{n}w"] - exact) <= max(1, 0.05 * exact)


def test_reach_of_the_given_tables(spark, odd_dir):
    assert insights.author_reach(spark, odd_dir).filter("authors_1w <= authors_13w + 1").count() > 0
