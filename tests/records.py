"""Small hand-built record frames in the landed shapes, for edge-case tests.

All names, logins and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from activity_engine.sources.tables import record_schema

DAY = dt.date(2026, 5, 15)


def repo(
    id, name, pushed_at="2026-05-14T10:00:00Z", *, org="acme", extract_date=DAY, language="Python",
    archived=False, disabled=False, stars=10, forks=1, issues=0, source_file=None,
    created_at="2020-01-01T00:00:00Z", updated_at="2026-05-14T10:00:00Z", full_name=None,
):
    src = source_file or f"file:/land/org={org}/extract_date={extract_date}/source=repos/page=001.json"
    return (src, org, extract_date, id, name, full_name or f"{org}/{name}", language, stars, forks, issues,
            archived, disabled, created_at, updated_at, pushed_at)


def commit(
    repo, sha, date="2026-05-14T10:00:00Z", *, login="dev-a", account_id=1, org="acme", extract_date=DAY,
    name="Dev A", email="dev-a@example.com", message="change", source_file=None,
):
    src = source_file or f"file:/land/org={org}/extract_date={extract_date}/source=commits/repo={repo}/page=001.json"
    account = None if login is None and account_id is None else (login, account_id)
    return (src, org, extract_date, repo, sha, ((name, email, date), message), account)


def contributor(
    repo, login=None, id=None, name=None, contributions=1, type="User", *, org="acme", extract_date=DAY,
    source_file=None,
):
    src = source_file or (
        f"file:/land/org={org}/extract_date={extract_date}/source=contributors/repo={repo}/page=001.json"
    )
    return (src, org, extract_date, repo, login, id, name, contributions, type)


def frame(spark: SparkSession, source: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, record_schema(source))
