"""Declared schemas of the landed records.

Landed pages are read with these schemas, never inferred: inference needs an
extra pass over the data, cannot resolve a field that is absent from every
record, and types an always-null struct as a string.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Payload fields of one repository record on a repository page.
REPO_PAYLOAD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("stargazers_count", T.LongType()),
        T.StructField("forks_count", T.LongType()),
        T.StructField("open_issues_count", T.LongType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("disabled", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("pushed_at", T.StringType()),
    ]
)

GIT_IDENTITY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

# Payload fields of one commit record on a commit page.  ``author`` is the
# linked account and is null when the commit has none.
COMMIT_PAYLOAD = T.StructType(
    [
        T.StructField("sha", T.StringType()),
        T.StructField(
            "commit",
            T.StructType(
                [
                    T.StructField("author", GIT_IDENTITY),
                    T.StructField("message", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "author",
            T.StructType(
                [
                    T.StructField("login", T.StringType()),
                    T.StructField("id", T.LongType()),
                ]
            ),
        ),
    ]
)

# Payload fields of one contributor record: accounts carry login and id,
# anonymous records carry name instead.
CONTRIBUTOR_PAYLOAD = T.StructType(
    [
        T.StructField("login", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("contributions", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

PAYLOADS = {
    "repos": REPO_PAYLOAD,
    "commits": COMMIT_PAYLOAD,
    "contributors": CONTRIBUTOR_PAYLOAD,
}

# Sources whose pages sit under a repo= folder.
PER_REPO_SOURCES = ("commits", "contributors")

# Record table holding each source's rows.
RECORD_TABLES = {
    "repos": "repo_records",
    "commits": "commit_records",
    "contributors": "contributor_records",
}


def payload_fields(source: str) -> list[str]:
    """Names of the payload fields of a source, in declared order."""
    return [f.name for f in PAYLOADS[source].fields]
