"""Helpers for the corpus operator tests; the session comes from the folder above."""

from __future__ import annotations

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Make a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", None) for r in rows]
        return spark.createDataFrame(full, DOC_SCHEMA)

    return make


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
