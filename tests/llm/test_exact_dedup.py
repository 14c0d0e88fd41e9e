"""Exact deduplication against plain grouping."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from oracle import assert_same

from activity_engine.llm import exact_dedup


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (i, max(g), len(g), i == max(g), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows
        for g in [groups[t or ""]]
    )


def test_frequent_and_rare_texts(documents):
    # one text with a third of the rows, many pairs, single rows, null beside empty
    rows = [(i, "very common") for i in range(700)] + [(700 + i, f"pair {i // 2}") for i in range(600)]
    rows += [(1300 + i, f"single {i} é") for i in range(800)] + [(5000, None), (5001, ""), (5002, "x" * 200_000)]
    found = exact_dedup.exact_duplicates(documents(rows))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_kept_documents_keep_their_columns(documents):
    docs = documents([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "")]).selectExpr("*", "1 AS digest", "2 AS keep_id")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5]


def test_rows_go_by_id_and_text(documents):
    docs = documents([(1, "a"), (2, "a"), (1, "only here"), (7, "c"), (7, "c"), (7, "c"), (None, "d"), (None, "d"), (None, "a")])
    kept = exact_dedup.drop_exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [("1", "only here"), ("2", "a"), ("7", "c"), ("None", "d")]


def test_empty_table_and_missing_ids(documents):
    assert exact_dedup.exact_duplicates(documents([])).count() == 0
    found = exact_dedup.exact_duplicates(documents([(None, "a"), (None, "a"), (None, "b"), (3, "b")]))
    assert sorted((str(r.doc_id), str(r.keep_id), r.kept) for r in found.collect()) == [
        ("3", "3", True), ("None", "3", False), ("None", "None", True), ("None", "None", True),
    ]


def test_matches_sql(spark, odd_dir):
    assert_same(exact_dedup.exact_dedup(spark, odd_dir), odd_dir, exact_dedup.EXACT_DEDUP_SQL)
