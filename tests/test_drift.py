"""Fields of payloads that appear, vanish or change type.  The payloads are made up for the test."""

from __future__ import annotations

import datetime as dt

from activity_engine.operators.drift import schema_drift

SCHEMA = "source string, org string, extract_date date, payload string"


def test_changes_between_snapshots(spark):
    day = lambda n: dt.date(2026, 5, n)
    rows = [
        ("repos", "o", day(1), '{"id": 1, "a": {"b": null, "c": []}, "gone": true}'),
        ("repos", "o", day(1), '{"id": 2, "Id": "x"}'),
        ("repos", "o", day(2), '{"id": 1e400, "a": {"b": {}, "c": [{"d": 1}]}, "Id": "y", "gone": null}'),
        ("repos", "o", day(2), '{"id": "3"}'),
        ("repos", "o", day(4), None),
        ("repos", "o", day(5), '{"id": 7}'),
        ("repos", None, day(1), '{"x": 1}'),
        ("repos", None, day(3), '{"x": 1, "y": false}'),
        ("commits", "o", day(9), '{"first": 1}'),
        ("commits", "o", None, '{"undated": 1}'),
    ]
    found = schema_drift(spark.createDataFrame(rows * 2, SCHEMA).repartition(4)).collect()
    assert sorted(((r.org or "", r.extract_date.day, r.field, r.old_type, r.new_type) for r in found), key=str) == sorted(
        [
            ("o", 2, "id", "number", "number|string"), ("o", 2, "a.b", None, "object"), ("o", 2, "gone", "boolean", None),
            ("o", 4, "id", "number|string", None), ("o", 4, "a", "object", None), ("o", 4, "a.b", "object", None),
            ("o", 4, "a.c", "array", None), ("o", 4, "Id", "string", None), ("o", 5, "id", None, "number"), ("", 3, "y", None, "boolean"),
        ],
        key=str,
    )
    assert schema_drift(spark.createDataFrame([], SCHEMA)).count() == 0
