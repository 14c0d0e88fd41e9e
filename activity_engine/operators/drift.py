"""Changes in the shape of a service's payloads from one snapshot to the next."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array"}


def typed_fields(payload: dict, prefix: str = "") -> Iterator[tuple[str, str]]:
    """Dotted path and JSON type of every value that is not null; arrays are not entered."""
    for name, value in payload.items():
        if value is not None:
            yield prefix + name, JSON_TYPES[type(value)]
            if isinstance(value, dict):
                yield from typed_fields(value, f"{prefix}{name}.")


def payload_fields_seen(payloads: DataFrame) -> DataFrame:
    """``(source, org, extract_date, field, type)``, each once; ``field`` is null in one row per snapshot.

    Tasks send on what is new in a batch of payloads, not a row per payload.
    """
    keys = ["source", "org", "extract_date"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {}  # in order of appearance
            for *key, payload in zip(*(batch[c].to_pylist() for c in [*keys, "payload"]), strict=True):
                seen[(*key, None, None)] = None
                # long numbers need no conversion to be told from texts
                for field in typed_fields(json.loads(payload or "{}", parse_int=float)):
                    seen[(*key, *field)] = None
            if seen:
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*seen, strict=True), kinds, strict=True)], [*keys, "field", "type"]
                )

    kinds = [pa.string(), pa.string(), pa.date32(), pa.string(), pa.string()]
    rows = payloads.filter("extract_date IS NOT NULL").select("source", "org", F.col("extract_date").cast("date").alias("extract_date"), "payload")
    return rows.mapInArrow(find, "source string, org string, extract_date date, field string, type string").distinct()


def schema_drift(payloads: DataFrame) -> DataFrame:
    """Fields that appeared, vanished or changed type since the snapshot before.

    ``payloads`` has ``source``, ``org``, ``extract_date`` and the JSON object
    ``payload``; no list of fields is needed.  Returns these three with
    ``field`` (names from the top level down, joined by dots), ``old_type`` and
    ``new_type``, null where the field is absent or always null.  Several types
    in one snapshot are joined by ``|``.  Rows without a date belong to none.  A source's first snapshot has nothing
    to differ from.  A null payload has no fields; text that is not JSON is an
    error.
    """
    of = ["source", "org"]
    seen = payload_fields_seen(payloads).groupBy(*of, "extract_date", "field")
    seen = seen.agg(F.array_join(F.array_sort(F.collect_set("type")), "|").alias("type"))
    # every field beside all snapshots of its source, numbered in order; there are few of either
    number = F.dense_rank().over(Window.partitionBy(*of).orderBy("extract_date"))
    dates = F.sort_array(F.collect_set("extract_date").over(Window.partitionBy(*of)))
    numbered = seen.withColumn("number", number).withColumn("dates", dates).filter("field IS NOT NULL")
    now = numbered.select(*of, "dates", "field", "number", F.lit(None).cast("string").alias("old_type"), F.col("type").alias("new_type"))
    later = numbered.select(
        *of, "dates", "field", (F.col("number") + 1).alias("number"), F.col("type").alias("old_type"), F.lit(None).cast("string").alias("new_type")
    )
    both = now.unionByName(later).groupBy(*of, "dates", "field", "number").agg(F.max("old_type").alias("old_type"), F.max("new_type").alias("new_type"))
    changed = both.filter((F.col("number") > 1) & (F.col("number") <= F.size("dates")) & ~F.col("old_type").eqNullSafe(F.col("new_type")))
    return changed.select(*of, F.get("dates", F.col("number") - 1).alias("extract_date"), "field", "old_type", "new_type")
