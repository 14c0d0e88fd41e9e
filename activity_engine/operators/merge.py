"""Incremental upsert of snapshots into a persistent commits table.

The table lives under a root folder:

* ``parts/extract_date=D/`` -- one row per key of snapshot D;
* ``merged/`` -- one small record per merged snapshot date, appended only
  after its part is completely written.

A run merges every snapshot date that is not recorded yet, in ascending order,
also one that lands late.  Nothing that is written is written again, so a merge
costs its own snapshot only.  A stop at any point loses nothing: an unrecorded
part is rewritten on the next run, and a recorded date is never merged again.

The parts are folded into one row per key when the table is read.  Folding does
not depend on the order in which they were merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.operators.common import ascending, first_per_key
from activity_engine.operators.silver import FLAT_COMMIT_COLUMNS

KEYS = ["org", "repo_name", "sha"]
VALUES = [c for c in FLAT_COMMIT_COLUMNS if c not in KEYS and c != "extract_date"]
TABLE_COLUMNS = KEYS + VALUES + ["first_extract_date", "last_extract_date", "snapshots_seen"]


def snapshot_rows(flat: DataFrame, extract_date: date) -> DataFrame:
    """One row per key of one snapshot: its smallest row, in table columns."""
    day = flat.filter(F.col("extract_date") == F.lit(extract_date))
    first = first_per_key(day, KEYS, ascending(VALUES))
    return first.select(
        *KEYS, *VALUES,
        F.col("extract_date").alias("first_extract_date"),
        F.col("extract_date").alias("last_extract_date"),
        F.lit(1).cast("long").alias("snapshots_seen"),
    )


def fold_parts(parts: DataFrame) -> DataFrame:
    """One row per key from the rows that snapshots gave it.

    The values are those of the earliest snapshot; the last date and the number
    of snapshots cover all.  One aggregate per key, partial before the shuffle.
    """
    folded = parts.groupBy(*KEYS).agg(
        F.min_by(F.struct(*VALUES), F.col("first_extract_date")).alias("v"),
        F.min("first_extract_date").alias("first_extract_date"),
        F.max("last_extract_date").alias("last_extract_date"),
        F.sum("snapshots_seen").cast("long").alias("snapshots_seen"),
    )
    return folded.select(*KEYS, *[F.col(f"v.{c}").alias(c) for c in VALUES],
                         "first_extract_date", "last_extract_date", "snapshots_seen")


def _merged_dates(spark: SparkSession, root: str) -> list[date]:
    try:
        rows = spark.read.parquet(f"{root}/merged").select("extract_date").collect()
    except AnalysisException:
        return []
    return sorted(r["extract_date"] for r in rows)


def _part_path(root: str, day: date) -> str:
    return f"{root}/parts/extract_date={day.isoformat()}"


def merge_snapshots(
    flat: DataFrame, root: str, max_snapshots: int | None = None, dates: Sequence[date] | None = None
) -> list[date]:
    """Merge the unmerged snapshot dates of ``flat`` into the table under ``root``, in ascending order.

    ``max_snapshots`` stops after that many merges (a planned stop).  Returns
    the dates merged by this call.  Only the list of snapshot dates is
    collected to the driver.
    """
    spark = flat.sparkSession
    root = root.rstrip("/")
    done = set(_merged_dates(spark, root))
    available = (
        dates if dates is not None else [r["extract_date"] for r in flat.select("extract_date").distinct().collect()]
    )
    todo = sorted(set(available) - done)[:max_snapshots]
    for day in todo:
        snapshot_rows(flat, day).write.mode("overwrite").parquet(_part_path(root, day))
        spark.createDataFrame([(day,)], "extract_date date").write.mode("append").parquet(f"{root}/merged")
    return todo


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The table as of all merged snapshots."""
    root = root.rstrip("/")
    done = _merged_dates(spark, root)
    if not done:
        raise FileNotFoundError(f"no snapshot has been merged under {root}")
    return fold_parts(spark.read.parquet(*[_part_path(root, day) for day in done])).select(*TABLE_COLUMNS)
