"""Structured Streaming over landed commit records.

Both streams keep their per-key state in the streaming state store and emit,
in ``update`` mode, the keys each micro-batch changed.  The sink appends
those rows to a change log, one folder per batch id (overwritten when a batch
is replayed after a restart, so a replay never duplicates); the result table
is the latest row of every key.  Nothing is dropped for lateness: late and
old commits update their own keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from activity_engine.functions.timestamps import activity_period
from activity_engine.operators.common import first_per_key

_BATCH = "batch_id"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_landed_commits(flat: DataFrame) -> DataFrame:
    """Streaming dedup per (org, repo_name, sha).

    Keeps the earliest extract date holding the key and, from that date's
    rows, the smallest (commit_timestamp, author_login), nulls last.  ``min``
    over an ordered struct is order-independent, so pages may arrive in any
    order and a replayed batch changes nothing.
    """
    best = F.min(
        F.struct(
            F.col("extract_date").alias("d"),
            F.col("commit_timestamp").isNull().alias("tn"),
            F.col("commit_timestamp").alias("t"),
            F.col("author_login").isNull().alias("ln"),
            F.col("author_login").alias("l"),
        )
    )
    return flat.groupBy("org", "repo_name", "sha").agg(best.alias("b")).select(
        "org", "repo_name", "sha",
        F.col("b.d").alias("first_extract_date"),
        F.col("b.t").alias("commit_timestamp"),
        F.col("b.l").alias("author_login"),
    )


def weekly_distinct_commits(flat: DataFrame) -> DataFrame:
    """Streaming count of distinct shas per (org, repo_name, week).

    Commits are deduplicated per (org, repo, week, sha) first, so a commit
    landed again later counts once; null timestamps form a null week.
    """
    weekly = flat.withColumn("activity_week", activity_period("commit_timestamp", "week"))
    distinct = weekly.select("org", "repo_name", "activity_week", "sha").dropDuplicates(
        ["org", "repo_name", "activity_week", "sha"]
    )
    return distinct.groupBy("org", "repo_name", "activity_week").agg(F.count("sha").alias("commit_count"))


def change_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows under its batch id.

    The batch folder is overwritten, so replaying a batch after a failure
    writes the same rows once.
    """
    target = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/{_BATCH}={batch_id}")

    return write


def start(
    updates: DataFrame,
    log_path: str,
    checkpoint: str,
    trigger_available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start writing a streaming aggregate's updates to a change log.

    ``state_partitions`` sets the number of state-store partitions of a new
    checkpoint (a restarted query keeps the number it was created with);
    by default it is the session's ``spark.sql.shuffle.partitions``.  The
    query copies the session settings when it starts, so the session's own
    value is restored right after.
    """
    spark = updates.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(change_log_writer(log_path))
        .option("checkpointLocation", checkpoint)
    )
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def current_table(spark: SparkSession, log_path: str, keys: Sequence[str]) -> DataFrame:
    """Latest row of every key in a change log (the result table)."""
    log = spark.read.parquet(log_path)
    latest = first_per_key(log, list(keys), [F.col(_BATCH).desc()])
    return latest.drop(_BATCH)


def write_current_table(spark: SparkSession, log_path: str, keys: Sequence[str], table_path: str) -> DataFrame:
    """Compact a change log into its result table at ``table_path`` and read it back.

    The compaction is an ordered dedup per key (partial WindowGroupLimit
    before the shuffle) and may run at any time; rerunning it gives the same
    table.
    """
    current_table(spark, log_path, keys).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)
