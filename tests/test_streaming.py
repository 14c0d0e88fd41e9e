"""Streams survive a stop between writing a batch and recording it."""

from __future__ import annotations

from pathlib import Path

from records import commit, frame

from activity_engine.operators.silver import flatten_commits
from activity_engine.sources.tables import record_schema
from activity_engine.streaming import commits as streaming


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    source, log, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "log", "checkpoint"))

    def arrive(rows):
        if rows:
            frame(spark, "commits", rows).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(record_schema("commits")).parquet(source)
        query = streaming.start(streaming.weekly_distinct_commits(flatten_commits(stream)), log, checkpoint, state_partitions=2)
        query.awaitTermination()
        table = streaming.current_table(spark, log, ["org", "repo_name", "activity_week"]).collect()
        return {r.repo_name: r.commit_count for r in table}, [p["batchId"] for p in query.recentProgress if p["numInputRows"]]

    assert arrive([commit("a", "s1"), commit("a", "s1"), commit("b", "s1")])[0] == {"a": 1, "b": 1}
    counts, batches = arrive([commit("a", "s2"), commit("a", "s1")])
    assert counts == {"a": 2, "b": 1}
    # without its entry the batch counts as unfinished, so the next start runs it again
    for entry in (f"{batches[-1]}", f".{batches[-1]}.crc"):
        (Path(checkpoint) / "commits" / entry).unlink(missing_ok=True)
    assert arrive([]) == (counts, batches[-1:])
