"""Work sessions: runs of an author's commits without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions.timestamps import utc_date
from activity_engine.session import stored

EVENT = ["author_login", "commit_timestamp", "sha"]


def author_sessions(flat: DataFrame, gap_minutes: int = 120) -> DataFrame:
    """One row per author and session: start, end, different commits and repositories.

    A commit at most ``gap_minutes`` after the author's previous one continues
    the session, in whatever repository it is.  Commits without author, sha or
    timestamp are left out.

    Breaks are looked for day by day, and only one row per author and day
    tells the next day where the last session stands, so that a bot with a
    large share of all commits is spread over its days.
    """
    rows = flat.select(*EVENT, "org", "repo_name").dropna(subset=EVENT).distinct()
    rows = rows.withColumn("day", utc_date("commit_timestamp"))
    author = Window.partitionBy("author_login").orderBy("day")
    until = rows.groupBy("author_login", "day").agg(F.max("commit_timestamp").alias("last"))
    until = until.withColumn("before", F.lag("last").over(author)).drop("last")

    in_day = Window.partitionBy("author_login", "day").orderBy("commit_timestamp")
    previous = F.coalesce(F.lag("commit_timestamp").over(in_day), "before")
    rested = F.unix_micros("commit_timestamp") - F.unix_micros(previous) > gap_minutes * 60_000_000
    marked = rows.join(until, ["author_login", "day"]).withColumn("begins", F.coalesce(rested, F.lit(True)))
    # the latest beginning so far, commits of the same instant included
    started = F.max(F.when(F.col("begins"), F.col("commit_timestamp"))).over(in_day)
    marked = stored(marked.withColumn("started", started).drop("before", "begins"), "sessions-by-day")

    earlier = F.last("started", ignorenulls=True).over(author.rowsBetween(Window.unboundedPreceding, -1))
    carried = marked.groupBy("author_login", "day").agg(F.max("started").alias("started"))
    carried = carried.select("author_login", "day", earlier.alias("carried"))
    return (
        marked.join(carried, ["author_login", "day"])
        .groupBy("author_login", F.coalesce("started", "carried").alias("session_start"))
        .agg(
            F.max("commit_timestamp").alias("session_end"),
            F.count_distinct("sha").alias("commit_count"),
            F.count_distinct("org", "repo_name").alias("repo_count"),
        )
    )
