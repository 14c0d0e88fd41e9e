"""Commit totals at every level of a drill-down report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_engine.functions.timestamps import utc_date

# What each level groups by.
LEVELS = {
    "all": [],
    "org": ["org"],
    "language": ["org", "language"],
    "repository": ["org", "language", "repo_name"],
}
DIMENSIONS = ["org", "language", "repo_name", "period"]


def activity_totals(commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Commits and different authors per level, and there per month, undated and in total.

    ``commits`` and ``repos`` are silver tables.  A commit's language is that
    of its selected repository, else ``Unknown``.  Authors count once in every
    row, so they do not add up over months or repositories.

    Commits are first counted per repository, month and author; only those
    counts are spread over the levels.
    """
    languages = repos.select("org", "repo_id", "language")
    month = F.coalesce(F.date_format(utc_date("commit_timestamp"), "yyyy-MM"), F.lit("undated"))
    counts = (
        commits.groupBy("org", "repo_id", "repo_name", month.alias("period"), "author_login")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(languages, ["org", "repo_id"], "left")
        .withColumn("language", F.coalesce("language", F.lit("Unknown")))
    )
    sets = [[F.col(c) for c in [*columns, *period]] for columns in LEVELS.values() for period in ([], ["period"])]
    depth = len(DIMENSIONS) - 1 - sum(F.grouping(c).cast("int") for c in DIMENSIONS[:-1])
    level = F.element_at(F.array(*map(F.lit, LEVELS)), depth + 1)
    period = F.when(F.grouping("period") == 1, "total").otherwise(F.col("period"))
    totals = counts.groupingSets(sets, *DIMENSIONS).agg(
        level.alias("level"), period.alias("shown"), F.sum("n").alias("commit_count"), F.count_distinct("author_login").alias("author_count")
    )
    return totals.select("level", *DIMENSIONS[:-1], F.col("shown").alias("period"), "commit_count", "author_count")
