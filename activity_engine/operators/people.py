"""Who the commits come from: bots, identities, retention and dependence on few people."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions.timestamps import activity_period

AUTOMATION_IDENTITIES = ("Release Automation",)


def bot_share(
    commits: DataFrame, contributors: DataFrame, identities: Sequence[str] = AUTOMATION_IDENTITIES
) -> DataFrame:
    """Commits per repository and week, and the share made by bots.

    A commit is a bot's if any record of ``contributors`` (``login``, ``type``)
    calls its account a ``Bot``, or if its git name, without surrounding
    spaces, is one of ``identities``.
    """
    bots = contributors.filter("type = 'Bot' AND login IS NOT NULL").select(F.col("login").alias("author_login")).distinct()
    by_bot = F.coalesce("is_bot", F.lit(False)) | F.coalesce(
        F.trim("commit_author_name").isin(list(identities)), F.lit(False)
    )
    return (
        commits.select("org", "repo_name", "author_login", "commit_author_name", "commit_timestamp")
        .join(bots.withColumn("is_bot", F.lit(True)), "author_login", "left")
        .groupBy("org", "repo_name", activity_period("commit_timestamp", "week").alias("activity_week"))
        .agg(F.count(F.lit(1)).alias("commit_count"), F.count_if(by_bot).alias("bot_commits"))
        .withColumn("bot_share", F.col("bot_commits") / F.col("commit_count"))
    )


def commit_identity_links(flat: DataFrame) -> DataFrame:
    """Git emails and the accounts they commit under, with the number of different commits."""
    named = flat.select(F.lower(F.trim("commit_author_email")).alias("email"), "author_login", "sha")
    return (
        named.filter("email != '' AND author_login != ''")
        .distinct()
        .groupBy("email", "author_login")
        .agg(F.count("sha").alias("commit_count"))
    )


def author_retention(timeline: DataFrame) -> DataFrame:
    """Of the authors who were new in a week, how many commit again how many weeks later."""
    weeks = F.floor((F.unix_micros("activity_week") - F.unix_micros("first_active_week")) / (7 * 86_400_000_000))
    cohort = ["org", "repo_name", "cohort_week"]
    active = (
        timeline.filter("activity_week IS NOT NULL")
        .groupBy("org", "repo_name", F.col("first_active_week").alias("cohort_week"), weeks.cast("int").alias("weeks_since"))
        .agg(F.count(F.lit(1)).alias("active_authors"))
    )
    # every author of a cohort is active in its first week
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_authors"))).over(Window.partitionBy(*cohort))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("active_authors") / F.col("cohort_size"))


def bus_factor(totals: DataFrame, share: float = 0.5) -> DataFrame:
    """Smallest number of authors with ``share`` of a repository's attributed commits.

    ``totals`` has ``total_commits`` per author.  Authors with equal totals are
    counted together, so the running sum covers different totals, not authors.
    """
    repo = ["org", "repo_name"]
    most_first = Window.partitionBy(*repo).orderBy(F.desc("total_commits"))
    earlier = most_first.rowsBetween(Window.unboundedPreceding, -1)
    held = F.col("level_authors") * F.col("total_commits")
    whole = Window.partitionBy(*repo)
    levels = (
        totals.groupBy(*repo, "total_commits")
        .agg(F.count(F.lit(1)).alias("level_authors"))
        .withColumn("authors", F.sum("level_authors").over(whole))
        .withColumn("repo_commit_total", F.sum(held).over(whole))
        .withColumn("authors_before", F.coalesce(F.sum("level_authors").over(earlier), F.lit(0)))
        .withColumn("missing", F.col("repo_commit_total") * share - F.coalesce(F.sum(held).over(earlier), F.lit(0)))
    )
    needed = F.greatest(F.lit(1), F.ceil(F.col("missing") / F.col("total_commits")))
    return levels.filter((F.col("missing") <= held) & ((F.col("missing") > 0) | (F.col("authors_before") == 0))).select(
        *repo, "authors", "repo_commit_total", (F.col("authors_before") + needed).cast("long").alias("bus_factor")
    )
