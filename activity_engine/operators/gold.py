"""Gold layer: activity counts, trends, languages and author concentration.

Every grouped result is a count with a partial (map-side) aggregate before
the shuffle, so a repository holding a large share of all commits is reduced
to one row per map task and key before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions.contributors import contributor_status
from activity_engine.functions.timestamps import activity_period
from activity_engine.operators.common import lookup, top_per_group
from activity_engine.operators.numbering import number_rows
from activity_engine.operators.silver import attributed_commits, commits_since
from activity_engine.session import ensure_checkpoint_dir

TIMELINE_COLUMNS = [
    "org", "repo_name", "author_login", "activity_week", "weekly_commit_count",
    "first_active_week", "contributor_status",
]
CONCENTRATION_COLUMNS = [
    "org", "repo_name", "author_login", "total_commits", "contributor_rank",
    "repo_commit_total", "contribution_share",
]
BEHAVIOR_COLUMNS = TIMELINE_COLUMNS + [
    "contributor_rank", "total_commits", "repo_commit_total", "contribution_share",
]


def repo_activity(commits: DataFrame) -> DataFrame:
    """Commits per repository, unattributed ones included.

    ``commit_count_30d`` keeps its historical name: no time window is applied
    here (the landing window already bounds the commits).
    """
    return commits.groupBy("org", "repo_name").agg(F.count(F.lit(1)).alias("commit_count_30d"))


def _period_counts(commits: DataFrame, unit: str, name: str) -> DataFrame:
    return (
        commits.withColumn(name, activity_period("commit_timestamp", unit))
        .groupBy("org", "repo_name", name)
        .agg(F.count(F.lit(1)).alias("commit_count"))
    )


def weekly_trends(commits: DataFrame) -> DataFrame:
    """Commits per repository and Monday-start UTC week; null times form a null week."""
    return _period_counts(commits, "week", "activity_week")


def monthly_trends(commits: DataFrame) -> DataFrame:
    """Commits per repository and UTC calendar month; null times form a null month."""
    return _period_counts(commits, "month", "activity_month")


def language_distribution(repos: DataFrame) -> DataFrame:
    """Repositories per language and org.

    A null language is its own group and is shown as ``Unknown`` only after
    grouping, so a literal ``Unknown`` language gives a second such row.
    """
    return (
        repos.groupBy("org", "language")
        .agg(F.count(F.lit(1)).alias("repository_count"))
        .select("org", F.coalesce("language", F.lit("Unknown")).alias("language"), "repository_count")
    )


def contributor_counts(contributors: DataFrame) -> DataFrame:
    """Contributor rows per repository listing, anonymous ones included."""
    return contributors.groupBy("org", "repo_name", "snapshot_date").agg(
        F.count(F.lit(1)).alias("contributor_count_snapshot")
    )


def popularity_vs_activity(repos: DataFrame, activity: DataFrame) -> DataFrame:
    """Stars and forks beside commit count for every selected repository.

    A repository without an activity row gets 0, which means its commits
    were not landed, not that it had none.  Commits under names outside the
    selection never appear here.
    """
    return (
        lookup(repos.select("org", "repo_name", "repo_id", "stargazers_count", "forks_count"),
               activity, ["org", "repo_name"])
        .select(
            "org", "repo_name", "repo_id", "stargazers_count", "forks_count",
            F.coalesce("commit_count_30d", F.lit(0)).cast("long").alias("commit_count_30d"),
        )
    )


def author_weekly_commits(commits: DataFrame) -> DataFrame:
    """Attributed commits per repository, author and week."""
    return (
        attributed_commits(commits)
        .withColumn("activity_week", activity_period("commit_timestamp", "week"))
        .groupBy("org", "repo_name", "author_login", "activity_week")
        .agg(F.count(F.lit(1)).alias("weekly_commit_count"))
    )


def _per_author() -> Window:
    return Window.partitionBy("org", "repo_name", "author_login")


def first_active_week(weekly: DataFrame) -> DataFrame:
    """Adds each author's earliest non-null week and their new/returning status."""
    return weekly.withColumn("first_active_week", F.min("activity_week").over(_per_author())).withColumn(
        "contributor_status", contributor_status("activity_week", "first_active_week")
    )


def contributor_timeline(commits: DataFrame) -> DataFrame:
    """New versus returning authors per repository and week."""
    return first_active_week(author_weekly_commits(commits)).select(*TIMELINE_COLUMNS)


def author_total_commits(commits: DataFrame) -> DataFrame:
    """Attributed commits per repository and author."""
    return (
        attributed_commits(commits)
        .groupBy("org", "repo_name", "author_login")
        .agg(F.count(F.lit(1)).alias("total_commits"))
    )


def _most_first() -> list[Column]:
    return [F.col("total_commits").desc(), F.col("author_login").asc_nulls_last()]


def _with_share(authors: DataFrame, totals: DataFrame) -> DataFrame:
    """``authors`` with their repository's total over ``totals``, and their share of it."""
    repo = totals.groupBy("org", "repo_name").agg(F.sum("total_commits").alias("repo_commit_total"))
    return authors.join(repo, ["org", "repo_name"]).withColumn(
        "contribution_share", F.col("total_commits") / F.col("repo_commit_total")
    )


def rank_and_share(totals: DataFrame) -> DataFrame:
    """Rank (commits descending, login ascending, no ties), repository total and share.

    Ranks come from ``number_rows`` and totals from a partial aggregate, so no
    task holds all authors of a repository.
    """
    ranked = number_rows(totals, ["org", "repo_name"], _most_first(), "contributor_rank")
    return _with_share(ranked.withColumn("contributor_rank", F.col("contributor_rank").cast("int")), ranked)


def contributor_concentration(commits: DataFrame) -> DataFrame:
    """Each author's total, rank and share of the repository's attributed commits."""
    return rank_and_share(author_total_commits(commits)).select(*CONCENTRATION_COLUMNS)


def contributor_behavior(commits: DataFrame) -> DataFrame:
    """Weekly author rows with the author's rank, total and share.

    The weekly counts are written once; authors' totals and ranks come from
    them, and the join is by author.
    """
    ensure_checkpoint_dir(commits.sparkSession)
    weekly = author_weekly_commits(commits).checkpoint()
    totals = weekly.groupBy("org", "repo_name", "author_login").agg(
        F.sum("weekly_commit_count").alias("total_commits")
    )
    ranked = rank_and_share(totals)
    return first_active_week(weekly).join(ranked, ["org", "repo_name", "author_login"]).select(*BEHAVIOR_COLUMNS)


def top_contributors(commits: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` top authors of each repository by attributed commits.

    Cut to ``k`` authors first, so that only those are ranked and joined with
    their repository's total.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    ensure_checkpoint_dir(commits.sparkSession)
    totals = author_total_commits(commits).checkpoint()
    top = top_per_group(totals, ["org", "repo_name"], _most_first(), k)
    rank = Window.partitionBy("org", "repo_name").orderBy(*_most_first())
    return _with_share(top.withColumn("contributor_rank", F.row_number().over(rank)), totals).select(
        *CONCENTRATION_COLUMNS
    )


def weekly_active_authors(timeline: DataFrame) -> DataFrame:
    """Active and new authors and attributed commits per repository and dated week."""
    return (
        timeline.filter(F.col("activity_week").isNotNull())
        .groupBy("org", "repo_name", "activity_week")
        .agg(
            F.count(F.lit(1)).alias("active_authors"),
            F.count_if(F.col("contributor_status") == "new").alias("new_authors"),
            F.sum("weekly_commit_count").alias("attributed_commits"),
        )
    )


def approx_weekly_active_authors(commits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct authors per repository and dated week (HyperLogLog++).

    The sketch is merged map-side, so no per-author shuffle is needed.
    """
    return (
        attributed_commits(commits)
        .withColumn("activity_week", activity_period("commit_timestamp", "week"))
        .filter(F.col("activity_week").isNotNull())
        .groupBy("org", "repo_name", "activity_week")
        .agg(F.approx_count_distinct("author_login", rsd).alias("approx_active_authors"))
    )


def repo_activity_since(commits: DataFrame, as_of: str, days: int) -> DataFrame:
    """Commits per repository authored in the ``days`` before ``as_of``."""
    return (
        commits_since(commits, as_of, days)
        .groupBy("org", "repo_name")
        .agg(F.count(F.lit(1)).alias("commit_count"))
    )


def ordered_report(activity: DataFrame, rows: int = 20) -> DataFrame:
    """The ``rows`` most active repositories, ranked 1..rows.

    ``orderBy().limit()`` is planned as a per-partition top-k
    (TakeOrderedAndProject); the rank window then runs on at most ``rows`` rows.
    """
    if rows < 0:
        raise ValueError("rows must not be negative")
    order = [F.col("commit_count_30d").desc(), F.col("org").asc(), F.col("repo_name").asc()]
    top = activity.orderBy(*order).limit(rows)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("report_rank"),
        "org", "repo_name", "commit_count_30d",
    )


# Presentation order of each result for previews; the grain is appended as
# a tie-break so that a preview is deterministic.
PRESENTATION_ORDER = {
    "repositories": [("pushed_at", False), ("repo_name", True), ("org", True), ("repo_id", True)],
    "repo_activity": [("commit_count_30d", False), ("org", True), ("repo_name", True)],
    "weekly_trends": [("org", True), ("repo_name", True), ("activity_week", True)],
    "monthly_trends": [("org", True), ("repo_name", True), ("activity_month", True)],
    "language_distribution": [("repository_count", False), ("org", True), ("language", True)],
    "contributor_counts": [("contributor_count_snapshot", False), ("org", True), ("repo_name", True),
                           ("snapshot_date", True)],
    "popularity_vs_activity": [("stargazers_count", False), ("org", True), ("repo_name", True),
                               ("repo_id", True)],
    "contributor_behavior": [("org", True), ("repo_name", True), ("activity_week", True),
                             ("contributor_rank", True)],
}


def preview(df: DataFrame, name: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows of a named result in its presentation order.

    Planned as a per-partition top-k (TakeOrderedAndProject), so only
    ``rows`` rows per partition reach the final merge.
    """
    if rows < 0:
        raise ValueError("rows must not be negative")
    order = [
        F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last()
        for c, up in PRESENTATION_ORDER[name]
    ]
    return df.orderBy(*order).limit(rows)
