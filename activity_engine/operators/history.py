"""Repositories over time: changes between snapshots, activity over renames, weekly series.

Each window is partitioned by repository and ordered by snapshot date, so it
holds one row per snapshot of one repository: bounded by the number of
snapshots, whatever the size of the repository.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions.timestamps import date_start, utc_date
from activity_engine.operators.silver import repo_versions
from activity_engine.session import stored


def _previous(keys: list[str], order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def repo_popularity_history(versions: DataFrame) -> DataFrame:
    """Stars, forks and open issues per repository snapshot with the change since the previous one.

    ``versions`` holds one row per (org, repo_id, extract_date), as
    ``silver.repo_versions`` gives.  Rows without a repository id are left
    out; the first snapshot of a repository has null changes.
    """
    w = _previous(["org", "repo_id"], "extract_date")
    dated = versions.filter(F.col("repo_id").isNotNull())
    return dated.select(
        "org", "repo_id", "extract_date", "repo_name", "stargazers_count", "forks_count",
        "open_issues_count", "archived",
        F.lag("extract_date").over(w).alias("previous_extract_date"),
        (F.col("stargazers_count") - F.lag("stargazers_count").over(w)).alias("stars_change"),
        (F.col("forks_count") - F.lag("forks_count").over(w)).alias("forks_change"),
        (F.col("open_issues_count") - F.lag("open_issues_count").over(w)).alias("open_issues_change"),
    )


def contributor_growth(contributors: DataFrame) -> DataFrame:
    """Contributors per repository listing, split into accounts and anonymous, with growth.

    ``contributors`` are rows of ``silver.project_contributors``; a person listed
    twice in a listing counts once.  The change is against the previous listing
    of the same org and repository name; null for the first.
    """
    people = contributors.select("org", "repo_name", "snapshot_date", "contributor_key", "is_anonymous").distinct()
    listings = people.groupBy("org", "repo_name", "snapshot_date").agg(
        F.count(F.lit(1)).alias("contributors"),
        F.count_if(~F.col("is_anonymous")).alias("accounts"),
        F.count_if(F.col("is_anonymous")).alias("anonymous"),
    )
    w = _previous(["org", "repo_name"], "snapshot_date")
    return listings.select(
        "org", "repo_name", "snapshot_date", "contributors", "accounts", "anonymous",
        F.lag("snapshot_date").over(w).alias("previous_snapshot_date"),
        (F.col("contributors") - F.lag("contributors").over(w)).alias("contributors_change"),
        (F.col("accounts") - F.lag("accounts").over(w)).alias("accounts_change"),
    )


def repository_changes(projected: DataFrame) -> DataFrame:
    """Repositories newly listed, no longer listed, renamed, archived or disabled, by snapshot.

    ``projected`` are rows of ``silver.project_repos``.  Listings are compared
    with the org's previous snapshot, values with the repository's latest
    earlier known one: an unknown (null) value is no change.  Rows without a
    repository id only tell that the snapshot exists.
    """
    by_date = _previous(["org"], "extract_date")
    snapshots = projected.select("org", "extract_date").distinct().select(
        "org", "extract_date",
        F.lag("extract_date").over(by_date).alias("before"),
        F.lead("extract_date").over(by_date).alias("after"),
    )
    w = _previous(["org", "repo_id"], "extract_date")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    values = ["repo_name", "archived", "disabled"]
    versions = repo_versions(projected.filter(F.col("repo_id").isNotNull())).select(
        "org", "repo_id", "extract_date",
        F.lag("extract_date").over(w).alias("last_listed"),
        F.lead("extract_date").over(w).alias("next_listed"),
        *[F.col(c).cast("string").alias(c) for c in values],
        *[F.last(F.col(c).cast("string"), ignorenulls=True).over(earlier).alias(f"old_{c}") for c in values],
    )

    def change(when: Column, day: str, name: str, old: Column, new: Column) -> Column:
        return F.when(when, F.struct(
            F.col(day).alias("extract_date"), F.lit(name).alias("change"), old.alias("old_value"), new.alias("new_value")
        ))

    none = F.lit(None).cast("string")
    listed = F.col("before").isNotNull() & ~F.col("last_listed").eqNullSafe(F.col("before"))
    unlisted = F.col("after").isNotNull() & ~F.col("next_listed").eqNullSafe(F.col("after"))
    changes = [change(listed, "extract_date", "listed", none, none), change(unlisted, "after", "unlisted", none, none)]
    for c in values:
        changes.append(change(F.col(c) != F.col(f"old_{c}"), "extract_date", c, F.col(f"old_{c}"), F.col(c)))
    found = F.explode(F.array_compact(F.array(*changes))).alias("found")
    return versions.join(snapshots, ["org", "extract_date"]).select("org", "repo_id", found).select("org", "repo_id", "found.*")


def activity_across_renames(commits: DataFrame, versions: DataFrame) -> DataFrame:
    """Different commits per repository over all the names it has had.

    ``commits`` has ``org``, ``repo``, ``extract_date`` and ``sha``;
    ``versions`` comes from ``repo_versions``.  A name belongs to the
    repository that bore it in the latest snapshot up to the commit's, else in
    the earliest later one; of several, to the smallest id.  Names that no
    repository ever bore are rows of their own, without an id.

    Owners are looked up once per name and snapshot, not per commit.
    """
    known = versions.filter("repo_id IS NOT NULL AND repo_name IS NOT NULL")
    names = known.groupBy("org", "repo_id").agg(
        F.max_by("repo_name", "extract_date").alias("latest_name"), F.count_distinct("repo_name").alias("name_count")
    )
    bearer = F.struct("extract_date", "repo_id")
    borne = (
        known.groupBy("org", F.col("repo_name").alias("repo"), "extract_date")
        .agg(F.min("repo_id").alias("repo_id"))
        .groupBy("org", "repo")
        .agg(F.sort_array(F.collect_list(bearer)).alias("bearers"))  # a snapshot each
    )
    so_far = F.filter("bearers", lambda b: b["extract_date"] <= F.col("extract_date"))
    owner = F.coalesce(F.try_element_at(so_far, F.lit(-1)), F.try_element_at("bearers", F.lit(1)))["repo_id"]
    landed = commits.select("org", "repo", "extract_date").distinct().join(borne, ["org", "repo"], "left")
    owners = stored(landed.select("org", "repo", "extract_date", owner.alias("repo_id")), "name-owners")
    unowned = F.when(F.col("repo_id").isNull(), F.col("repo"))
    counts = (
        commits.select("org", "repo", "extract_date", "sha")
        .join(owners, ["org", "repo", "extract_date"])
        .groupBy("org", "repo_id", unowned.alias("name"))
        .agg(F.count_distinct("sha").alias("commit_count"))
    )
    return counts.join(names, ["org", "repo_id"], "left").select(
        "org", "repo_id", F.coalesce("name", "latest_name").alias("repo_name"),
        F.coalesce("name_count", F.lit(1)).cast("long").alias("name_count"), "commit_count",
    )


def weekly_activity_series(pages: DataFrame, commits: DataFrame, versions: DataFrame, days: int = 30) -> DataFrame:
    """Commits of every repository in every week from the first collected to the last, none skipped.

    ``pages`` are page files (``org``, ``extract_date``, ``source``, ``repo``):
    a commits page, an empty one too, says that the ``days`` before its date
    were collected.  ``complete`` is true if all seven days were, so that 0
    means no activity.  Stars are those of the latest snapshot up to the
    week's Sunday, null before the first.
    """
    repo = ["org", "repo_name"]
    landed = pages.filter("source = 'commits' AND extract_date IS NOT NULL").select("org", F.col("repo").alias("repo_name"), "extract_date")
    covered = landed.distinct().select(*repo, F.explode(F.expr(f"sequence(date_sub(extract_date, {days}), date_sub(extract_date, 1))")).alias("day"))
    weeks = covered.distinct().groupBy(*repo, F.trunc("day", "week").alias("monday")).agg(F.count(F.lit(1)).alias("covered_days"))
    series = weeks.groupBy(*repo).agg(F.explode(F.expr("sequence(min(monday), max(monday), interval 7 days)")).alias("monday"))
    counts = (
        commits.filter("commit_timestamp IS NOT NULL")
        .groupBy(*repo, F.trunc(utc_date("commit_timestamp"), "week").alias("monday"))
        .agg(F.count(F.lit(1)).alias("commit_count"))
    )
    first = F.min_by("stargazers_count", F.coalesce("repo_id", F.lit(2**63 - 1)))
    stars = (
        versions.groupBy(*repo, "extract_date").agg(first.alias("stars"))
        .groupBy(*repo)
        .agg(F.sort_array(F.collect_list(F.struct("extract_date", "stars"))).alias("held"))  # a snapshot each
    )
    by_sunday = F.filter("held", lambda s: s["extract_date"] <= F.date_add("monday", 6))
    return (
        series.join(weeks, [*repo, "monday"], "left")
        .join(counts, [*repo, "monday"], "left")
        .join(stars, repo, "left")
        .select(
            *repo, date_start("monday").alias("activity_week"), F.coalesce("commit_count", F.lit(0)).alias("commit_count"),
            F.coalesce(F.col("covered_days") == 7, F.lit(False)).alias("complete"),
            F.try_element_at(by_sunday, F.lit(-1))["stars"].alias("stargazers_count"),
        )
    )
