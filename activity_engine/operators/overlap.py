"""Repositories that have commits in common: forks, mirrors and split-off projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_history(commits: DataFrame) -> DataFrame:
    """Every two repositories with a common sha, the shares of each that the other has, and the number of such commits.

    ``commits`` has ``org``, ``repo`` and ``sha``; rows without sha are left
    out.  Forks share long stretches of history, so commits found in exactly
    the same repositories are counted together before any pair is made.
    """
    repo = F.struct("org", "repo")
    held = commits.filter("sha != ''").select(repo.alias("repo"), "sha").distinct()
    sizes = held.groupBy("repo").agg(F.count(F.lit(1)).alias("commits"))
    together = held.groupBy("sha").agg(F.sort_array(F.collect_list("repo")).alias("repos")).filter(F.size("repos") > 1)
    together = together.groupBy("repos").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        together.select("n", "repos", F.posexplode("repos").alias("at", "a"))
        .select("n", "a", F.explode(F.expr("slice(repos, at + 2, size(repos))")).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("shared_commits"))
    )
    of = [sizes.select(F.col("repo").alias(side), F.col("commits").alias(f"of_{side}")) for side in ("a", "b")]
    return pairs.join(of[0], "a").join(of[1], "b").select(
        F.col("a.org").alias("org_a"), F.col("a.repo").alias("repo_a"), F.col("b.org").alias("org_b"), F.col("b.repo").alias("repo_b"),
        "shared_commits", (F.col("shared_commits") / F.col("of_a")).alias("share_a"), (F.col("shared_commits") / F.col("of_b")).alias("share_b"),
    )
