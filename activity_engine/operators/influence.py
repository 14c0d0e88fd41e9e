"""Standing of authors in the graph of who works where."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_engine.session import stored

DAMPING = 0.85

# Steps between two looks at how far the values still move.
STEPS = 5


def author_influence(commits: DataFrame, bots: DataFrame, precision: float = 5e-4) -> DataFrame:
    """One row per author with ``repo_count``, ``commit_count`` and ``influence``.

    ``commits`` has one row per commit of a repository (``org``, ``repo_name``,
    ``author_login``); rows without a login and those of ``bots`` (column
    ``author_login``) are left out.  Authors and repositories pass their scores
    on to each other in proportion to common commits, and every node gets an
    equal part of the rest; the scores of all nodes sum to 1.  ``influence`` is
    within the relative ``precision`` of the exact solution.

    The iteration runs on links, one row per author and repository, and on
    scores divided by a node's share of all commits.  These are weighted means
    of each other, so one step to the repositories and back shrinks every
    remaining error by the damping squared, which bounds what is still to come.
    """
    people = commits.filter("author_login IS NOT NULL").join(bots, "author_login", "left_anti")
    links = people.groupBy("author_login", F.struct("org", "repo_name").alias("repo")).agg(F.count(F.lit(1)).alias("n"))
    links = stored(links, "authorship")
    authors = stored(
        links.groupBy("author_login").agg(F.count(F.lit(1)).alias("repo_count"), F.sum("n").alias("commit_count")), "authors"
    )
    nodes = authors.count() + links.select("repo").distinct().count()
    total = links.agg(F.sum("n")).first()[0] or 0
    rest = (1 - DAMPING) * 2 * total / max(nodes, 1)

    def passed_on(values: DataFrame, giver: str, taker: str) -> DataFrame:
        taken = links.join(values, giver).groupBy(taker)
        return taken.agg(((F.lit(rest) + DAMPING * F.sum(F.col("n") * F.col("value"))) / F.sum("n")).alias("value"))

    shrink = DAMPING ** (2 * STEPS)
    values = authors.select("author_login", F.lit(1.0).alias("value"))
    error = float("inf") if total else 0.0
    while error > precision:
        before = values.withColumnRenamed("value", "before")
        for _ in range(STEPS):
            values = passed_on(passed_on(values, "author_login", "repo"), "repo", "author_login")
        values = stored(values, "author-standing")
        moved, least = values.join(before, "author_login").agg(F.max(F.abs(F.col("value") - F.col("before"))), F.min("value")).first()
        error = moved * shrink / (1 - shrink) / least
    influence = F.col("value") * F.col("commit_count") / F.lit(2.0 * max(total, 1))
    return authors.join(values, "author_login").select("author_login", "repo_count", "commit_count", influence.alias("influence"))
