"""Persons behind account logins and git emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_engine.operators.components import connected_components


def merged_identities(flat: DataFrame) -> DataFrame:
    """One row per login and email of flat commits, with its person and the person's commits.

    A commit that carries a login and an email joins them; whatever is joined
    directly or through others is one person, named by the smallest login, or
    by the smallest email without one.  Emails are compared without
    surrounding spaces and in lower case; null and empty identities are left
    out.  ``person_commits`` counts the different commits that carry any of
    the person's identities.
    """
    email = F.lower(F.trim("commit_author_email"))
    carried = flat.select(_identity("login", F.col("author_login")).alias("u"), _identity("email", email).alias("v"), "sha")
    joined = connected_components(carried.filter("u IS NOT NULL AND v IS NOT NULL").select("u", "v"))
    # a commit's two identities belong to one person, so either finds it
    commits = carried.select(F.coalesce("u", "v").alias("node"), "sha").filter("node IS NOT NULL").distinct()
    nodes = carried.select(F.explode(F.array("u", "v")).alias("node")).filter("node IS NOT NULL").distinct()
    group = F.coalesce("component", "node").alias("component")
    members = nodes.join(joined, "node", "left").select("node", group)
    names = members.groupBy("component").agg(
        F.coalesce(*[F.min(F.when(F.col("node.kind") == k, F.col("node.identity"))) for k in ("login", "email")]).alias("person")
    )
    counts = (
        commits.join(joined, "node", "left").select(group, "sha").distinct()
        .groupBy("component").agg(F.count("sha").alias("person_commits"))
    )
    return members.join(names, "component").join(counts, "component").select("node.kind", "node.identity", "person", "person_commits")


def _identity(kind: str, text):
    return F.when(text != "", F.struct(F.lit(kind).alias("kind"), text.alias("identity")))
