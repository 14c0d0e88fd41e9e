"""Connected components of a graph whose edges lie in a table, by random contraction.

Each round gives every node a pseudo-random priority, merges it into the
neighbour with the lowest one, and goes on with the edges between merged
nodes.  A constant share of the nodes goes in each round, whatever the shape
of the graph, so chains take as few rounds as stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_engine.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``edges`` (columns ``u`` and ``v`` of one orderable type).

    ``component`` is any one node of the component.  Self-links and repeated
    edges do no harm.  An empty table gives an empty result.
    """
    edges = stored(_between(edges, "u", "v"), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(steps))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = F.min(F.struct(F.xxhash64("v", seed).alias("h"), F.col("v").alias("n")))
        own = F.struct(F.xxhash64("u", seed).alias("h"), F.col("u").alias("n"))
        step = stored(
            both.groupBy("u").agg(nearest.alias("best")).select(F.col("u").alias("node"), F.least("best", own)["n"].alias("into")),
            "contraction",
        )
        steps.append(step)
        left = step.select(F.col("node").alias("u"), F.col("into").alias("a"))
        right = step.select(F.col("node").alias("v"), F.col("into").alias("b"))
        edges = stored(_between(edges.join(left, "u").join(right, "v"), "a", "b"), "edges")
    if not steps:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    found = steps[0].withColumnRenamed("into", "component")
    for step in steps[1:]:
        further = step.withColumnRenamed("node", "component")
        found = found.join(further, "component", "left").select(
            "node", F.coalesce("into", "component").alias("component")
        )
    return found


def _between(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct edges between different nodes, the smaller node first."""
    return (
        edges.filter(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .distinct()
    )
