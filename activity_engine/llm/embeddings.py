"""Near-duplicate embeddings by an exact metric range join.

On unit vectors, cosine >= c means a distance of at most r = sqrt(2 - 2c).
Every vector belongs to the cell of its nearest pivot.  A vector can only be
within r of another cell if, by the triangle inequality, that cell's pivot is
at most 2r farther than its own, and if it lies within r of the plane halfway
between the pivots; it is copied to such cells.  Cells are then joined
independently.

Pivots decide how much is copied and compared, never what is found.  Equal
vectors are joined as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.llm.cells import HIGH, LOW, OWN, meeting_groups
from activity_engine.llm.common import corpus_table, whole_groups
from activity_engine.llm.paths import spanning_paths
from activity_engine.operators.components import connected_components
from activity_engine.session import stored

PIVOTS = 4
BLOCK_ROWS = 1024

# Rounding of the cell bounds; the cosine itself decides links.
SLACK = 1e-6


def vectors_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def comparable(label: str, vector: str):
    """Rows that can link at all: labelled, not zero, all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (
        F.col(label).isNotNull()
        & F.coalesce(finite, F.lit(False))
        & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    pivots: int = PIVOTS,
) -> DataFrame:
    """One row per row of ``vectors`` with its links.

    Returns ``id_col``, ``n_links`` (other vectors with an equal label and a
    cosine of at least ``least_cosine``), ``component_id`` (smallest id that
    links lead to) and ``kept`` (its own id).  Null labels, null or zero vectors
    and vectors with null or non-finite components link with nothing, nor do
    vectors of different length.  Repeated rows link with each other; other
    columns are not read.  An empty table gives an empty result.
    """
    rows = stored(
        vectors.select(
            F.col(id_col).alias("id"),
            F.col(label_col).cast("string").alias("label"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            comparable(label_col, vector_col).alias("comparable"),
        ),
        "vectors",
    )
    single = rows.filter(~F.col("comparable")).select(
        F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    classes = (
        rows.filter("comparable")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("class", F.monotonically_increasing_id())
    )
    classes = stored(classes, "distinct-vectors")
    found = stored(cell_links(classes, least_cosine, pivots), "vector-links")
    links = found.filter("links IS NOT NULL").groupBy("u").agg(F.sum("links").alias("links"))
    reached = connected_components(found.filter("links IS NULL").select("u", "v"))
    member = (
        classes.join(links, F.col("class") == F.col("u"), "left")
        .join(reached, F.col("class") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    member = stored(
        member.join(named, "component").select(
            "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
        ),
        "vector-groups",
    )
    linked = rows.filter("comparable").join(member, ["label", "vector"]).select(F.col("id").alias(id_col), "n_links", "component_id")
    return linked.unionByName(single).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def choose_pivots(classes: DataFrame, pivots: int) -> dict[int, np.ndarray]:
    """A few vectors of each length, by the lowest hashes of all."""
    ranked = F.min_by("vector", F.xxhash64("vector"))
    slots = F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(pivots))
    sized = classes.groupBy(F.size("vector").alias("size"), slots.alias("slot")).agg(ranked.alias("vector"))
    out: dict[int, list] = {}
    for row in sized.orderBy("size", "slot").collect():  # at most `pivots` rows per vector length
        out.setdefault(row["size"], []).append(row["vector"])
    return {n: vectors_of(pa.array(v, pa.list_(pa.float64()))) for n, v in out.items()}


def cells_of(unit: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector its own cell, and which cells it may have links in.

    A pair is joined in the lower of its two cells, so vectors are only copied
    to cells before their own.
    """
    squared = np.maximum(2 - 2 * unit @ centres.T, 0)
    home = squared.argmin(axis=1)
    rows = np.arange(len(unit))
    far = np.sqrt(squared)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    near = far - far[rows, home][:, None] <= 2 * reach + SLACK
    near &= squared - squared[rows, home][:, None] <= 2 * reach * apart[home] + SLACK
    near &= np.arange(len(centres)) < home[:, None]
    near[rows, home] = True
    return home, near


def cell_links(classes: DataFrame, least_cosine: float, pivots: int) -> DataFrame:
    """Links between distinct vectors.

    Rows with ``links`` say how many vectors ``u`` is linked with, to be summed;
    the others are edges ``(u, v)`` that connect what the links connect.
    """
    reach = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))
    centres = classes.sparkSession.sparkContext.broadcast(choose_pivots(classes, pivots))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                home, near = cells_of(vectors_of(part["vector"]), centres.value[int(size)], reach)
                row, cell = np.nonzero(near)
                copied = part.take(pa.array(row))
                yield pa.record_batch(
                    [copied["group"], pa.array(cell), pa.array(cell == home[row]), copied["class"], copied["copies"], copied["vector"]],
                    ["group", "cell", "own", "class", "copies", "vector"],
                )

    group = F.xxhash64("label", F.size("vector")).alias("group")
    dealt = classes.select(group, "class", "copies", "vector").mapInArrow(
        deal, "group long, cell long, own boolean, class long, copies long, vector array<double>"
    )
    met = meeting_groups(dealt, ["group", "cell"], "class", BLOCK_ROWS)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_groups(batches, ["group", "cell", LOW, HIGH], least_rows=4 * BLOCK_ROWS):
            us, vs = [], []
            name, copies = table["class"].to_numpy(), table["copies"].to_numpy()
            block, own = table[OWN].to_numpy(), table["own"].to_numpy()
            one_block = table[LOW].to_numpy() == table[HIGH].to_numpy()
            links = np.zeros(table.num_rows, np.int64)
            starts = np.flatnonzero(np.diff(number, prepend=-1))
            for a, b in zip(starts, [*starts[1:], table.num_rows], strict=True):
                unit = vectors_of(table["vector"].slice(a, b - a))
                near = np.triu(unit @ unit.T >= least_cosine, 1)
                near &= own[a:b, None] | own[None, a:b]
                near &= one_block[a] | (block[a:b, None] != block[None, a:b])
                u, v = np.nonzero(near)
                np.add.at(links, a + u, copies[a + v])
                np.add.at(links, a + v, copies[a + u])
                us.append(name[a + u])
                vs.append(name[a + v])
            has = links > 0
            none = pa.nulls(int(has.sum()), pa.int64())
            yield pa.record_batch([pa.array(name[has]), none, pa.array(links[has])], ["u", "v", "links"])
            u, v = spanning_paths(np.concatenate(us), np.concatenate(vs))
            yield pa.record_batch([pa.array(u), pa.array(v), pa.nulls(len(u), pa.int64())], ["u", "v", "links"])

    return met.mapInArrow(link, "u long, v long, links long")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(corpus_table(spark, data_dir, "embeddings"))
