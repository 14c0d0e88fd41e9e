"""SimHash near-duplicates by the generalised pigeonhole principle.

Fingerprints within ``max_bits`` differing bits are linked.  The 64 bits are
grouped into partitions, correlated bits together, and partition i gets a
threshold t(i) with sum(t) = max_bits - partitions + 1.  Two linked
fingerprints then differ by at most t(i) bits in at least one partition i.
The number of partitions and the thresholds come from dynamic programming on
the rows to shuffle and the candidates to compare, both estimated from all
fingerprints; they decide the cost, never the result.

Equal texts share a fingerprint, so everything after the first step works on
distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.llm.cells import HIGH, LOW, OWN, meeting_groups
from activity_engine.llm.common import corpus_table, kept_rows, text_of, whole_groups
from activity_engine.llm.paths import spanning_paths
from activity_engine.operators.components import connected_components
from activity_engine.session import stored

BITS = 64
SEED = 42

# Rows of a cell that one block holds; two blocks meet in a task at a time.
BLOCK_ROWS = 1024

# A comparison inside a task costs so much of a shuffled row.
COMPARISON_COST = 0.02

# Each fingerprint is held against so many others to estimate candidate counts.
PAIRS_PER_ROW = 4


def fingerprint(text: str, shingle: int) -> int:
    """Signed 64-bit SimHash over word shingles, repeats included; zero without words.

    Words are separated by ASCII white space and A-Z count as lower case.  A
    text with fewer words than a shingle has one shingle, its whole sequence.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: max(0, len(words) - shingle)]]
    ends = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends, strict=True)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    in_most = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(in_most).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``(id, text_hash, fingerprint)`` of every row."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            yield pa.record_batch([batch["id"], batch["text_hash"], pa.array(found, pa.int64())], ["id", "text_hash", "fingerprint"])

    text = text_of(text_col)
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(of_batches, f"id {id_type}, text_hash long, fingerprint long")


def simhash_groups(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its fingerprint and the group it belongs to.

    Returns ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``, the
    smallest id that links lead to, ``text_hash``, which tells texts apart, and
    ``component``, which tells groups apart even where an id is used twice.
    Null and blank texts have fingerprint zero and link like any other.  Null
    ids never name a group; other columns are not read.  An empty table gives
    an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    reached = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    member = distinct.join(reached, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(member.join(named, "component").select("fingerprint", "component", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "text_hash",
        "component",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id, and all its columns.

    If that id stands for several texts of the group, one of them stays, and
    of rows that repeat id and text one does.  Rows without id stay.  Null
    texts are empty; an empty table stays empty.
    """
    groups = stored(simhash_groups(docs, shingle, max_bits, id_col, text_col).withColumnRenamed(id_col, "id"), "near-groups")
    row = F.struct("id", "text_hash")
    first = groups.filter("id IS NOT NULL").groupBy("component").agg(F.min(row).alias("first"))
    marked = groups.join(first, "component", "left").select(
        "id", F.col("text_hash").alias("digest"), (F.col("id").isNull() | F.coalesce(row == F.col("first"), F.lit(False))).alias("kept")
    )
    return kept_rows(docs, marked, id_col, F.xxhash64(text_of(docs[text_col])))


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(u, v)`` that connect what links within ``max_bits`` connect."""
    partitions = choose_partitions(distinct, max_bits)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            for part, (bits, threshold) in enumerate(partitions):
                for values, rows in cleared(prints, bits, threshold):
                    yield pa.record_batch(
                        [pa.array(np.full(len(rows), part, np.int32)), values.view(np.int64), prints[rows].view(np.int64)],
                        ["part", "signature", "fingerprint"],
                    )

    rows = distinct.mapInArrow(signatures, "part int, signature long, fingerprint long")
    met = meeting_groups(rows, ["part", "signature"], "fingerprint", BLOCK_ROWS)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["part", "signature", LOW, HIGH]):
            u, v = links_within(
                table["fingerprint"].to_numpy().view(np.uint64),
                group,
                table[OWN].to_numpy(),
                (table[LOW].to_numpy() == table[HIGH].to_numpy()),
                max_bits,
            )
            yield pa.record_batch([u.view(np.int64), v.view(np.int64)], ["u", "v"])

    return met.mapInArrow(links, "u long, v long")


def cleared(prints: np.ndarray, bits: Sequence[int], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values of the partition ``bits`` with up to ``most`` of its one-bits cleared, and their rows.

    Two values that differ in at most ``most`` bits have one of these in
    common: clear in each the bits that only it has.
    """
    if most < 0:
        return
    mask = np.uint64(sum(1 << b for b in bits))
    level = [(prints & mask, np.arange(len(prints)), 0)]
    yield level[0][:2]
    for _ in range(most):
        further = []
        for values, rows, after in level:
            for k in range(after, len(bits)):
                one = np.uint64(1 << bits[k])
                has = (values & one) != 0
                if has.any():
                    further.append((values[has] ^ one, rows[has], k + 1))
                    yield further[-1][:2]
        level = further


def links_within(
    prints: np.ndarray, group: np.ndarray, block: np.ndarray, same_block: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each row with the k-th next of its group, for k = 1, 2, ...; returns spanning paths."""
    us, vs, held = [], [], 0
    first, k = np.arange(len(prints)), 1
    while True:
        first = first[: np.searchsorted(first, len(prints) - k)]
        first = first[group[first + k] == group[first]]
        if not len(first):
            break
        near = np.bitwise_count(prints[first] ^ prints[first + k]) <= max_bits
        near &= same_block[first] | (block[first] != block[first + k])
        at = first[near]
        us.append(prints[at])
        vs.append(prints[at + k])
        held += len(at)
        if held > 1_000_000:
            u, v = spanning_paths(np.concatenate(us), np.concatenate(vs))
            us, vs, held = [u], [v], 0
        k += 1
    if not us:
        return prints[:0], prints[:0]
    return spanning_paths(np.concatenate(us), np.concatenate(vs))


def choose_partitions(distinct: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """``(bits, threshold)`` of each partition, for the least estimated cost."""
    together = bit_counts(distinct)
    rows = together[-1, -1]
    if not rows:
        return []
    mean = np.diag(together)[:BITS] / rows
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs(together[:BITS, :BITS] / rows - np.outer(mean, mean)) / np.outer(spread, spread)
    layouts = {parts: correlated_groups(related, parts) for parts in range(2, max_bits + 2)} or {
        1: [list(range(BITS))]
    }
    shares = distance_shares(distinct, layouts)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts, groups in layouts.items():
        costs = [
            {
                t: 0.0
                if t < 0
                else rows * sum(comb(len(bits) // 2, j) for j in range(t + 1))
                + COMPARISON_COST * rows * rows / 2 * shares[parts][i][min(2 * t, BITS)]
                for t in range(-1, max_bits + 1)
            }
            for i, bits in enumerate(groups)
        ]
        cost, thresholds = allocate_thresholds(costs, max_bits - parts + 1)
        best = min(best, (cost, list(zip(groups, thresholds, strict=True))), key=lambda x: x[0])
    return best[1]


def allocate_thresholds(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """The cheapest threshold for each partition so that they sum to ``total``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        further: dict[int, tuple[float, list[int]]] = {}
        for so_far, (cost, chosen) in best.items():
            for t, more in options.items():
                if so_far + t not in further or cost + more < further[so_far + t][0]:
                    further[so_far + t] = (cost + more, [*chosen, t])
        best = further
    return best[total]


def correlated_groups(related: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of near-equal size, each grown by its most related bit."""
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [max(free, key=lambda b: (sum(related[b, o] for o in free if o != b), -b))]
        free.remove(group[0])
        while len(group) < (len(free) + len(group)) // left:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def bit_counts(distinct: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together, over all rows; the last row and column count rows."""
    width = BITS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            bits = np.ones((len(prints), width))
            bits[:, :BITS] = (prints[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
            total += bits.T @ bits
        yield pa.record_batch([np.arange(width * width), total.ravel()], ["cell", "n"])

    sums = distinct.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(width * width)
    found[sums["cell"]] = sums["n"]
    return found.reshape(width, width)


def distance_shares(distinct: DataFrame, layouts: dict[int, list[list[int]]]) -> dict[int, list[np.ndarray]]:
    """Share of pairs that differ in at most d bits of a partition, by layout, partition and d.

    Every row is paired with its next ones; distinct fingerprints lie in hash order.
    """
    masks = [(p, i, np.uint64(sum(1 << b for b in g))) for p, groups in layouts.items() for i, g in enumerate(groups)]
    width = BITS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(masks), width), np.int64)
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            for step in range(1, min(PAIRS_PER_ROW, len(prints) - 1) + 1):
                differ = prints ^ np.roll(prints, step)
                for k, (_, _, mask) in enumerate(masks):
                    total[k] += np.bincount(np.bitwise_count(differ & mask), minlength=width)
        yield pa.record_batch([np.arange(total.size), total.ravel()], ["cell", "n"])

    sums = distinct.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(len(masks) * width)
    found[sums["cell"]] = sums["n"]
    found = found.reshape(len(masks), width)
    shares = found.cumsum(axis=1) / np.maximum(found.sum(axis=1, keepdims=True), 1)
    out: dict[int, list[np.ndarray]] = {p: [] for p in layouts}
    for k, (p, _, _) in enumerate(masks):
        out[p].append(shares[k])
    return out


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: four-word shingles, at most four differing bits."""
    return simhash_groups(corpus_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
