"""Mixing sources to target weights along a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end as one stream of
words, cut into blocks of equal size and read again from its start when more
is wanted than it holds.  The mix is a row of slots, one block each.  Slot i
of n gets the golden-ratio point (i * a mod n) / n, with a near n / phi and
coprime to n; mapped through the cumulative weights, the point names the
source.  These points are the multiples of 1/n, each once, so every source
gets exactly its share of slots, spread evenly over the whole mix.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_engine.llm.common import corpus_table, text_of
from activity_engine.session import stored

# ASCII white space separates words.
WORD = r"[^\x20\x09-\x0D]+"

WEIGHTS = (5, 2, 1)
SHARE = 1.5
PASSES = 2
BLOCK_WORDS = 1024

# Rows of one source are numbered in so many buckets, so that no task orders a whole source.
BUCKET_BITS = 10

GOLDEN = (5**0.5 - 1) / 2


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...], share: float, passes: int, block_words: int
) -> DataFrame:
    """One row per source with its ``target`` and where its slots begin.

    Sources in code-point order, null last, take the weights in turn.  A
    target never exceeds ``passes`` times the source; what is cut goes to the
    others by weight.  With sources ordered by limit per weight, those at
    their limit come first, and the level reached by the others is the highest
    of the levels that start at any source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(onward)
    return (
        totals.withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * passes)
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("slots", F.ceil(F.col("words") / block_words))
        .withColumn("slots_before", F.sum("slots").over(by_name) - F.col("slots"))
        .select("number", "source", "source_size", "target", "words", "slots", "slots_before")
    )


def placed_documents(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Each document with the word at which it begins in its source's shuffled stream."""
    rows = (
        sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
        .select("id", "size", "number", "source_size", "target", "words")
        .withColumn("draw", F.xxhash64("id", F.lit(seed)))
        .withColumn("bucket", F.shiftright("draw", 64 - BUCKET_BITS))
    )
    within = Window.partitionBy("number", "bucket").orderBy("draw", "id", "size")
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        rows.groupBy("number", "bucket")
        .agg(F.sum("size").alias("held"))
        .select("number", "bucket", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    )
    begun = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return (
        rows.withColumn("begun", begun)
        .join(buckets, ["number", "bucket"])
        .select("id", "size", "number", "source_size", "target", "words", (F.col("begun") + F.col("before")).alias("start"))
    )


def slot_schedule(sources: DataFrame) -> DataFrame:
    """``(slot, number, rank)``: the source of each slot, and which of that source's slots it is."""
    spark = sources.sparkSession
    n = sources.agg(F.sum("slots")).first()[0] or 0
    step = max(1, round(n * GOLDEN))
    while gcd(step, max(n, 1)) > 1:
        step += 1
    buckets = 1 << BUCKET_BITS
    width = max(1, -(-n // buckets))
    point = F.pmod(F.col("slot").cast("decimal(19,0)") * F.lit(step).cast("decimal(19,0)"), F.lit(max(n, 1))).cast("long")
    last = F.col("slots_before") + F.col("slots") - 1
    spans = sources.filter("slots > 0").select(
        "number",
        "slots_before",
        last.alias("last"),
        F.explode(F.sequence(F.floor(F.col("slots_before") / width), F.floor(last / width))).alias("stretch"),
    )
    slots = (
        spark.range(n)
        .select(F.col("id").alias("slot"), point.alias("point"))
        .withColumn("stretch", F.floor(F.col("point") / width))
        .join(spans, "stretch")
        .filter(F.col("point").between(F.col("slots_before"), F.col("last")))
        .select("slot", "number", F.floor(F.col("slot") / width).alias("bucket"))
    )
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        slots.groupBy("number", "bucket")
        .count()
        .select("number", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    place = F.row_number().over(Window.partitionBy("number", "bucket").orderBy("slot")) - 1
    return (
        slots.withColumn("place", place)
        .join(counts, ["number", "bucket"])
        .select("slot", "number", (F.col("place") + F.col("before")).alias("rank"))
    )


def scheduled_pieces(placed: DataFrame, slots: DataFrame, passes: int, block_words: int) -> DataFrame:
    """Pieces of documents in mix order: ``slot, number, start, copy, id, first_word, taken``."""
    begin = F.col("start") + F.col("copy") * F.col("source_size")
    end = F.least(begin + F.col("size"), F.col("words"))
    blocks = F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words))
    pieces = (
        placed.filter("size > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
        .withColumn("begin", begin)
        .withColumn("end", end)
        .filter("begin < end")
        .withColumn("rank", F.explode(blocks))
    )
    first = F.greatest(F.col("begin"), F.col("rank") * block_words)
    taken = F.least(F.col("end"), (F.col("rank") + 1) * block_words) - first
    return pieces.join(slots, ["number", "rank"]).select(
        "slot", "number", "start", "copy", "id", (first - F.col("begin")).alias("first_word"), taken.alias("taken")
    )


def mixed_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    passes: int = PASSES,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix, the documents it draws on and their sources.

    Returns the pieces in mix order (see ``scheduled_pieces``), one row per
    row of ``docs`` with its ``size``, ``source_size``, ``target`` and place in
    its source, and one row per source (see ``source_targets``).  Null texts have no words, and a null source is a source of
    its own.  Repeated rows are taken like different ones.  An empty table
    gives an empty mix.  Only the three named columns are read.
    """
    sizes = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size"),
    )
    sizes = stored(sizes, "document-sizes")
    sources = stored(source_targets(sizes, weights, share, passes, block_words), "source-targets")
    placed = stored(placed_documents(sizes, sources, seed), "placed-documents")
    return scheduled_pieces(placed, slot_schedule(sources), passes, block_words), placed, sources


def words_taken(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per row of ``docs``: its size, its source's size and target, and the words the mix takes of it."""
    pieces, placed, _ = mixed_pieces(docs, id_col, **options)
    taken = pieces.groupBy("number", "start").agg(F.sum("taken").alias("taken"))

    def shown(rows: DataFrame, amount: Column) -> DataFrame:
        return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", amount.alias("taken"))

    written = placed.filter("size > 0").join(taken, ["number", "start"], "left")
    return shown(written, F.coalesce("taken", F.lit(0)).cast("long")).unionByName(
        shown(placed.filter("size = 0"), F.lit(0).cast("long"))
    )


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7, **options
) -> DataFrame:
    """``docs`` in the mix's proportions: whole documents, each as often as the mix begins it.

    A source's documents are begun in shuffled order, so the last one begun in
    each pass tells how often any of them comes, and the texts need no shuffle.
    Rows with equal ids are taken alike.  Documents without words have no part
    in the proportions and stay once.
    """
    pieces, _, sources = mixed_pieces(docs, id_col, text_col, source_col, seed=seed, **options)

    def place(column: Column) -> Column:
        return F.struct(F.xxhash64(column, F.lit(seed)).alias("draw"), column.alias("id"))

    last = pieces.filter("first_word = 0").groupBy("number", "copy").agg(F.max(place(F.col("id"))).alias("last"))
    passes = last.groupBy("number").agg(F.collect_list("last").alias("__passes"))
    begun = stored(sources.join(passes, "number").select(F.col("source").alias("__source"), "__passes"), "passes")
    times = F.size(F.filter("__passes", lambda end: place(docs[f"`{id_col}`"]) <= end))
    copies = F.when(text_of(docs[f"`{text_col}`"]).rlike(WORD), times).otherwise(1)
    return (
        docs.join(begun, docs[f"`{source_col}`"].eqNullSafe(begun["__source"]), "left")
        .select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("__row"), F.explode(F.array_repeat(F.lit(1), copies)))
        .select("__row.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each of ``documents``."""
    return words_taken(corpus_table(spark, data_dir, "documents"))
