"""Exact deduplication with a separate way for digests that very many rows share.

Texts are compared by SHA-256.  A Misra-Gries summary (``freqItems``) finds
every digest that more than one row in ``FREQUENT`` has.  Their exact counts
and winners are few enough to broadcast, so those rows are decided where they
are read.  Only the other digests are shuffled, and each of their groups is a
small part of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_engine.llm.common import corpus_table, kept_rows, text_of
from activity_engine.session import stored

# The summary holds this many counters, so at most so many winners are broadcast.
FREQUENT = 1024


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Returns ``id_col``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``.  A null text equals an empty one.  Rows that
    repeat the winning id are the same document and all count as kept; in a
    group without any id, ``keep_id`` is null and all rows are kept.  Other
    columns of ``docs`` are not read.  An empty table gives an empty result.
    """
    prints = stored(
        docs.select(F.col(id_col).alias("id"), F.sha2(text_of(text_col), 256).alias("digest")), "text-digests"
    )
    candidates = prints.freqItems(["digest"], 1 / FREQUENT).select(F.explode("digest_freqItems").alias("digest"))
    winners = (
        prints.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    marked = prints.join(F.broadcast(stored(winners, "frequent-digests")), "digest", "left")
    same_text = Window.partitionBy("digest")
    rare = marked.filter("group_size IS NULL").select(
        "id",
        "digest",
        F.max("id").over(same_text).alias("keep_id"),
        F.count(F.lit(1)).over(same_text).alias("group_size"),
    )
    frequent = marked.filter("group_size IS NOT NULL").select("id", "digest", "keep_id", "group_size")
    return rare.unionByName(frequent).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, that with the largest id, and all its columns.

    A null text equals an empty one.  Of rows that repeat the winner's id one
    stays, and so does one of a group without ids.  An id used for different
    texts is judged text by text.  An empty table stays empty.
    """
    found = exact_duplicates(docs, id_col, text_col)
    marked = found.select(F.col(id_col).alias("id"), F.xxhash64("text_sha256").alias("digest"), "kept")
    return kept_rows(docs, marked, id_col, F.xxhash64(F.sha2(text_of(docs[text_col]), 256)))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``, one row per document."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER w AS keep_id,
       count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
