"""From raw documents to packed training sequences.

``run`` applies the stages in turn to ``documents``.  Each stage reads what the
one before it wrote, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from activity_engine.llm.common import corpus_table, prepare
from activity_engine.llm.exact_dedup import drop_exact_duplicates
from activity_engine.llm.mixing import mix_documents
from activity_engine.llm.packing import TOKENIZER_FILE, pack_documents
from activity_engine.llm.simhash import drop_near_duplicates
from activity_engine.llm.toxicity import drop_toxic
from activity_engine.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` does not call toxic."""
    return drop_toxic(docs, corpus_table(spark, sf_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    prepare(spark)
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: four-word shingles, at most four differing bits."""
    prepare(spark)
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights; some come twice, some not at all."""
    prepare(spark)
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in the training sequences."""
    prepare(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-stage")
    return STAGES[-1][1](spark, docs, sf_dir)
