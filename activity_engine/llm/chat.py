"""Rendering logged conversations without their earlier snapshots.

Chat services log a conversation again after every turn, so most logs are
prefixes of a longer one.  A rolling hash over the turns gives each prefix of
each log a digest.  A log whose digest is a proper prefix of another goes; of
equal logs one stays; only what is left is rendered.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from activity_engine.llm.common import corpus_table, text_of
from activity_engine.session import stored

# Marks around a turn; the same marks inside a text are taken apart.
TURN_BEGIN, TURN_END = "<|im_start|>", "<|im_end|>"
MARK, MARK_APART = "<|", "< |"

NO_ROLE = "unknown"


@F.arrow_udf(ArrayType(BinaryType()))
def prefix_digests(turns: pa.Array) -> pa.Array:
    """For each list of turn digests, the digest of every prefix, in one pass."""
    out = []
    for row in turns:
        so_far, prefixes = hashlib.sha256(), []
        for turn in row.as_py():
            so_far.update(turn)
            prefixes.append(so_far.digest())
        out.append(prefixes)
    return pa.array(out, pa.list_(pa.binary()))


def maximal_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``(id_col, logs)``: conversations that no longer one continues, and how many equal logs each stands for.

    ``turns`` has ``turn``, ``role`` and ``text``.  Of equal logs the smallest
    id stays.
    """
    logs = (
        _turns(turns, id_col)
        .select("id", "turn", F.unhex(_said()).alias("said"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "said"))).alias("turns"))
        .select("id", prefix_digests("turns.said").alias("prefixes"))
    )
    logs = stored(logs, "conversation-prefixes")
    whole = (
        logs.select("id", F.element_at("prefixes", -1).alias("digest"))
        .groupBy("digest")
        .agg(F.min("id").alias(id_col), F.count(F.lit(1)).alias("logs"))
    )
    longer = F.slice("prefixes", 1, F.size("prefixes") - 1)
    continued = logs.select(F.explode(longer).alias("digest")).distinct()
    return whole.join(continued, "digest", "left_anti").select(id_col, "logs")


def render_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per maximal conversation: ``id_col``, ``logs``, ``n_turns`` and its ``text`` with marked turns.

    Turns are ordered by number, those without one first; rows repeated in a
    conversation count once.  Null texts are empty and null roles ``unknown``.
    Rows without a conversation id form one conversation.  Other columns are
    not read, and an empty table gives an empty result.
    """
    kept = stored(maximal_conversations(turns, id_col), "maximal-conversations").withColumnRenamed(id_col, "kept_id")
    rows = _turns(turns, id_col)
    rows = rows.join(kept, rows["id"].eqNullSafe(kept["kept_id"])).groupBy("id", "logs")
    # the digest orders turns with the same number as in the comparison
    ordered = F.sort_array(F.collect_list(F.struct("turn", _said().alias("said"), "role", "text")))
    return rows.agg(ordered.alias("turns")).select(
        F.col("id").alias(id_col),
        "logs",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", _rendered), "\n").alias("text"),
    )


def _turns(turns: DataFrame, id_col: str) -> DataFrame:
    return turns.select(
        F.col(id_col).alias("id"), "turn", F.coalesce("role", F.lit(NO_ROLE)).alias("role"), text_of("text").alias("text")
    ).distinct()


def _said() -> Column:
    """Digest of a turn.  Role and text are hashed apart, so a line break in a role moves nothing into the text."""
    return F.sha2(F.concat(F.sha2("role", 256), F.sha2("text", 256)), 256)


def _rendered(turn: Column) -> Column:
    def plain(part: Column) -> Column:
        return F.replace(part, F.lit(MARK), F.lit(MARK_APART))

    return F.concat(F.lit(TURN_BEGIN), plain(turn["role"]), F.lit("\n"), plain(turn["text"]), F.lit(TURN_END))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``conversations``, collapsed to maximal ones and rendered."""
    return render_conversations(corpus_table(spark, data_dir, "conversations"))
