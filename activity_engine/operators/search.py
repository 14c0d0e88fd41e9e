"""Full-text search in commit messages with an index that grows by the new commits.

Under one root lie, per addition R:

* ``docs/run=R/`` -- each new message with a number of its own, its number of
  words and, if the commit had another message before, the addition that held it;
* ``words/run=R/bucket=B/`` -- how often each word occurs in each message, which
  stands there by its number, as a sha would take most of the room;
* ``runs/`` -- the size of every addition, written last.

An addition that stops before its entry in ``runs`` has changed nothing.  One
runs at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from activity_engine.operators.common import top_per_group
from activity_engine.session import stored

BUCKETS = 64
# How soon further occurrences of a word stop to count, and how much long messages lose.
SATURATION, LENGTH_SHARE = 1.2, 0.75

_DOCS = "id long, sha string, message string, length int, replaces string, replaced_id long, replaced_length int, run string"
_WORDS = "word string, id long, length int, times int, run string, bucket int"


def words_of(text: str | Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


@F.arrow_udf(ArrayType(StructType().add("word", StringType()).add("times", IntegerType())))
def _occurrences(words: pa.Array) -> pa.Array:
    """Each message's different words and how often they occur in it."""
    counts = [Counter(w) for w in words.to_pylist()]
    word = pa.array([w for c in counts for w in c], pa.string())
    times = pa.array([n for c in counts for n in c.values()], pa.int32())
    offsets = pa.array(accumulate(map(len, counts), initial=0), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([word, times], ["word", "times"]))


def _bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def _runs(spark: SparkSession, root: str) -> list[str]:
    try:
        return [r["run"] for r in spark.read.parquet(f"{root}/runs").select("run").collect()]  # a row per addition
    except AnalysisException:
        return []


def _documents(spark: SparkSession, root: str, runs: list[str]) -> DataFrame:
    return spark.read.schema(_DOCS).parquet(f"{root}/docs").filter(F.col("run").isin(runs))


def _replaced(docs: DataFrame) -> DataFrame:
    return docs.filter("replaces IS NOT NULL").select(F.col("replaced_id").alias("id"), F.col("replaces").alias("run"))


def add_messages(flat: DataFrame, root: str) -> int:
    """Add the messages of flat commits to the index under ``root``; returns how many were new.

    A commit stands for its smallest message; one that is known with a smaller
    or the same message is passed over.  Commits without sha or message are
    left out.
    """
    spark = flat.sparkSession
    runs, run = _runs(spark, root), uuid.uuid4().hex
    docs = flat.filter("sha IS NOT NULL AND message IS NOT NULL").groupBy("sha").agg(F.min("message").alias("message"))
    if runs:
        # only a smaller message replaces another, so the smallest is the one that counts
        current = F.min(F.struct("message", "run", "id", "length")).alias("current")
        known = _documents(spark, root, runs).groupBy("sha").agg(current)
        old = {"message": "old", "run": "replaces", "id": "replaced_id", "length": "replaced_length"}
        known = known.select("sha", *[F.col(f"current.{c}").alias(name) for c, name in old.items()])
        docs = docs.join(known, "sha", "left").filter("old IS NULL OR message < old").drop("old")
    else:
        docs = docs.withColumns({"replaces": F.lit(None).cast("string"), "replaced_id": F.lit(None).cast("long"), "replaced_length": F.lit(None).cast("int")})
    docs.withColumns({"id": F.monotonically_increasing_id(), "length": F.size(words_of("message"))}).write.parquet(f"{root}/docs/run={run}")

    new = _documents(spark, root, [run])
    words = new.select("id", "length", F.explode(_occurrences(words_of("message"))).alias("found"))
    words = words.select("found.word", "id", "length", "found.times", _bucket("found.word").alias("bucket"))
    # adaptive execution splits the buckets of very frequent words
    words.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{root}/words/run={run}")
    size = new.agg(
        F.count(F.lit(1)).alias("added"), F.count("replaces").alias("replaced"),
        F.coalesce(F.sum("length") - F.coalesce(F.sum("replaced_length"), F.lit(0)), F.lit(0)).alias("words"),
    )
    entry = size.select(F.lit(run).alias("run"), "added", "replaced", "words").coalesce(1)
    entry.write.mode("append").parquet(f"{root}/runs")
    return new.count()


def search_messages(spark: SparkSession, root: str, queries: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` best messages for each query by BM25: ``query``, ``rank``, ``sha`` and ``score``.

    Reads only the buckets of the queries' words.  A query without words, or
    with none that occurs, gives no rows.
    """
    runs = _runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no messages have been added under {root}")
    asked = spark.createDataFrame([(q,) for q in queries], "query string").distinct()
    asked = asked.select("query", F.explode(F.array_distinct(words_of("query"))).alias("word"))
    wanted = asked.select("word", _bucket("word").alias("bucket")).distinct().collect()  # the queries' own words
    found = spark.read.schema(_WORDS).parquet(f"{root}/words").filter(
        F.col("run").isin(runs) & F.col("bucket").isin([w["bucket"] for w in wanted]) & F.col("word").isin([w["word"] for w in wanted])
    )
    known = _documents(spark, root, runs)
    found = found.join(_replaced(known), ["id", "run"], "left_anti")
    held = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    size = spark.read.parquet(f"{root}/runs").agg(F.sum("added") - F.sum("replaced"), F.sum("words")).first()
    docs, mean = size[0], (size[1] / size[0] if size[0] else 0.0) or 1.0
    rarity = F.log(1 + (docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    long = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + long)
    scored = found.join(F.broadcast(asked), "word").join(F.broadcast(held), "word").groupBy("query", "run", "id")
    scored = stored(scored.agg(F.round(F.sum(weight), 6).alias("score")), "scores")
    least = top_per_group(scored, ["query"], [F.desc("score")], k).groupBy("query").agg(F.min("score").alias("least"))
    best = scored.join(F.broadcast(least), "query").filter("score >= least").join(known.select("id", "run", "sha"), ["id", "run"])
    top = top_per_group(best, ["query"], [F.desc("score"), F.asc("sha")], k).groupBy("query").agg(F.sort_array(F.collect_list(F.struct(-F.col("score"), "sha", "score"))).alias("hits"))
    return top.select("query", F.posexplode("hits").alias("at", "hit")).select("query", (F.col("at") + 1).alias("rank"), "hit.sha", "hit.score")
