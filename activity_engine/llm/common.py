"""What the corpus operators share: session settings, intermediate tables, whole-group batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.session import configure, stored
from activity_engine.sources.tables import read_table

# Texts can be long, so few go to a Python worker at a time, and fewer the longer they are.
ARROW_ROWS = "1000"
ARROW_BYTES = "4m"

# Tasks of one shuffle take their count from the session.
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings that the operators rely on."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BYTES)
    return spark


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, after ``prepare``."""
    return read_table(prepare(spark), data_dir, name)


def text_of(column: str | Column) -> Column:
    """The text, null counting as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def kept_rows(docs: DataFrame, marked: DataFrame, id_col: str, digest: Column) -> DataFrame:
    """The rows of ``docs`` that ``marked`` keeps, with all their columns.

    ``marked`` has the ``id``, the text's ``digest`` and ``kept`` for every row;
    ``digest`` computes that digest on ``docs``.  A row goes by id and text, so
    an id used for two texts loses only one of them.  Of rows that repeat both,
    one stays.  Missing ids are one id.
    """
    decided = marked.groupBy("id", "digest").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    decided = decided.filter("NOT kept OR n > 1").select(F.struct("id", "digest").alias("__decided"), F.col("kept").alias("__kept"))
    decided = stored(decided, "decided-rows")
    keyed = docs.select("*", F.struct(docs[id_col].alias("id"), digest.alias("digest")).alias("__row"))
    same = keyed["__row"].eqNullSafe(decided["__decided"])
    others = keyed.join(decided, same, "left_anti")
    repeated = decided.filter("__kept")
    if not repeated.isEmpty():
        others = others.unionByName(keyed.join(repeated, same, "left_semi").dropDuplicates(["__row"]))
    return others.drop("__row")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def whole_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], least_rows: int = 20_000
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that never cut a group, with the group number of each row.

    The input is sorted so that rows with equal integer ``keys`` are adjacent.
    Batches are joined until ``least_rows`` rows have come, and the last
    group waits for the next batch, so a table holds that many rows and one
    group more at most.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        table = pa.Table.from_batches(held)
        number = _group_numbers(table, keys)
        cut = int(np.searchsorted(number, number[-1]))
        if cut:
            yield table.slice(0, cut), number[:cut]
        held = table.slice(cut).combine_chunks().to_batches()
        rows = 0 if cut else rows - least_rows
    if held:
        table = pa.Table.from_batches(held)
        if table.num_rows:
            yield table, _group_numbers(table, keys)


def _group_numbers(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)
