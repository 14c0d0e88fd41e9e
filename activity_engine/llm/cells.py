"""Comparing all rows of a cell with each other, however large the cell is.

A cell with more rows than a task should hold is cut into blocks, and each
pair of blocks becomes a group of its own.  Every pair of rows of the cell
meets in exactly one group, and a group holds two blocks at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_engine.llm.common import shuffle_partitions
from activity_engine.session import stored

#: Columns of the blocks that meet in a group, and of the row's own block.
LOW, HIGH, OWN = "block_low", "block_high", "block_own"


def meeting_groups(rows: DataFrame, keys: Sequence[str], member: str, block_rows: int) -> DataFrame:
    """``rows`` with the groups in which they meet, each group's rows adjacent.

    ``keys`` (never null) name the cell.  Rows go to blocks by the hash of
    ``member``, which must differ between most rows of a cell.  Compare two
    rows only if their ``OWN`` blocks differ or ``LOW`` equals ``HIGH``.
    """
    large = stored(
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > block_rows)
        .select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")),
        "large-cells",
    )
    own = F.pmod(F.xxhash64(member), F.coalesce("blocks", F.lit(1))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    met = rows.join(large, list(keys), "left").withColumn(OWN, own).withColumn("other", others)
    met = met.select(*rows.columns, OWN, F.least(OWN, "other").alias(LOW), F.greatest(OWN, "other").alias(HIGH))
    groups = [*keys, LOW, HIGH]
    return met.repartition(shuffle_partitions(rows.sparkSession), *groups).sortWithinPartitions(*groups)
