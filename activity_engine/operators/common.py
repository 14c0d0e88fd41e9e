"""Shared building blocks: ordered dedup, top-k per group, lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def ascending(cols: Sequence[str]) -> list[Column]:
    """Ascending order on ``cols`` with nulls last (strings by code point)."""
    return [F.col(c).asc_nulls_last() for c in cols]


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every ``keys`` group in ``order``.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so each map task sends at most ``k`` rows per key: a hot key
    is pre-reduced map-side instead of arriving whole at one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) <= k).drop(_RANK)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (nulls equal): the first in ``order``."""
    return top_per_group(df, keys, order, 1)


def lookup(df: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join ``df`` with a dimension on ``keys``.

    No hint is given: the dimension's size is measured at runtime by adaptive
    execution, which broadcasts it only below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise keeps a
    sort-merge join whose skewed partitions it splits.
    """
    return df.join(dim, list(keys), how)

