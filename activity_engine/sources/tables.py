"""Readers for the record tables of a data folder.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``):
``repo_records``, ``commit_records``, ``contributor_records`` (landed
records with their lineage) and ``landing_files`` (the listing of every
landed file).  Reads are lazy, so later filters and projections reach the
Parquet scan (``PushedFilters``, pruned ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_engine.sources.schemas import PAYLOADS, PER_REPO_SOURCES, RECORD_TABLES

RECORD_TABLE_NAMES = ("repo_records", "commit_records", "contributor_records", "landing_files")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def repo_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_records")


def commit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commit_records")


def contributor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contributor_records")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def record_schema(source: str) -> T.StructType:
    """Declared schema of a record table: lineage columns, then the payload."""
    lineage = [
        T.StructField("source_file", T.StringType()),
        T.StructField("org", T.StringType()),
        T.StructField("extract_date", T.DateType()),
    ]
    if source in PER_REPO_SOURCES:
        lineage.append(T.StructField("repo", T.StringType()))
    return T.StructType(lineage + list(PAYLOADS[source].fields))


def read_records(spark: SparkSession, data_dir: str, source: str, extract_date: str | None = None) -> DataFrame:
    """A record table read with its declared schema, optionally one snapshot only.

    The snapshot filter is pushed to the Parquet scan, which skips row groups
    (or, on a date-partitioned copy, whole folders) of other dates.
    """
    df = spark.read.schema(record_schema(source)).parquet(table_path(data_dir, RECORD_TABLES[source]))
    if extract_date is not None:
        df = df.filter(F.col("extract_date") == F.lit(extract_date).cast("date"))
    return df
