"""How many authors an organization reaches, from small weekly summaries.

Every week keeps one sketch of its authors per organization.  Sketches of
several weeks merge into one that counts an author once, so spans of weeks are
answered without the commits, and a new week costs only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.functions.timestamps import date_start, utc_date

# 2 ** 13 registers: a standard error of about 1 %.
SKETCH_SIZE = 13
SPANS = (1, 4, 13)


def summarise_weeks(timeline: DataFrame, root: str) -> None:
    """Store the author sketches of the weeks in ``timeline``, which replace those of the same weeks.

    ``timeline`` has every author's active weeks (``org``, ``author_login``,
    ``activity_week``); rows without a week are left out.
    """
    dated = timeline.filter("activity_week IS NOT NULL")
    sketches = dated.groupBy("org", utc_date("activity_week").alias("week")).agg(
        F.hll_sketch_agg("author_login", F.lit(SKETCH_SIZE)).alias("authors")
    )
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(root)


def author_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated authors in the 1, 4 and 13 weeks up to each stored week of an organization."""
    weeks = spark.read.schema("org string, authors binary, week date").parquet(root)
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(SPANS) - 1))).alias("ago")
    seen = weeks.select("org", "week", "authors", ago).withColumn("week", F.date_add("week", F.col("ago") * 7))
    merged = {n: F.hll_union_agg(F.when(F.col("ago") < n, F.col("authors"))) for n in SPANS}
    spans = seen.groupBy("org", "week").agg(
        *[F.hll_sketch_estimate(sketch).alias(f"authors_{n}w") for n, sketch in merged.items()], F.min("ago").alias("latest")
    )
    # a week of its own began the span
    return spans.filter("latest = 0").select("org", date_start("week").alias("activity_week"), *[f"authors_{n}w" for n in SPANS])
