"""Loading commits into a table that passes its checks, with unusable records in quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_engine.functions.timestamps import parse_timestamp
from activity_engine.operators.common import ascending, first_per_key
from activity_engine.operators.quality import duplicate_key_count
from activity_engine.operators.silver import flatten_commits

KEYS = ["org", "repo_name", "sha"]
LISTING = ["org", "extract_date", "repo_name"]


def rejection_reason(sha: Column, timestamp: Column) -> Column:
    """Why a commit is unusable, null for a usable one; a missing sha comes first."""
    missing = F.coalesce(sha, F.lit("")) == ""
    return F.when(missing, "missing_sha").when(timestamp.isNull(), "unusable_date")


def check_accepted(commits: DataFrame) -> None:
    """Raise ``ValueError`` if a key is repeated or a timestamp is null."""
    repeated = duplicate_key_count(commits, KEYS).first()[0]
    undated = commits.filter("commit_timestamp IS NULL").count()
    if repeated or undated:
        raise ValueError(f"accepted commits hold {repeated} repeated keys and {undated} null timestamps")


def load_commits(records: DataFrame, root: str) -> DataFrame:
    """Write usable commits to ``root/commits`` and the others to ``root/quarantine``.

    Of the usable rows of a commit the earliest snapshot's is accepted.  A
    quarantined record is kept as it landed, with its ``reason``.  Returns what
    became of the rows of each listing; rejected and accepted rows are counted
    in the written tables.
    """
    spark = records.sparkSession
    reason = rejection_reason(F.col("sha"), parse_timestamp(F.col("commit.author.date")))
    records.withColumn("reason", reason).filter("reason IS NOT NULL").write.parquet(f"{root}/quarantine")

    flat = flatten_commits(records)
    usable = rejection_reason(F.col("sha"), F.col("commit_timestamp")).isNull()
    others = [c for c in flat.columns if c not in [*KEYS, "extract_date"]]
    first_per_key(flat.filter(usable), KEYS, ascending(["extract_date", *others])).write.parquet(f"{root}/commits")
    accepted = spark.read.parquet(f"{root}/commits")
    check_accepted(accepted)

    quarantined = spark.read.parquet(f"{root}/quarantine").withColumnRenamed("repo", "repo_name")
    landed = flat.select(*LISTING, F.when(usable, "usable").otherwise("rejected").alias("fate"))
    fates = landed.unionByName(quarantined.select(*LISTING, F.col("reason").alias("fate"))).unionByName(
        accepted.select(*LISTING, F.lit("accepted").alias("fate"))
    )

    def rows(*names: str) -> Column:
        return F.count_if(F.col("fate").isin(*names))

    return fates.groupBy(*LISTING).agg(
        rows("usable", "rejected").alias("landed_rows"),
        rows("missing_sha").alias("missing_sha"),
        rows("unusable_date").alias("unusable_date"),
        (rows("usable") - rows("accepted")).alias("repeated_rows"),
        rows("accepted").alias("accepted_rows"),
    )
