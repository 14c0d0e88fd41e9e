"""Landing operators: path parsing, page audits, snapshot choice, selection and paging.

A landing root holds JSON-array pages at
``org=O/extract_date=D/source=S[/repo=R]/NAME``.  These operators work on a
file listing (``path``, ``size_bytes``) and on record rows carrying their
``source_file``, so they run the same over a Parquet copy of the landing or
over a live scan of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_engine.functions import paths
from activity_engine.functions.timestamps import landing_text, parse_timestamp, window_cutoff
from activity_engine.operators.numbering import number_rows, page_of
from activity_engine.operators.silver import active_repos_lenient
from activity_engine.sources.schemas import PER_REPO_SOURCES

PAGE_SIZE = 100


# --- paths ---------------------------------------------------------------


def path_partitions(files: DataFrame, path: str = "path") -> DataFrame:
    """Organization, date, source, repository, file name and page of each path.

    Values are percent-decoded ('+' stays '+'); a missing segment is null;
    a date that is not a real ``YYYY-MM-DD`` is null.
    """
    name = paths.file_name(path)
    return files.select(
        F.col(path).alias("path"),
        paths.segment_value(path, "org").alias("org"),
        paths.date_value(paths.segment_value(path, "extract_date")).alias("extract_date"),
        paths.segment_value(path, "source").alias("source"),
        paths.segment_value(path, "repo").alias("repo"),
        name.alias("file_name"),
        paths.page_number(name).alias("page"),
    )


def page_files(files: DataFrame) -> DataFrame:
    """The page files of a listing, with their partition values.

    A page file sits at ``.../org=O/extract_date=D/source=S/[repo=R/]NAME``
    with S = repos (no repo=) or commits / contributors (with repo=), NAME a
    ``page=<digits>.json`` or ``part-*`` file, and more than zero bytes.
    Other files, unknown sources and pages lacking a needed repo= are left out.
    Other columns of the listing stay.
    """
    p = F.col("path")
    pat = paths.PAGE_PATH_PATTERN
    repo_seg = F.regexp_extract(p, pat, 5)
    parsed = files.filter(p.rlike(pat)).select(
        *files.columns,
        paths.percent_decode(F.regexp_extract(p, pat, 2)).alias("org"),
        paths.date_value(paths.percent_decode(F.regexp_extract(p, pat, 3))).alias("extract_date"),
        paths.percent_decode(F.regexp_extract(p, pat, 4)).alias("source"),
        F.when(repo_seg != "", paths.percent_decode(F.regexp_extract(p, pat, 6))).alias("repo"),
        F.regexp_extract(p, pat, 7).alias("file_name"),
    )
    per_repo = F.col("source").isin(list(PER_REPO_SOURCES))
    return parsed.filter(
        F.col("file_name").rlike(paths.PAGE_NAME_PATTERN)
        & (F.col("size_bytes") > 0)
        & (
            ((F.col("source") == "repos") & F.col("repo").isNull())
            | (per_repo & F.col("repo").isNotNull())
        )
    ).drop("file_name")


def record_items(records: dict[str, DataFrame]) -> DataFrame:
    """Items per (source, source_file): rows and rows of type exactly 'Anonymous'.

    Counted map-side per file before any join, so each page becomes one row.
    """
    parts = []
    for source, df in records.items():
        anonymous = F.col("type") == "Anonymous" if source == "contributors" else F.lit(False)
        parts.append(
            df.select(F.lit(source).alias("source"), "source_file", anonymous.alias("_anon"))
            .groupBy("source", "source_file")
            .agg(F.count(F.lit(1)).alias("item_count"), F.count_if("_anon").alias("anonymous_items"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def scan_page_files(files: DataFrame, items: DataFrame) -> DataFrame:
    """One row per page file with its item count; an empty page gives 0."""
    pages = page_files(files)
    joined = pages.join(
        items.withColumnRenamed("source_file", "path"), ["path", "source"], "left"
    )
    return joined.select(
        "path", "org", "extract_date", "source", "repo",
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce("anonymous_items", F.lit(0)).cast("long").alias("anonymous_items"),
    )


def landing_audit(page_counts: DataFrame) -> DataFrame:
    """Per (org, date, source, repo): items counted raw, and anonymous contributors.

    ``anonymous_count`` is null for sources other than contributors.  A
    repository whose only pages are empty shows 0.
    """
    return page_counts.groupBy("org", "extract_date", "source", "repo").agg(
        F.sum("item_count").cast("long").alias("item_count"),
        F.when(F.col("source") == "contributors", F.sum("anonymous_items"))
        .cast("long")
        .alias("anonymous_count"),
    )


# --- snapshots -----------------------------------------------------------


def snapshots(files: DataFrame) -> DataFrame:
    """Distinct (org, extract_date) holding at least one file of any kind."""
    parsed = path_partitions(files)
    return (
        parsed.filter(F.col("org").isNotNull() & F.col("extract_date").isNotNull())
        .select("org", "extract_date")
        .distinct()
    )


def resolve_snapshot(files: DataFrame, org: str | None = None, extract_date: str | date | None = None) -> DataFrame:
    """The snapshot to audit: the requested one, else the greatest org and its latest date.

    The org is chosen first, so a requested date must exist in it.  Collects
    the one chosen key; raises ``FileNotFoundError`` naming what is missing.
    """
    snaps = snapshots(files)
    if org is None:
        org = snaps.agg(F.max("org")).first()[0]
        if org is None:
            raise FileNotFoundError("the landing holds no snapshot")
    snaps = snaps.filter(F.col("org") == org)
    if extract_date is not None:
        snaps = snaps.filter(F.col("extract_date") == F.lit(extract_date).cast("date"))
    chosen = snaps.orderBy(F.col("extract_date").desc()).limit(1)
    if not chosen.take(1):
        asked = f"org={org}" if extract_date is None else f"org={org} extract_date={extract_date}"
        raise FileNotFoundError(f"no landed snapshot {asked}")
    return chosen


def window_cutoffs(records: DataFrame, days: int = 30) -> DataFrame:
    """Start of the commit window of each landed snapshot, as timestamp and text."""
    if days < 0:
        raise ValueError("days must not be negative")
    since = window_cutoff(F.col("extract_date"), days)
    return (
        records.select("org", "extract_date")
        .distinct()
        .select("org", "extract_date", since.alias("since_ts"))
        .withColumn("since_text", landing_text(F.col("since_ts")))
    )


# --- reconciliation ------------------------------------------------------


def landing_reconciliation(commits: DataFrame) -> DataFrame:
    """Per snapshot and repository: landed rows, distinct shas, shas new to the repository.

    Rows are first counted per (org, repo, sha, extract_date) with a partial
    aggregate, so copies of one commit -- however many -- collapse map-side
    before anything moves.  The first-seen window then sees at most one row
    per snapshot for each commit, and the per-snapshot figures are a final
    small aggregate.
    """
    first_seen = Window.partitionBy("org", "repo", "sha")
    per_sha = (
        commits.groupBy("org", "repo", "sha", "extract_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("first_date", F.min("extract_date").over(first_seen))
    )
    return per_sha.groupBy("org", "extract_date", "repo").agg(
        F.sum("rows").cast("long").alias("landed_rows"),
        F.count_if(F.col("sha").isNotNull()).alias("distinct_shas"),
        F.count_if(F.col("sha").isNotNull() & (F.col("extract_date") == F.col("first_date"))).alias("new_shas"),
    )


# --- paging --------------------------------------------------------------


def commit_page_order() -> list[Column]:
    """Landing order of commits: author date descending (null last), sha, file."""
    return [
        parse_timestamp(F.col("commit.author.date")).desc_nulls_last(),
        F.col("sha").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
    ]


def paginate(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Add ``position`` (1..) and ``page`` within each group, pages of ``size``."""
    if size <= 0:
        raise ValueError("page size must be positive")
    numbered = number_rows(df, group, order)
    return numbered.withColumn("page", page_of("position", size))


def paginate_commits(commits: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Commit records numbered into landing pages per (org, extract_date, repo)."""
    paged = paginate(commits, ["org", "extract_date", "repo"], commit_page_order(), size)
    return paged.select(
        "org", "extract_date", "repo", "position", "page", "sha",
        parse_timestamp(F.col("commit.author.date")).alias("commit_timestamp"),
    )


# --- selection for landing ------------------------------------------------


def select_active_repos(repos: DataFrame, limit: int = 200) -> DataFrame:
    """Landing-time choice of repositories per (org, extract_date).

    Flags false or null, then the most recently pushed by ``pushed_at``
    compared as text (null as the empty text), ties by name then id; the
    first ``limit`` are kept, repeats included.  Adds ``selection_rank``.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    order = [
        F.coalesce(F.col("pushed_at"), F.lit("")).desc(),
        F.col("name").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.to_json(F.struct(*[c for c in repos.columns if c != "source_file"])).asc(),
    ]
    w = Window.partitionBy("org", "extract_date").orderBy(*order)
    return (
        active_repos_lenient(repos)
        .withColumn("selection_rank", F.row_number().over(w))
        .filter(F.col("selection_rank") <= limit)
    )


def commits_to_land(commits: DataFrame, days: int = 30) -> DataFrame:
    """Commit records authored on or after their snapshot date minus ``days``.

    Null or junk dates drop; there is no upper bound; repeats stay.
    """
    if days < 0:
        raise ValueError("days must not be negative")
    ts = parse_timestamp(F.col("commit.author.date"))
    return commits.filter(ts >= window_cutoff(F.col("extract_date"), days))


def requested_repos(records: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """The (org, extract_date, repo) to land: every repository with rows, or ``names``.

    With ``names``, each name is requested in every snapshot of the records;
    an empty list is an error.
    """
    snaps = records.select("org", "extract_date")
    if names is None:
        return records.select("org", "extract_date", "repo").distinct()
    names = list(names)
    if not names:
        raise ValueError("names must not be empty; pass None for all repositories")
    return snaps.distinct().withColumn("repo", F.explode(F.array(*[F.lit(n) for n in names])))
