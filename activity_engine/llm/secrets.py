"""Secrets in texts, told from copied examples by who else has them.

Every value that looks like a credential is hashed, and the hash is counted
over the whole corpus by distinct repositories and owners.  A value that many
owners have, or that fills many repositories of a few, is an example that gets
copied; one in few hands and few places that looks random may be live.  Values without a telling name or form are reported only
if the counts speak for them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_engine.llm.common import corpus_table, text_of
from activity_engine.session import stored

ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
LEAST_ASSIGNED = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")

# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "opaque")

# Values in the hands of more owners, or in more repositories, than this are examples.
MOST_OWNERS = 2
MOST_REPOSITORIES = 20

# A random value has about log2 of its alphabet; prose and patterns have less.
LEAST_ENTROPY = 3.0
PLACEHOLDERS = ("example", "changeme", "placeholder", "yourkey", "your_", "dummy", "xxxx", "1234567890", "abcdef123")

SPAN = "struct<kind:string,start:int,end:int,digest:string,random:boolean>"


def looks_random(value: str) -> bool:
    """Whether a value could come from a generator: mixed symbols, no placeholder."""
    low = value.lower()
    if any(p in low for p in PLACEHOLDERS):
        return False
    n = len(value)
    return -sum(k / n * math.log2(k / n) for k in Counter(value).values()) >= LEAST_ENTROPY


def candidate_spans(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)``: base kinds leftmost without overlap, and opaque values beside them."""
    found = []
    low = text.lower()
    if any(name in low for name in ASSIGNED_NAMES):
        found += [("assign", *m.span(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    base = list(found)
    for m in OPAQUE.finditer(text):
        value = m[0]
        mixed = any(c.isdigit() for c in value) and any(c.isupper() for c in value) and any(c.islower() for c in value)
        if mixed and not any(s < m.end() and m.start() < e for _, s, e, _ in base):
            found.append(("opaque", *m.span(), value))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_candidates(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """One row per row of ``docs``, with its candidate spans; values leave the task only as hashes."""
    source = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(repository_col).cast("string").alias("repository"),
        F.col(owner_col).cast("string").alias("owner"),
        text_of(text_col).alias("text"),
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.string()), ("random", pa.bool_())])
        )
        for batch in batches:
            spans = [
                [
                    (k, s, e, hashlib.sha256(v.encode()).hexdigest(), looks_random(v))
                    for k, s, e, v in candidate_spans(text.as_py())
                ]
                for text in batch["text"]
            ]
            yield pa.record_batch([*batch.columns[:4], pa.array(spans, kind)], [*batch.schema.names[:4], "spans"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(find, f"row long, id {kind}, repository string, owner string, spans array<{SPAN}>")


def ownership(candidates: DataFrame) -> DataFrame:
    """``(digest, repositories, owners)``: how many distinct ones have each value.  Null is one like any other."""
    uses = candidates.select("owner", "repository", F.explode("spans.digest").alias("digest"))
    return (
        uses.distinct()
        .groupBy("digest", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("digest")
        .agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    )


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "repository",
    owner_col: str = "owner",
    most_owners: int = MOST_OWNERS,
    most_repositories: int = MOST_REPOSITORIES,
) -> DataFrame:
    """One row per row of ``docs`` with its secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base spans, which are
    always reported; ``base_sha256`` is the hash of their list.  ``spans``
    lists them with the opaque values that look random and that at most
    ``most_owners`` owners have in at most ``most_repositories`` repositories,
    as ``kind:start:end`` in code points.  ``n_live`` and ``n_copied`` count the
    listed spans that look live and those that more have.  ``repositories`` and
    ``owners`` say for each listed span how many have its value.  Null texts
    count as empty, repeated rows are scanned each, and other columns are not
    read.  An empty table gives an empty result.
    """
    candidates = stored(find_candidates(docs, id_col, text_col, repository_col, owner_col), "secret-candidates")
    owners = stored(ownership(candidates), "secret-owners")
    spans = (
        candidates.select("row", "id", F.explode("spans").alias("span"))
        .withColumn("digest", F.col("span.digest"))
        .join(owners, "digest")
        .withColumn("copied", (F.col("owners") > most_owners) | (F.col("repositories") > most_repositories))
        .withColumn("live", ~F.col("copied") & F.col("span.random"))
        .filter((F.col("span.kind") != "opaque") | F.col("live"))
    )
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind"))
    written = F.concat_ws(":", "span.kind", "span.start", "span.end")
    listed = spans.groupBy("row", "id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("span.start").alias("start"),
                    order.alias("order"),
                    written.alias("span"),
                    "live",
                    "copied",
                    "repositories",
                    "owners",
                )
            )
        ).alias("found")
    )
    none = candidates.filter(F.size("spans") == 0).select("row", "id", F.array().cast(listed.schema["found"].dataType).alias("found"))
    # rows whose only candidates were opaque and not reported
    unlisted = candidates.filter(F.size("spans") > 0).join(listed.select("row"), "row", "left_anti")
    rest = unlisted.select("row", "id", F.array().cast(listed.schema["found"].dataType).alias("found"))
    count = lambda k: F.size(F.filter("found", lambda s: s["order"] == k + 1)).cast("long")
    base = F.array_join(F.transform(F.filter("found", lambda s: s["order"] < len(KINDS)), lambda s: s["span"]), ",")
    return (
        none.unionByName(rest)
        .unionByName(listed)
        .select(
            F.col("id").alias(id_col),
            count(0).alias("n_assign"),
            count(1).alias("n_access"),
            count(2).alias("n_hex"),
            F.sha2(base, 256).alias("base_sha256"),
            F.array_join("found.span", ",").alias("spans"),
            F.size(F.filter("found", lambda s: s["live"])).alias("n_live"),
            F.size(F.filter("found", lambda s: s["copied"])).alias("n_copied"),
            F.col("found.repositories").alias("repositories"),
            F.col("found.owners").alias("owners"),
        )
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``; each document is a repository of its source."""
    docs = corpus_table(spark, data_dir, "documents")
    return scan_secrets(docs, repository_col="doc_id", owner_col="source")
