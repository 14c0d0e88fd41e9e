"""Which tokens of two tokenizers cover the same bytes of a text.

All tokens of both sides, laid out along the text, are sorted by where they
begin, and a running maximum of where they end closes a group wherever a token
begins at or behind it: there both sides end a token.  Within the groups every
overlap is a link.  Counted over a corpus, links show which tokens of one
vocabulary stand for which of the other.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_engine.llm.common import corpus_table, text_of
from activity_engine.llm.pieces import MODEL_FILE, SPACE, piece_processor
from activity_engine.session import stored

RANKS_FILE = "byte_bpe_50k.tiktoken"

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Linked id pairs that are sent to every executor, at most; beyond that the counts are joined by shuffling.
BROADCAST_PAIRS = 3_000_000

# Characters of text that a task lays out at a time.
LAID_OUT = 250_000

LINKS = "array<struct<a: int, b: int, links: int>>"


class TokenBytes:
    """The bytes of each token of a vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_level(path: str) -> tuple[tiktoken.Encoding, TokenBytes]:
    """The byte-level tokenizer of a file of tokens and their ranks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = sorted(ranks, key=ranks.__getitem__)
    return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), TokenBytes(tokens)


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> TokenBytes:
    """The pieces of a SentencePiece model, spaces and byte pieces written out."""
    model = piece_processor(path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return TokenBytes([
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
    ])


@lru_cache(maxsize=2)
def decimals(last: int) -> np.ndarray:
    """The digits of every number up to ``last``, zero bytes behind them."""
    numbers = np.array([str(i).encode() for i in range(last + 1)])
    return numbers.view(np.uint8).reshape(last + 1, -1)


class Alignment:
    """Tokens ``a`` and ``b`` of one line of text, whose lengths in bytes add up to the same."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray) -> None:
        self.a, self.b = a, b
        a_end, b_end = np.cumsum(a_lengths), np.cumsum(b_lengths)
        start, end = np.concatenate([a_end - a_lengths, b_end - b_lengths]), np.concatenate([a_end, b_end])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, start))
        reached = np.maximum.accumulate(end[order])
        begins = np.ones(len(order), bool)
        begins[1:] = start[order][1:] >= reached[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(begins) - 1
        self.groups = int(begins.sum())
        self.a_group, self.b_group = group[: len(a)], group[len(a) :]
        # the tokens of the other side that end behind a token's start and start before its end
        first = np.searchsorted(b_end, a_end - a_lengths, side="right")
        times = np.searchsorted(b_end - b_lengths, a_end, side="left") - first
        self.link_a = np.repeat(np.arange(len(a)), times)
        self.link_b = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - first, times)

    def written(self) -> tuple[bytes, np.ndarray]:
        """Groups as ``a1,a2|b1;a3|b2``, all in one line, and where each group's text ends, its semicolon included."""
        ids = np.concatenate([self.a, self.b])
        group = np.concatenate([self.a_group, self.b_group])
        side = np.repeat([0, 1], [len(self.a), len(self.b)])
        order = np.lexsort((side, group))
        ids, group, side = ids[order], group[order], side[order]
        last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)
        digits = decimals(int(ids.max(initial=0)) | 0xFFFF)
        mark = np.where(last, np.where(side == 0, ord("|"), ord(";")), ord(",")).astype(np.uint8)
        shown = np.column_stack([digits[ids], mark])
        size = np.cumsum(np.count_nonzero(shown, axis=1))
        return shown[shown != 0].tobytes(), size[last & (side == 1)]


def aligned_tokens(
    docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Both tokenizers' tokens of every text, grouped where they end together.

    A is the byte-level vocabulary on a space and the text, B the SentencePiece
    model on the text, to which it adds the space itself.  Columns ``id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``) and ``links`` (how often each two ids overlap).
    Marks of special tokens are plain text.  Null and empty texts, and those
    that either side cannot write back byte for byte, have no tokens.  Rows
    stay as they are, repeated ones included; other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (a_encoder, a_bytes), b_encoder, b_bytes = byte_level(ranks_path), piece_processor(model_path), piece_bytes(model_path)
        for batch in batches:
            at = 0
            tokens, size = [], 0
            for row, text in enumerate(batch["text"], 1):
                line = text.as_py()
                tokens.append(_tokens(line, a_encoder, a_bytes, b_encoder, b_bytes))
                size += len(line)
                if size >= LAID_OUT or row == len(batch):
                    yield _aligned(batch["id"][at:row], tokens, a_bytes, b_bytes)
                    at, tokens, size = row, [], 0

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(align, f"id {id_type}, n_a long, n_b long, n_groups long, groups string, links {LINKS}")


def _tokens(text: str, a_encoder, a_bytes: TokenBytes, b_encoder, b_bytes: TokenBytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of both sides, or none if either does not write the text back."""
    if text:
        line = " " + text
        a, b = a_encoder.encode_ordinary(line), b_encoder.encode(text)
        if a_bytes.text(a) == b_bytes.text(b) == line.encode("utf-8", "replace"):
            return np.array(a), np.array(b)
    return np.zeros(0, np.int64), np.zeros(0, np.int64)


def _aligned(ids: pa.Array, tokens: list[tuple[np.ndarray, np.ndarray]], a_bytes: TokenBytes, b_bytes: TokenBytes) -> pa.RecordBatch:
    """All texts are aligned as one line, which never joins two: both sides end a token with each text."""
    n_a, n_b = (np.array([len(t[side]) for t in tokens]) for side in (0, 1))
    a, b = (np.concatenate([t[side] for t in tokens]) for side in (0, 1))
    found = Alignment(a, b, a_bytes.lengths[a], b_bytes.lengths[b])
    text_of_a = np.repeat(np.arange(len(tokens)), n_a)
    first_of_group = np.flatnonzero(np.diff(found.a_group, prepend=-1))
    n_groups = np.bincount(text_of_a[first_of_group], minlength=len(tokens))
    written, ends = found.written()
    cuts = np.append(0, ends)[np.append(0, np.cumsum(n_groups))].tolist()
    groups = [written[i : max(i, j - 1)].decode() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
    # each text's different pairs, with their number
    wide = len(b_bytes.tokens)
    pair = (text_of_a[found.link_a] * len(a_bytes.tokens) + a[found.link_a]) * wide + b[found.link_b]
    pair, links = np.unique(pair, return_counts=True)
    rest, pair_b = np.divmod(pair, wide)
    of, pair_a = np.divmod(rest, len(a_bytes.tokens))
    offsets = np.searchsorted(of, np.arange(len(tokens) + 1))
    pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pair_a, pair_b, links)], ["a", "b", "links"])
    return pa.record_batch(
        [ids, pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()),
         pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pairs)],
        ["id", "n_a", "n_b", "n_groups", "groups", "links"],
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often two ids are linked in all texts, and whether no other ``a`` is linked with that ``b`` more often.

    Columns ``a``, ``b``, ``count`` and ``best``.  Texts come with their pairs
    counted, and are added up where they are read before anything is shuffled.
    """
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("links").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and links of every document's tokens, and how common its links are in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = corpus_table(spark, data_dir, "documents")
    aligned = aligned_tokens(docs, os.path.join(folder, RANKS_FILE), os.path.join(folder, MODEL_FILE))
    return with_link_counts(aligned.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Rows of ``aligned_tokens`` with ``n_links``, ``n_best`` and ``count_sum`` in place of their links.

    ``n_best`` counts the links whose two ids are linked in all texts as often
    as any with that ``b``; ``count_sum`` adds up, over the links, how often
    their ids are linked in all texts.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(link_counts(aligned), "link-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = (
        aligned.select("row", F.inline("links"))
        .join(counts, ["a", "b"])
        .groupBy("row")
        .agg(
            F.sum("links").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
            F.sum(F.col("links") * F.col("count")).alias("count_sum"),
        )
    )
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.drop("links").join(sums, "row", "left").select(*[c for c in aligned.columns if c not in ("row", "links")], *totals)
