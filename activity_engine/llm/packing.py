"""Packing documents into sequences of fixed length by best-two-fit.

A bin is filled greedily, always with the longest document that fits.  Then
its smallest document gives way to two unpacked ones if they fill the larger
gap more tightly.

Documents of equal length are interchangeable, so bins are planned on counts
per length: one bin filled that way is repeated as often as the counts allow.
The plan's size depends on the sequence length only, however many documents
there are, and Spark deals the documents out to the planned places.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from activity_engine.llm.common import corpus_table, shuffle_partitions, text_of
from activity_engine.session import stored

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Words, and parts of words, whose ids a worker remembers, at most.
REMEMBERED_WORDS = 400_000

# Words of printable ASCII but the apostrophe (it begins contractions) and of letters with one code point and one case pair.
PLAIN_WORD = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")
WORD_PART = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from 256 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [b for b in range(256) if b not in _PRINTED]
BYTE_LETTERS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + i) for i, b in enumerate(_OTHERS)}

PIECE_SCHEMA = "piece int, start long, length long, ids binary"


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    For byte-level tokenizers that lower the case, split at white space and
    into runs of letters, single digits and runs of other characters, so that
    a text's ids are those of these parts in turn.  Common words are split
    here and only their new parts tokenized; words with characters for which
    the split is less plain go through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words = text.encode("utf-8", "surrogatepass").split()
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            pass
        found = [known.get(w) or self.learn(w) for w in words]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if len(self.parts) > REMEMBERED_WORDS:
            self.parts.clear()
        return b"".join(found)

    def learn(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if PLAIN_WORD.fullmatch(text) and "<|" not in text:
            parts = self.parts
            found = b"".join([parts.get(p) or self.learn_part(p) for p in WORD_PART.findall(text.lower())])
        else:
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self.known[word] = found
        return found

    def learn_part(self, part: str) -> bytes:
        letters = part if part.isascii() else "".join(BYTE_LETTERS[b] for b in part.encode())
        found = self.parts[part] = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()
        return found


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One per worker process, so that tasks profit from the words of earlier ones."""
    return WordTokenizer(path)


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, sequence_tokens: int, id_col: str, text_col: str
) -> DataFrame:
    """Every document's ids, an end mark included, cut at ``sequence_tokens``: one row per piece."""
    source = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        size = 4 * sequence_tokens
        for batch in batches:
            of, piece, start, length, kept = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = tokenizer.ids(text.as_py()) + end
                for at in range(0, len(ids), size):
                    part = ids[at : at + size]
                    of.append(row)
                    piece.append(at // size)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    kept.append(part)
            yield pa.record_batch(
                [
                    batch["id"].take(pa.array(of, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(kept, pa.binary()),
                ],
                ["id", "piece", "start", "length", "ids"],
            )

    return source.mapInArrow(cut, f"id {source.schema['id'].dataType.simpleString()}, {PIECE_SCHEMA}")


@dataclass
class Plan:
    """Places for pieces, by length and rank among the pieces of that length.

    Entry k holds ranks from ``first[k]`` on of length ``length[k]``: ``each[k]``
    of them go to each sequence from ``sequence[k]`` on, side by side from
    ``offset[k]``.  Entries are ordered by length and first rank.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        by_length = np.searchsorted(self.length, length, side="left")
        until = np.searchsorted(self.length, length, side="right")
        while True:  # halve the entries in question for all pieces at once
            middle = (by_length + until) // 2
            going = until - by_length > 1
            if not going.any():
                break
            after = going & (self.first[np.minimum(middle, len(self.first) - 1)] <= rank)
            by_length = np.where(after, middle, by_length)
            until = np.where(going & ~after, middle, until)
        k, nth = by_length, rank - self.first[by_length]
        return self.sequence[k] + nth // self.each[k], self.offset[k] + nth % self.each[k] * length


def plan_bins(counts: np.ndarray, capacity: int) -> Plan:
    """Best-two-fit for ``counts[n]`` pieces of each length n up to ``capacity``."""
    left = counts.astype(np.int64).copy()
    used = np.zeros_like(left)
    entries: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    while left.any():
        bin_ = two_for_smallest(fill_greedily(left, capacity), left, capacity)
        lengths, each = np.unique(bin_, return_counts=True)
        times = int((left[lengths] // each).min())
        offset = 0
        for n, k in zip(lengths[::-1].tolist(), each[::-1].tolist(), strict=True):
            entries.append((n, int(used[n]), k, sequence, offset))
            used[n] += k * times
            left[n] -= k * times
            offset += k * n
        sequence += times
    table = np.array(sorted(entries), np.int64).reshape(-1, 5)
    return Plan(*table.T)


def fill_greedily(left: np.ndarray, capacity: int) -> list[int]:
    """Longest first, always the longest that still fits."""
    lengths = np.flatnonzero(left)
    bin_: list[int] = []
    gap = capacity
    at = len(lengths)
    while at and gap:
        at = min(at, int(np.searchsorted(lengths, gap, side="right")))
        if not at:
            break
        n = int(lengths[at - 1])
        fit = min(int(left[n]), gap // n)
        bin_ += [n] * fit
        gap -= fit * n
        at -= 1
    return bin_


def two_for_smallest(bin_: list[int], left: np.ndarray, capacity: int) -> list[int]:
    """Replace the bin's smallest piece by the two unpacked ones that fill its place best."""
    smallest = bin_[-1]
    gap = capacity - sum(bin_)
    if not gap:
        return bin_
    free = left.copy()
    np.subtract.at(free, bin_, 1)
    room = gap + smallest
    lengths = np.flatnonzero(free[: room + 1])
    if not len(lengths):
        return bin_
    partner = np.searchsorted(lengths, room - lengths, side="right") - 1
    # a length can only pair with itself if two such pieces are left
    alone = (partner >= 0) & (lengths[partner] == lengths) & (free[lengths] < 2)
    partner = partner - alone
    total = np.where(partner >= 0, lengths + lengths[partner], 0)
    best = int(total.argmax())
    if total[best] <= smallest:
        return bin_
    return sorted([*bin_[:-1], int(lengths[best]), int(lengths[partner[best]])], reverse=True)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document with its token ids and its place.

    Returns ``id_col``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids``, ``sequence_id`` and ``offset``.  ``ids`` holds
    little-endian unsigned 32-bit numbers; those of a sequence's pieces, joined
    by ``offset``, are the training sequence.  Only documents
    longer than a sequence are cut.  Null texts count as empty and still have
    their end mark.  Repeated rows are packed like different ones; other
    columns are not read.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(tokenized_pieces(docs, tokenizer_path, sequence_tokens, id_col, text_col), "pieces")
    # ranks within a length: by group of ids, so that no task numbers all pieces of a frequent length
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(shuffle_partitions(spark))))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("length", "part").count()
    parts = stored(parts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))), "piece-counts")
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # a row per length
        counts[row["length"]] = row["n"]
    plan = spark.sparkContext.broadcast(plan_bins(counts, sequence_tokens))
    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")) - 1
    ranked = (
        pieces.withColumn("nth", nth)
        .join(parts.drop("count"), ["length", "part"])
        .select("id", "piece", "start", "length", "ids", (F.col("nth") + F.col("before")).alias("rank"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.value.places(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.record_batch(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"]
            )

    kind = ranked.schema["id"].dataType.simpleString()
    placed = ranked.mapInArrow(place, f"id {kind}, {PIECE_SCHEMA}, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and checksums of all ``documents`` in sequences, with the tokenizer from ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_documents(corpus_table(spark, data_dir, "documents"), path)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
