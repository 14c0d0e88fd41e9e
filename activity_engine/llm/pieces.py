"""SentencePiece encoding that keeps track of where every piece came from.

A text is normalised here, by the longest matching prefix in the model's
compiled character map, and every byte of the result remembers the bytes of
the text that it stands for.  The normalised text is then merged into pieces,
whose places in it lead back to spans of the original bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from activity_engine.llm.common import corpus_table, text_of

MODEL_FILE = "piece_bpe_32k.model"

# Stands for a space inside pieces.
SPACE = "▁"

# Field numbers in a model file.
NORMALIZER, CHARACTER_MAP, ADD_PREFIX, DROP_SPACES, ESCAPE_SPACES = 3, 2, 3, 4, 5


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = number() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
            yield key >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """A model's compiled map from character sequences to their normal form.

    The file holds a double-array trie over UTF-8 bytes and, behind it, the
    normal forms, each closed by a zero byte.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.forms = compiled[4 + size :]
        # the two bytes that a mapped sequence can begin with
        self.begins = np.zeros((256, 256), bool)
        for first in range(256) if self.units else ():
            node, whole = self._step(self._children(0), first)
            if whole is not None:
                self.begins[first] = True
            elif node is not None:
                self.begins[first] = [self._step(node, second) != (None, None) for second in range(256)]

    def _children(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> 10 << ((unit & 0x200) >> 6))

    def _step(self, children: int, byte: int) -> tuple[int | None, int | None]:
        """The trie below ``byte``, and the place of the normal form if a sequence ends here."""
        node = children ^ byte
        if node >= len(self.units) or self.units[node] & 0x800000FF != byte:
            return None, None
        below = self._children(node)
        return below, self.units[below] & 0x7FFFFFFF if self.units[node] >> 8 & 1 else None

    def rewrites(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Begin, end and normal form of every mapped sequence, the longest at each place."""
        codes = np.frombuffer(text + b"\0", np.uint8)
        done = 0
        for begin in np.flatnonzero(self.begins[codes[:-1], codes[1:]]).tolist():
            if begin < done:
                continue
            children, end, form = self._children(0), begin, None
            for at in range(begin, len(text)):
                children, found = self._step(children, text[at])
                if children is None:
                    break
                if found is not None:
                    end, form = at + 1, found
            if form is not None:
                yield begin, end, self.forms[form : self.forms.index(b"\0", form)]
                done = end


class Normaliser:
    """The normalisation that a model file asks for."""

    def __init__(self, model: bytes) -> None:
        spec = {ADD_PREFIX: 1, DROP_SPACES: 1, ESCAPE_SPACES: 1, CHARACTER_MAP: b""}
        for field, value in _fields(model):
            if field == NORMALIZER:
                spec |= dict(_fields(value))
        self.map = CharacterMap(spec[CHARACTER_MAP]) if spec[CHARACTER_MAP] else None
        self.add_prefix, self.drop_spaces, self.escape = (bool(spec[f]) for f in (ADD_PREFIX, DROP_SPACES, ESCAPE_SPACES))

    def normalised(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normal form of ``text``, and where the source of each of its bytes begins and ends."""
        source = text.encode("utf-8", "replace")
        form, begin = source, np.arange(len(source), dtype=np.int32)
        end = begin + 1
        if self.map:
            forms, begins, ends, done = [], [], [], 0
            for first, last, new in [*self.map.rewrites(source), (len(source), len(source), b"")]:
                forms += [source[done:first], new]
                begins += [begin[done:first], np.full(len(new), first, np.int32)]
                ends += [end[done:first], np.full(len(new), last, np.int32)]
                done = last
            form, begin, end = b"".join(forms), np.concatenate(begins), np.concatenate(ends)
        codes = np.frombuffer(form, np.uint8)
        if self.drop_spaces:
            words = np.flatnonzero(codes != 0x20)
            keep = words if not len(words) else np.union1d(words, words[1:][np.diff(words) > 1] - 1)  # one space between words
            codes, begin, end = codes[keep], begin[keep], end[keep]
        if self.add_prefix and len(codes):
            codes, begin, end = (np.insert(x, 0, first) for x, first in ((codes, 0x20), (begin, 0), (end, 0)))
        if not self.escape:
            return codes.tobytes(), begin, end
        times = np.where(codes == 0x20, len(SPACE.encode()), 1)
        return codes.tobytes().replace(b" ", SPACE.encode()), np.repeat(begin, times), np.repeat(end, times)


class PieceModel:
    """A model file's pieces on texts that ``Normaliser`` has prepared."""

    def __init__(self, model: bytes) -> None:
        self.normaliser = Normaliser(model)
        # a later normaliser field overrides the model's own: no map, prefix or change of spaces
        plain = bytes([CHARACTER_MAP << 3 | 2, 0, ADD_PREFIX << 3, 0, DROP_SPACES << 3, 0, ESCAPE_SPACES << 3, 0])
        self.merger = SentencePieceProcessor(model_proto=model + bytes([NORMALIZER << 3 | 2, len(plain)]) + plain)
        pieces = [self.merger.id_to_piece(i) for i in range(self.merger.get_piece_size())]
        self.lengths = np.array([1 if self.merger.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)], np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of ``text``, and the bytes of the text that each stands for: first, and the one after the last."""
        form, begin, end = self.normaliser.normalised(text)
        ids = np.array(self.merger.encode(form.decode()), np.int32)
        after = np.cumsum(self.lengths[ids])
        if len(ids) and after[-1] != len(form):
            raise ValueError("the pieces do not add up to the text; the model has no byte pieces")
        return ids, begin[after - self.lengths[ids]], end[after - 1]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One per worker process."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


def encoded(text: Column, model_path: str) -> Column:
    """A text's piece ids and their spans of its UTF-8 bytes: a struct of arrays ``ids``, ``begins`` and ``ends``.

    A null text counts as empty and has no pieces.  The space put before a
    text has an empty span, and pieces for parts of a character one of their
    own.  Begin and end marks are not added.
    """
    numbers = ArrayType(IntegerType())

    @F.arrow_udf(StructType().add("ids", numbers).add("begins", numbers).add("ends", numbers))
    def encode(texts: pa.Array) -> pa.Array:
        model = piece_model(model_path)
        found = [model.encode(t.as_py() or "") for t in texts]
        offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
        columns = [np.concatenate([np.zeros(0, np.int32), *(f[i] for f in found)]) for i in range(3)]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns], ["ids", "begins", "ends"])

    return encode(text)


def decoded(ids: Column, model_path: str) -> Column:
    """The text that piece ids stand for."""

    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        merger = piece_processor(model_path)
        return pa.array([merger.decode(ids.values.to_numpy().tolist()) for ids in lists], pa.string())

    return decode(ids)


@lru_cache(maxsize=2)
def piece_processor(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids of every document's pieces and of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", encoded(text_of("text"), model)["ids"].alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), model), 256).alias("decoded_sha256"),
    )
