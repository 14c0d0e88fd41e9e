"""Piece encoding, against the sentencepiece library and as a round trip."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from activity_engine.llm import pieces

TEXTS = [
    "The cat sat.", "  two  spaces\n\tand a tab ", "naïve Ärger — 読み込み 🤖", " ", "", None, "mark ▁ of a space",
    "<s> </s> <0x41> <unk>", "\x00\x07", "é" * 100_000,
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_ids_spans_and_text(spark, documents, model_path):
    docs = documents([*enumerate(TEXTS), (0, TEXTS[0])]).repartition(3)
    coded = docs.select("doc_id", "text", pieces.encoded(F.col("text"), model_path).alias("p"))
    found = coded.select("doc_id", "text", "p.*", pieces.decoded(F.col("p.ids"), model_path).alias("again")).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert len(found) == len(TEXTS) + 1
    for row in found:
        source = (row.text or "").encode()
        assert row.ids == library.encode(row.text or "")
        assert row.again == library.decode(row.ids)
        # without a character map the spans lie side by side and cover the text
        assert b"".join(source[i:j] for i, j in zip(row.begins, row.ends, strict=True)) == source
        for piece, i, j in zip(row.ids, row.begins, row.ends, strict=True):
            if not library.is_byte(piece) and i > 0:
                assert source[i:j].decode().replace(" ", pieces.SPACE) == library.id_to_piece(piece)


def test_character_map_equals_the_librarys():
    options = {"add_dummy_prefix": True, "escape_whitespaces": True, "remove_extra_whitespaces": True}
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", **options)
    normaliser = pieces.Normaliser(library.serialized_model_proto())
    draw = random.Random(1)
    letters = " \t\n  abÅＡｶﾞ①½ﬁÀé한한™… 　zé🤖\x07"
    for _ in range(5000):
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(12)))
        form, begin, end = normaliser.normalised(text)
        assert form.decode() == library.normalize(text), repr(text)
        assert (begin[1:] >= begin[:-1]).all() and (end >= begin).all()


def test_a_mapped_character_keeps_its_source():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    form, begin, end = pieces.Normaliser(library.serialized_model_proto()).normalised("x½y")
    assert form[-6:].decode() == "1⁄2y"
    assert (begin[-6:].tolist(), end[-6:].tolist()) == ([1, 1, 1, 1, 1, 3], [3, 3, 3, 3, 3, 4])


def test_every_document_has_a_row(spark, small_dir):
    assert pieces.piece_encoding(spark, small_dir).filter("n_tokens >= 0").count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
