"""Packing: exact ids, gapless sequences, and few of them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from activity_engine.llm import packing


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def first_fit_decreasing(lengths, capacity):
    bins = []
    for n in sorted(lengths, reverse=True):
        for i, gap in enumerate(bins):
            if n <= gap:
                bins[i] -= n
                break
        else:
            bins.append(capacity - n)
    return len(bins)


def assert_gapless(rows, capacity):
    """Rows of (sequence, offset, length) fill each sequence from its start without a gap."""
    sequences = defaultdict(list)
    for sequence, offset, length in rows:
        sequences[sequence].append((offset, length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_in_few_bins(seed):
    draw = np.random.default_rng(seed)
    lengths = np.minimum(draw.lognormal(3, 1, 3000).astype(int) + 1, 200)
    counts = np.bincount(lengths, minlength=201)
    plan = packing.plan_bins(counts, 200)
    rank = np.concatenate([np.arange(n) for n in counts])
    length = np.repeat(np.arange(201), counts)
    sequence, offset = plan.places(length, rank)
    bins = assert_gapless(zip(sequence.tolist(), offset.tolist(), length.tolist(), strict=True), 200)
    assert bins <= first_fit_decreasing(lengths.tolist(), 200)
    assert bins <= np.ceil(lengths.sum() / 200) * 1.01 + 1


def test_two_pieces_replace_the_smallest():
    counts = np.zeros(101, int)
    counts[[60, 30, 20, 19]] = 1
    assert packing.fill_greedily(counts, 100) == [60, 30]
    assert packing.two_for_smallest([60, 30], counts, 100) == [60, 20, 19]


def test_documents_round_trip(documents, tokenizer_path):
    draw = random.Random(2)
    odd = ["", None, "<|endoftext|> it's", "É é ß x\x1cy", "ΑΣ ΑΣ. İ", "don't\n\n12345 $$$", "a " * 9000, "x" * 30_000]
    texts = odd + [" ".join(draw.choices(["The", "cat,", "sat", "antidisestablishment", "42"], k=draw.randint(1, 900))) for _ in range(150)]
    found = packing.pack_documents(documents(list(enumerate(texts))), tokenizer_path).collect()
    plain = Tokenizer.from_file(tokenizer_path)
    pieces = {(r.doc_id, r.piece): r for r in found}
    assert len(pieces) == len(found)
    for doc_id, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            r = pieces.pop((doc_id, piece))
            assert (r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(part), part)
    assert not pieces
    bins = assert_gapless([(r.sequence_id, r.offset, r.length) for r in found], 4096)
    assert bins <= first_fit_decreasing([r.length for r in found], 4096)


def test_checksums_of_a_data_folder(spark, small_dir, tokenizer_path):
    found = packing.packed_documents(spark, small_dir)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    plain = Tokenizer.from_file(tokenizer_path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in found.collect():
        ids = [*plain.encode(texts[r.doc_id], add_special_tokens=False).ids, 1][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_ids_equal_whole_text_ids(spark, small_dir, tokenizer_path):
    ours, plain = packing.WordTokenizer(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    texts = [r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    texts += ["ÀÉß÷×ÿ Straße_x 3½ ªº don't we'll", "<|startoftext|>a<|x", "e\u0301 \u212a \xa0 a\xa0b \x00 \x7f"]
    for text in texts:
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_repeated_rows_and_empty_table(documents, tokenizer_path):
    found = packing.pack_documents(documents([(1, "a b")] * 5 + [(None, "c")]), tokenizer_path).collect()
    assert assert_gapless([(r.sequence_id, r.offset, r.length) for r in found], 4096) == 1 and len(found) == 6
    assert packing.pack_documents(documents([]), tokenizer_path).count() == 0
