"""Tokens of two tokenizers on the same bytes, against comparing every two tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from tokenizers import Tokenizer

from activity_engine.llm import alignment
from activity_engine.llm.pieces import piece_processor

TEXTS = [
    "The cat sat on the mat.", "  two  spaces\n\tand a tab ", "naïve Ärger — 読み込み 🤖🤖", "the the the", "the the the",
    "", None, "mark ▁ of a space", "<|endoftext|></s>", "x" * 5000 + " " + "long tail " * 3000, "\x00\x1f",
]


def tokens(text):
    """Ids and byte ranges on both sides, by the other library's file of the same vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    model = os.path.join(folder, alignment.MODEL_FILE)
    letters = alignment.byte_level(os.path.join(folder, alignment.RANKS_FILE))[1]
    sides = []
    for ids, table in (
        (a_model.encode(" " + text, add_special_tokens=False).ids, letters),
        (piece_processor(model).encode(text), alignment.piece_bytes(model)),
    ):
        at, side = 0, []
        for i in ids:
            side.append((i, at, at + len(table.tokens[i])))
            at = side[-1][2]
        if table.text(ids) != (" " + text).encode():
            return [], []
        sides.append(side)
    return sides


def inside(side, low, high):
    return ",".join(str(i) for i, start, end in side if low <= start and end <= high)


def test_groups_and_links_equal_comparing_all_tokens(spark, documents, monkeypatch):
    monkeypatch.setattr(alignment, "LAID_OUT", 60)
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, f) for f in (alignment.RANKS_FILE, alignment.MODEL_FILE)]
    aligned = alignment.aligned_tokens(documents(list(enumerate(TEXTS))).repartition(2), *paths)
    found = {r.id: r for r in alignment.with_link_counts(aligned).collect()}

    sides = [tokens(t) if t else ([], []) for t in TEXTS]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in sides]
    counts = Counter(pair for doc in links for pair in doc)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for doc, (a, b) in enumerate(sides):
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *cuts], cuts, strict=False))
        row = found[doc]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(cuts), len(links[doc])), doc
        assert row.groups == groups, doc
        assert row.n_best == sum(counts[p] == best[p[1]] for p in links[doc])
        assert row.count_sum == sum(counts[p] for p in links[doc])
    assert found[7].n_a == 0 < found[8].n_a
    assert len(found) == len(TEXTS)


def test_counts_joined_by_shuffling_are_the_same(spark, documents, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, f) for f in (alignment.RANKS_FILE, alignment.MODEL_FILE)]
    aligned = alignment.aligned_tokens(documents([(1, "one two"), (1, "one two"), (2, "two")]), *paths)
    broadcast = sorted(map(tuple, alignment.with_link_counts(aligned).collect()))
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(tuple, alignment.with_link_counts(aligned).collect())) == broadcast
    assert len(broadcast) == 3
    assert alignment.with_link_counts(alignment.aligned_tokens(documents([]), *paths)).count() == 0


def test_documents_without_tokens_have_an_empty_digest(spark, small_dir):
    rows = alignment.token_alignment(spark, small_dir).collect()
    assert rows
    assert all((r.groups_sha256 == "") == (r.n_groups == 0) for r in rows)
    assert hashlib.sha256(b"").hexdigest() not in {r.groups_sha256 for r in rows}
