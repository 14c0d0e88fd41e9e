"""SimHash groups against comparing all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from activity_engine.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: list[int], most: int) -> list[int]:
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= most:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_documents_against_all_pairs(documents):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(120)]
    for text in texts[:60]:  # near copies: one word changed
        words = text.split()
        words[draw.randrange(len(words))] = "Changed"
        texts.append("\t ".join(words).upper())
    texts += ["", " \n", None, "one", "ONE ", "two words", "é x b c d", "long " * 30_000, texts[0]]
    prints = [plain_fingerprint(t) for t in texts]
    found = {r.doc_id: r for r in simhash.simhash_groups(documents(list(enumerate(texts)))).collect()}
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == groups_of(prints, 4)


@pytest.mark.parametrize("max_bits", [0, 1, 4, 7])
def test_links_lose_no_group(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)  # so that cells are cut into blocks
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**63, 40, dtype=np.uint64)
    prints = {int(c) for c in centres}
    for c in np.repeat(centres, 12):
        for b in draw.choice(64, draw.integers(1, 9), replace=False):
            c ^= np.uint64(1) << np.uint64(b)
        prints.add(int(c))
    prints = sorted(prints)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.fingerprint_links(df, max_bits).collect()
    at = {p: i for i, p in enumerate(signed)}
    pairs = {(at[r.u], at[r.v]) for r in links}
    root = list(range(len(prints)))
    for _ in range(len(prints)):
        before = root[:]
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert root == groups_of(prints, max_bits)


def test_thresholds_fill_their_sum():
    costs = [{-1: 0, 0: 5, 1: 9}, {-1: 0, 0: 1, 1: 2}, {-1: 0, 0: 7, 1: 30}]
    assert simhash.allocate_thresholds(costs, 0) == (7, [0, 1, -1])


def test_one_document_of_each_group_stays(documents):
    text = " ".join(f"word{i}" for i in range(40))
    docs = documents([(5, text), (2, text.upper()), (9, "something else"), (None, text)]).selectExpr("*", "1 AS fingerprint")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "9", "None"]


def test_empty_table(documents):
    assert simhash.simhash_groups(documents([])).count() == 0


def test_one_row_of_each_group_stays(documents):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text), (1, text), (1, text), (1, "something else entirely, said once"), (2, text + " w1"), (None, text), (None, text)]
    kept = simhash.drop_near_duplicates(documents(rows)).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("1", text), ("1", rows[3][1]), ("None", text)])
