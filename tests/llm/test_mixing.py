"""The source mix: targets by repeated resharing, words taken, and the schedule's spread."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from activity_engine.llm import mixing


def reshared(sizes: dict, share=1.5, most=2) -> dict:
    """Share by weight, cut what exceeds a limit, share that among the others, until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ = dict.fromkeys(order, 0.0), set(order)
    left = share * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


def corpus(seed=1):
    draw = random.Random(seed)
    names = ["b", "a", "Z", "é", None, "", "c", "tiny", "none"]
    rows = []
    for i in range(900):
        source = "a" if i % 3 == 0 else draw.choice(names[:7])
        rows.append((i, " \t".join(["wörd"] * draw.choice([0, 1, 3, 40, 200])), source))
    return [*rows, (2000, "just three words", "tiny"), (2001, None, "none"), (2002, "big " * 9000, "b")]


def test_words_taken_meet_the_targets(documents):
    rows = corpus()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = reshared(sizes)
    source_of = {r[0]: r[2] for r in rows}
    found = mixing.words_taken(documents(rows)).collect()
    assert sorted(r.doc_id for r in found) == sorted(source_of)
    taken = defaultdict(int)
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)


def test_reruns_and_partitions_agree(documents):
    docs = documents(corpus(2))
    first = sorted(map(tuple, mixing.words_taken(docs).collect()))
    assert first == sorted(map(tuple, mixing.words_taken(docs.repartition(7)).collect()))


def test_sources_are_spread_over_the_whole_mix(documents):
    docs = documents([(i, "w " * 100, "abc"[i % 3]) for i in range(600)])
    pieces, *_ = mixing.mixed_pieces(docs, block_words=50)
    rows = pieces.select("slot", "number").distinct().collect()
    slots = sorted((r.slot, r.number) for r in rows)
    assert [s for s, _ in slots] == list(range(len(slots)))
    for k in (1, 2, 3):
        share = sum(n == k for _, n in slots) / len(slots)
        for upto in range(50, len(slots), 50):
            assert abs(sum(n == k for _, n in slots[:upto]) - share * upto) < 5


def test_whole_documents_come_back_as_often_as_taken(documents):
    docs = documents(corpus(3)).selectExpr("*", "1 AS size", "2 AS number")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    for r in mixing.words_taken(docs).collect():
        copies = counts.get(r.doc_id, 0)
        assert copies == 1 if r.size == 0 else copies * r.size >= r.taken and (copies - 2) * r.size < r.taken


def test_repeated_rows_are_taken_alike(documents):
    docs = documents([(1, "a b", "s")] * 3 + [(None, "c d", None)] * 2 + [(2, None, "s")] * 2)
    counts = {r.doc_id: r["count"] for r in mixing.mix_documents(docs).groupBy("doc_id").count().collect()}
    assert counts[1] in (3, 6) and counts[None] in (2, 4) and counts[2] == 2
    assert mixing.mix_documents(documents([])).count() == 0


def test_empty_table_and_repeated_rows(documents):
    assert mixing.words_taken(documents([])).count() == 0
    assert mixing.words_taken(documents([(1, "")])).first().taken == 0
    found = mixing.words_taken(documents([(1, "a b"), (1, "a b"), (None, "a b"), (1, None), (1, None)]))
    assert found.count() == 5 and found.agg({"taken": "sum"}).first()[0] == 9


def test_any_column_names_stay(documents):
    docs = documents([(i, "a b c", "s") for i in range(20)]).selectExpr("*", "doc_id AS `meta.url`", "1 AS __copy", "2 AS col")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.filter("`meta.url` = doc_id AND __copy = 1 AND col = 2").count() == mixed.count() > 0
