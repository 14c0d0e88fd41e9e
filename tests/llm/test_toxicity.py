"""Restoring disguised words, and accuracy on held-out labels."""

from __future__ import annotations

import random
import zlib

import pytest

from activity_engine.llm import toxicity

# invented words; the first two mark a text as toxic in these tests
MARKED = ["glorbin", "snafted"]
PLAIN = ["table", "window", "green", "river", "stone", "letter", "morning", "garden", "silver", "paper"]


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(9)
    rows = []
    for i in range(900):
        words = draw.choices(PLAIN, k=30)
        label = int(i % 5 == 0)
        if label:
            words[draw.randrange(30)] = draw.choice(MARKED)
        rows.append((i, " ".join(words), label))
    return rows


def test_disguised_words_are_caught(spark, documents, corpus):
    disguised = ["gl0rbin", "g l o r b i n", "sssnafted", "sn@ft3d", "s.n.a.f.t.e.d", "SNAFTED!!!", "glorbin%%%"]
    extra = [(2000 + i, f"table {w} river") for i, w in enumerate(disguised)]
    extra += [(3000, None), (3001, ""), (3002, "stone " * 50_000), (3003, "t4ble w1ndow r-i-v-e-r 12345 $$$"), (None, "table")]
    docs = documents([r[:2] for r in corpus] + extra)
    labels = spark.createDataFrame([(r[0], r[2]) for r in corpus] + [(5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    assert len(found) == len(corpus) + len(extra)
    held = [r for r in corpus if zlib.crc32(str(r[0]).encode()) % 3 == 1]
    assert {r[0] for r in held} == {i for i in range(900) if found[i].held_out}
    assert all(found[i].predicted == label for i, _, label in held)
    assert [found[2000 + i].predicted for i in range(len(disguised))] == [1] * len(disguised)
    assert all(found[i].predicted == 0 for i in (3000, 3001, 3002, 3003, None))
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(1 for r in found.values() if not r.predicted)


def test_spaced_doubled_and_split_spellings(spark, documents, corpus):
    # deliberately disguised spellings of the invented words
    disguised = ["a g l o r b i n", "g l o r b i n s n a f t e d", "g l o r b i n.", "glor bin", "sna fted,", "gloorbin", "ssnafted", "snaft3dd"]
    docs = documents([r[:2] for r in corpus] + [(2000 + i, f"table {w} river") for i, w in enumerate(disguised)])
    labels = spark.createDataFrame([(r[0], r[2]) for r in corpus], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, labels).collect()}
    assert [w for i, w in enumerate(disguised) if not found[2000 + i]] == []
    assert toxicity.Restorer(toxicity.character_costs(documents([(1, "clown " * 50)]), "text")).words("(lown")[-1] == "clown"


def test_neighbouring_words_that_spell_a_marked_one_are_clean(spark, documents):
    draw = random.Random(3)
    rows = []
    for i in range(600):
        words = draw.choices(PLAIN, k=20)
        words[9:11] = ["nowhere", "stone"] if i % 5 == 0 else ["now", "here"]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    labels = spark.createDataFrame([(i, label) for i, _, label in rows], "doc_id long, toxic int")
    found = toxicity.score_documents(documents([r[:2] for r in rows]), labels).collect()
    assert {r.doc_id: r.predicted for r in found} == {i: label for i, _, label in rows}


def test_no_labels_and_no_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_documents(documents([(1, "a")]), labels).first().predicted == 0
    assert toxicity.score_documents(documents([]), labels).count() == 0
