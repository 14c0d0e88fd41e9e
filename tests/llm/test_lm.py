"""The language model must find real word order likelier than shuffled words."""

from __future__ import annotations

import random

import numpy as np

from activity_engine.llm import lm


def test_order_matters(documents):
    draw = random.Random(8)
    sentences = ["the cat sat on a mat .", "my dog ran to his friend .", "we eat bread with cold butter ."]
    texts = [" ".join(draw.choices(sentences, k=30)) for _ in range(120)]
    shuffled = [" ".join(draw.sample(t.split(), len(t.split()))) for t in texts[:20]]
    rows = texts + shuffled + [None, "", "word", "unseen " * 60_000]
    found = {r.doc_id: r for r in lm.score_texts(documents(list(enumerate(rows)))).collect()}
    assert all(found[i].per_word > found[120 + i].per_word + 0.5 for i in range(20))
    assert [(found[i].n_words, found[i].log_likelihood, found[i].per_word) for i in (140, 141)] == [(0, 0.0, None)] * 2
    assert found[142].n_words == 1 and found[143].n_words == 60_000 and np.isfinite(found[143].log_likelihood)


def test_words_are_predicted_from_the_words_around(documents):
    draw = random.Random(4)
    # invented words, equally frequent and with the same last letter; each left one has its right one
    pairs = [(f"left{i}a", f"right{i}a") for i in range(100)]
    texts = [[draw.choice(pairs) for _ in range(100)] for _ in range(400)]
    mixed = [[(a, draw.choice(pairs)[1]) for a, _ in text] for text in texts[:20]]
    rows = [" ".join(w for pair in text for w in pair) for text in texts + mixed]
    found = {r.doc_id: r.per_word for r in lm.score_texts(documents(list(enumerate(rows)))).collect()}
    assert all(found[i] > found[400 + i] + 0.3 for i in range(20))


def test_rare_words_are_less_likely_than_frequent_ones(documents):
    known = [f"known{i}" for i in range(lm.VOCABULARY)]
    rare = [f"rare{i}" for i in range(lm.VOCABULARY)]
    texts = [" ".join(words[i : i + 500]) for words in (known, known, known, rare) for i in range(0, len(words), 500)]
    found = {r.doc_id: r.per_word for r in lm.score_texts(documents(list(enumerate(texts)))).collect()}
    assert max(found[i] for i in range(120, 160)) < min(found[i] for i in range(120))


def test_training_step_lowers_the_loss():
    draw = np.random.default_rng(1)
    padded = np.pad(np.tile(draw.integers(1, lm.CLASSES, 7), 40).astype(np.uint8), lm.REACH)
    at = np.arange(lm.REACH, len(padded) - lm.REACH)
    network = lm.Network.begin()
    before = network.score(padded[lm.REACH : -lm.REACH])
    squares = np.full_like(network.weights, 1e-4)
    for _ in range(50):
        network.train(padded, at, squares)
    assert network.score(padded[lm.REACH : -lm.REACH]) > before + len(at)


def test_empty_table(documents):
    assert lm.score_texts(documents([])).count() == 0
