"""The range join against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from activity_engine.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, least):
    ok = [
        r for r in rows
        if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])
    ]
    root, links = {r[0]: r[0] for r in rows}, dict.fromkeys((r[0] for r in rows), 0)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (a, x, p) in enumerate(ok):
        for b, y, q in ok[:i]:
            if p != q or len(x) != len(y):
                continue
            x_, y_ = np.array(x, np.float32).astype(float), np.array(y, np.float32).astype(float)
            if x_ @ y_ / np.linalg.norm(x_) / np.linalg.norm(y_) >= least:
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((i, links[i], find(i), find(i) == i) for i in root)


@pytest.mark.parametrize(("least", "block"), [(0.98, 1024), (0.9, 7), (0.5, 16)])
def test_links_and_groups(spark, monkeypatch, least, block):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 6))
    rows = [
        (i, (centres[i % 30] + draw.normal(scale=draw.choice([0.02, 0.1, 0.3]), size=6)).tolist(), int(i % 4))
        for i in range(260)
    ]
    rows += [(300 + i, rows[i % 3][1], rows[i % 3][2]) for i in range(60)]  # copies
    rows += [(400 + i, [2 * x for x in rows[i][1]], rows[i][2]) for i in range(3)]  # same direction
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [1.0, 2.0]]
    rows += [(500 + i, v, 1) for i, v in enumerate(odd)] + [(600, rows[0][1], None), (601, rows[0][1], None)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), least)
    assert sorted(map(tuple, found.collect())) == expected(rows, least)


def test_empty_table(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
