"""Author influence, against solving the same equations for all nodes at once."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from activity_engine.operators.influence import author_influence
from activity_engine.plans import people, silver

SCHEMA = "org string, repo_name string, author_login string"


def solved(rows: list[tuple], bots: set[str] = frozenset()) -> dict[str, tuple]:
    links = Counter((a, (o, r)) for o, r, a in rows if a is not None and a not in bots)
    nodes = sorted({a for a, _ in links}) + sorted({r for _, r in links}, key=str)
    at = {node: i for i, node in enumerate(nodes)}
    weight = np.zeros((len(nodes), len(nodes)))
    for (a, r), n in links.items():
        weight[at[a], at[r]] = weight[at[r], at[a]] = n
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * weight / weight.sum(axis=0), np.full(len(nodes), 0.15 / len(nodes)))
    return {a: (int((weight[at[a]] > 0).sum()), int(weight[at[a]].sum()), exact[at[a]]) for a in {a for a, _ in links}}


def same(found, expected) -> bool:
    found = {r.author_login: (r.repo_count, r.commit_count, r.influence) for r in found.collect()}
    assert found.keys() == expected.keys()
    return all(found[a][:2] == e[:2] and found[a][2] == pytest.approx(e[2], rel=1e-3) for a, e in expected.items())


def test_equals_the_exact_solution(spark):
    draw = np.random.default_rng(3)
    rows = [("o", f"r{r}", f"a{a}") for a, r in zip(draw.zipf(1.3, 900) % 60, draw.zipf(1.5, 900) % 25, strict=True)]
    rows += [("o", "alone", "hermit")] * 500 + [("p", "r1", "a1"), (None, None, "A1"), ("o", "r1", None), ("o", "r1", "")]
    rows += [("o", "r1", "bot")] * 40
    bots = spark.createDataFrame([("bot",), (None,)], "author_login string")
    assert same(author_influence(spark.createDataFrame(rows, SCHEMA), bots), solved(rows, {"bot"}))
    assert author_influence(spark.createDataFrame([], SCHEMA), bots).count() == 0


def test_on_dirty_data(spark, odd_dir):
    rows = silver.lossless_commit_dedup(spark, odd_dir).select("org", "repo_name", "author_login").collect()
    bots = {r.login for r in spark.read.parquet(f"{odd_dir}/contributor_records.parquet").filter("type = 'Bot'").collect()}
    assert same(people.author_influence(spark, odd_dir), solved([tuple(r) for r in rows], bots))
