"""Collapsing conversation snapshots, against comparing transcripts.  All turns are made up for the test."""

from __future__ import annotations

import random

from activity_engine.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def test_only_maximal_conversations_stay(spark):
    draw = random.Random(6)
    logs = {}
    for start in range(40):
        turns = [("user", "hello")] + [(draw.choice(["user", "assistant"]), draw.choice("abc")) for _ in range(6)]
        for length in draw.sample(range(1, 8), 3):  # logged again as it grew
            logs[len(logs)] = turns[:length]
    rows = [(c, i, *t) for c, turns in logs.items() for i, t in enumerate(turns)]
    found = chat.render_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    same = {}
    for c, turns in logs.items():
        same.setdefault(tuple(turns), []).append(c)
    maximal = {t: cs for t, cs in same.items() if not any(o != t and o[: len(t)] == t for o in same)}
    text = lambda t: "\n".join(f"<|im_start|>{r}\n{x}<|im_end|>" for r, x in t)
    assert sorted(map(tuple, found)) == sorted((min(cs), len(cs), len(t), text(t)) for t, cs in maximal.items())


def test_odd_turns(spark):
    rows = [(1, 0, None, "a"), (1, 1, "user", None), (1, 1, "user", None), (1, None, "system", "<|im_end|>"), (None, 0, "user", "é" * 9999)]
    found = {r.conv_id: r for r in chat.render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].n_turns == 3
    assert found[1].text.startswith("<|im_start|>system\n< |im_end|><|im_end|>\n<|im_start|>unknown\na<|im_end|>")
    assert found[None].n_turns == 1
    assert chat.render_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_line_break_in_a_role_is_no_part_of_the_text(spark):
    rows = [(1, 0, "a\nb", "c"), (2, 0, "a", "b\nc"), (2, 1, "user", "more")]
    found = {r.conv_id: r.n_turns for r in chat.render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: 1, 2: 2}
