"""Conversation repair, against trying every edit.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from activity_engine.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"


def by_trying(symbols: str) -> tuple[int, str]:
    """Least (cost, edits) by recursion over the rows left and the roles so far."""

    def legal(last: str, role: str) -> bool:
        return (last + role) in {"^s", "^u", "su", "ua", "au"}

    @cache
    def best(row: int, last: str, inserted: int) -> tuple[float, str]:
        found = [(0, "")] if row == len(symbols) and last in "^a" else []

        def take(edit, cost, following):
            found.append((cost + following[0], edit + following[1]))

        if inserted < 3:
            for role in "ua":
                if legal(last, role):
                    take("I", 3, best(row, role, inserted + 1))
        if row < len(symbols):
            symbol = symbols[row]
            take("D", 4, best(row + 1, last, 0))
            if symbol != "x":
                extra = 3 * symbol.isupper()
                if legal(last, symbol.lower()):
                    take("K", extra, best(row + 1, symbol.lower(), 0))
                for role in "ua":
                    if legal(last, role):
                        take("R", 3 + extra, best(row + 1, role, 0))
        return min(found, default=(float("inf"), ""))

    return best(0, "^", 0)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(5)
    for _ in range(1500):
        symbols = "".join(draw.choice("suaoSUAx") * draw.choice([1, 1, 1, 2, 5]) for _ in range(draw.randrange(7)))
        assert repair.cheapest_edits(symbols) == by_trying(symbols), symbols


def test_a_very_long_run():
    cost, audit = repair.cheapest_edits("u" * 1_000_001)
    assert (cost, len(audit)) == (3 * 500_001, 1_000_002)


def report(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    known = turns if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r.conv_id: r for r in repair.repair_report(turns, known).collect()}


def numbers(row):
    return row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_text(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 4, "user", "Hello?"), (1, 5, "assistant", " \t"),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 1, "assistant", "and then"),
        (3, None, "user", "a."), (3, None, "tool", "b."),
    ]
    found = report(spark, rows, [1, 2, 3, 4])
    assert numbers(found[1]) == (2, 1, 0, 0, 1, 7, "KKRD")
    assert found[1].repaired_sha256 == digest("system:Be brief.", "user:Hi!", "assistant:Hello?")
    assert numbers(found[2]) == (0, 0, 1, 1, 1, 7, "KDK")
    assert found[2].repaired_sha256 == digest("user:Hi!", "assistant:and then")
    # roles order rows without a turn: the tool's comes first
    assert numbers(found[3]) == (0, 0, 0, 0, 1, 6, by_trying("ou")[1])
    assert numbers(found[4]) == (0, 0, 0, 0, 0, 0, "")
    assert found[4].repaired_sha256 == hashlib.sha256().hexdigest()


def test_odd_rows(spark):
    long_text = "é" * 200_000 + "."
    rows = [(None, 0, None, None), (None, 1, "user", long_text), (7, 0, "", "x."), (7, 1, "assistant", "y.")]
    found = report(spark, rows)
    assert found[None].blank == 1
    assert found[None].repaired_sha256 == digest(f"user:{long_text}", "assistant:")
    assert found[7].audit == "RK"
    assert report(spark, []) == {}
