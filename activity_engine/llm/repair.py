"""Repairing the structure of logged conversations with the fewest edits.

A conversation should be an optional system turn and then pairs of a user and
an assistant turn.  Logs have lost turns, repeated ones, blank or cut-off
texts and wrong roles.  Every row becomes a symbol for its role and fault.
Equal neighbours are one run, and a run of any length is crossed with cached
binary powers of the symbol's min-plus transition between grammar states: by
them the cheapest cost is found from the end, and then the edits from the
start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from activity_engine.llm.common import text_of
from activity_engine.session import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# White space in the sense of the fault tests, and what ends a whole sentence.
SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# Grammar states: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
# The state after an inserted or renamed turn; only one role is ever right.
NEXT = (USER, USER, ASSISTANT, USER)
# The states from which a turn may keep its role, by its initial, and where it leads.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# Cost of ending in each state: the turns still to be inserted.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

# A symbol is the role's initial, in upper case if the text is cut off, or one of these.
OTHER_ROLE, MUST_GO = "o", "x"

# Rows whose symbols are joined before those of the whole conversation.
BLOCK = 4096

Costs = tuple[int, ...]


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can become of one row in a state: edit, cost and next state, in the order of the edits' letters."""
    yield DELETE, DELETE_COST, state
    if symbol == MUST_GO:
        return
    extra = TRUNCATED_COST if symbol.isupper() else 0
    kept = KEPT.get(symbol.lower(), {}).get(state)
    if kept is not None:
        yield KEEP, extra, kept
    yield REROLE, REROLE_COST + extra, NEXT[state]


@lru_cache(maxsize=None)
def transition(symbol: str, power: int) -> tuple[tuple[float, ...], ...]:
    """Least cost from each state to each over ``2 ** power`` rows of one symbol, insertions before them included."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(row[m] + half[m][to] for m in range(4)) for to in range(4)) for row in half)
    row = [[min((c for _, c, to in _choices(symbol, s) if to == t), default=float("inf")) for t in range(4)] for s in range(4)]
    inserted = [[0, NEXT[s], NEXT[NEXT[s]]] for s in range(4)]
    return tuple(
        tuple(min(row[s][t], *(n * INSERT_COST + row[inserted[s][n]][t] for n in (1, 2))) for t in range(4)) for s in range(4)
    )


@lru_cache(maxsize=200_000)
def before(symbol: str, power: int, after: Costs) -> tuple[int, Costs]:
    """Costs to the end ahead of ``2 ** power`` rows, given those behind them, as the least one and the rest above it."""
    costs = [int(min(c + a for c, a in zip(row, after, strict=True))) for row in transition(symbol, power)]
    least = min(costs)
    return least, tuple(c - least for c in costs)


@lru_cache(maxsize=200_000)
def unrolled(symbol: str, power: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits over ``2 ** power`` rows from ``state``, first in the alphabet, and the state they end in."""
    if power:
        first, middle = unrolled(symbol, power - 1, state, before(symbol, power - 1, after)[1])
        second, end = unrolled(symbol, power - 1, middle, after)
        return first + second, end
    least, ahead = before(symbol, 0, after)
    edits = ""
    while True:
        found = {edit: to for edit, cost, to in _choices(symbol, state) if cost + after[to] == least + ahead[state]}
        if INSERT_COST + ahead[NEXT[state]] == ahead[state]:
            found[INSERT] = NEXT[state]
        edit = min(found)
        edits, state = edits + edit, found[edit]
        if edit != INSERT:
            return edits, state


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and edits that make a conversation of these row symbols well-formed."""
    parts = []  # runs as powers of two, with the costs behind each
    cost, after = 0, AT_END
    for symbol, run in reversed([(s, sum(1 for _ in g)) for s, g in groupby(symbols)]):
        for power in range(run.bit_length()):
            if run >> power & 1:
                parts.append((symbol, power, after))
                least, after = before(symbol, power, after)
                cost += least
    cost += after[START]
    state, edits = START, []
    for symbol, power, behind in reversed(parts):
        part, state = unrolled(symbol, power, state, behind)
        edits.append(part)
    return cost, "".join(edits) + INSERT * (AT_END[state] // INSERT_COST)


@F.arrow_udf(StructType().add("cost", LongType()).add("audit", StringType()))
def edit_plans(symbols: pa.Array) -> pa.Array:
    found = [cheapest_edits(s) for s in symbols.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())], ["cost", "audit"]
    )


def marked_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Rows in the order of their conversation, each with its first fault, if any.

    Columns ``id``, ``position`` from 1, ``turn``, ``role``, ``text``,
    ``fault`` (blank, duplicate, truncated), ``symbol``, and whether the role
    cannot follow the one before (``illegal``) and whether the turn's number is
    new (``new_turn``).  Rows are ordered by turn, those without one first,
    then by role and text.
    """
    rows = turns.select(
        F.col(id_col).alias("id"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), text_of("text").alias("text")
    )
    in_order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    # the same shuffle serves both windows
    said_before = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("position")) > 1
    initial = F.substring("role", 1, 1)
    said = F.rtrim("text", F.lit(SPACES))
    pair = F.concat(F.lag(initial).over(in_order), initial)
    fault = F.when(said == "", "blank").when(said_before, "duplicate").when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    role = F.when(initial.isin(*KEPT), initial).otherwise(OTHER_ROLE)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    return (
        rows.withColumns({
            "position": F.row_number().over(in_order),
            "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)),
            "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)),
        })
        .withColumn("fault", fault)
        .withColumn("symbol", symbol)
    )


def repair_plans(marked: DataFrame) -> DataFrame:
    """Per conversation of ``marked_turns``: its faults, and the ``cost`` and ``audit`` of the cheapest repair.

    ``audit`` has a letter per edit in order: D deletes a row, I inserts an
    empty turn, K keeps a row and R gives it the other role.  ``gaps`` counts
    the turn numbers missing between the first and the last.
    """
    def joined(position: str, text: str):
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(position, text))), lambda x: x[text]), "")

    faults = ["blank", "duplicate", "truncated"]
    blocks = marked.groupBy("id", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        joined("position", "symbol").alias("symbols"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.count_if("new_turn").alias("turns"),
        F.count_if("illegal").alias("illegal"), *[F.count_if(F.col("fault") == f).alias(f) for f in faults],
    )
    counts = [F.sum(c).alias(c) for c in [*faults, "illegal"]]
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps")
    whole = blocks.groupBy("id").agg(gaps, *counts, joined("block", "symbols").alias("symbols"))
    return whole.withColumn("plan", edit_plans("symbols")).select("id", "gaps", *faults, "illegal", "plan.cost", "plan.audit")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``id``, ``step`` from 1, ``edit``, ``role`` and ``text``.

    Every conversation's plan is sorted ahead of its rows, which then stream
    past it, so that a task holds one plan and one batch of rows however long
    the conversation is.  Rows come out in order.
    """
    ahead = plans.select("id", F.lit(0).alias("position"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    ordered = (
        ahead.unionByName(marked.select("id", "position", "role", "text"))
        .repartition("id")
        .sortWithinPartitions("id", "position")
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = _Repair(None, "")
        for batch in batches:
            out: list[tuple] = []
            for id_, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    out += conversation.inserted()
                    conversation = _Repair(id_, text)
                else:
                    out += conversation.inserted()
                    out += conversation.row(role, text)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in conversation.inserted()], schema)

    id_type = marked.schema["id"].dataType.simpleString()
    kind = ordered.select("id").limit(0).toArrow().schema.field("id").type
    schema = pa.schema([("id", kind), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    return ordered.mapInArrow(apply, f"id {id_type}, step long, edit string, role string, text string")


class _Repair:
    """One conversation's edits, applied as its rows come."""

    def __init__(self, id_, audit: str) -> None:
        self.id, self.audit, self.at, self.state, self.step = id_, audit, 0, START, 0

    def inserted(self) -> Iterator[tuple]:
        """Turns to insert here."""
        while self.audit[self.at : self.at + 1] == INSERT:
            yield self._turn(NEXT[self.state], None, "")

    def row(self, role: str, text: str) -> Iterator[tuple]:
        """The row as its edit leaves it, if it stays."""
        edit = self.audit[self.at]
        if edit == DELETE:
            self.at += 1
        elif edit == KEEP:
            yield self._turn(KEPT[role[0]][self.state], role, text)
        else:
            yield self._turn(NEXT[self.state], None, text)

    def _turn(self, state: int, role: str | None, text: str) -> tuple:
        edit, self.at, self.state, self.step = self.audit[self.at], self.at + 1, state, self.step + 1
        return self.id, self.step, edit, role or NAMES[state], text


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``(id, digest)``: SHA-256 of each conversation's ``role:text`` lines, taken as the turns stream past.

    ``repaired`` is the result of ``repaired_turns`` itself, whose rows are in order.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, so_far = None, None
        for batch in batches:
            done = []
            for id_, step, role, text in zip(*(batch[c].to_pylist() for c in ("id", "step", "role", "text")), strict=True):
                if step == 1:
                    if so_far:
                        done.append((current, so_far.hexdigest()))
                    current, so_far = id_, hashlib.sha256()
                else:
                    so_far.update(b"\n")
                so_far.update(f"{role}:{text}".encode())
            yield pa.record_batch([pa.array([i for i, _ in done], batch["id"].type), pa.array([d for _, d in done], pa.string())], ["id", "digest"])
            kind = batch["id"].type
        if so_far:
            yield pa.record_batch([pa.array([current], kind), pa.array([so_far.hexdigest()])], ["id", "digest"])

    return repaired.mapInArrow(hashed, f"id {repaired.schema['id'].dataType.simpleString()}, digest string")


def repair_report(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults, cheapest repair and repaired text's digest of each id in ``conversations``.

    ``turns`` has ``turn``, ``role`` and ``text``; other columns are not read.
    Null texts are blank, null roles unknown, and rows without an id form one
    conversation.  Repeated rows are duplicates.  A conversation without rows
    has zeros, an empty audit and the digest of an empty text.
    """
    marked = stored(marked_turns(turns, id_col), "marked-turns")
    plans = stored(repair_plans(marked), "repair-plans")
    digests = transcript_digests(repaired_turns(marked, plans))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conversations.select(F.col(id_col).alias("id")).distinct()
    parts = plans.unionByName(digests, allowMissingColumns=True).unionByName(ids, allowMissingColumns=True)
    nothing = hashlib.sha256().hexdigest()
    return parts.groupBy(F.col("id").alias(id_col)).agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("digest"), F.lit(nothing)).alias("repaired_sha256"),
    )
