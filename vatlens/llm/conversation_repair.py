"""Repair of chat conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Its grammar in Chomsky normal form has one symbol for every pair of places in
that order: a span that leads from place p to place q is one that leads from p to r followed by
one that leads from r to q. A cell holds the cheapest way to read a span of turns as each
symbol, as (cost, audit); missing turns may be inserted on both sides of every turn. Cells are
combined bottom-up by span length. As every place between p and q is tried where two spans
meet, one way to split a span is enough."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# Places in a conversation: its start, after the system turn, after a user turn, after an
# assistant turn. For each role's initial, the steps that a turn of that role takes.
START, SYSTEM, ASKED, ANSWERED = range(4)
STEPS = {"s": [(START, SYSTEM)], "u": [(START, ASKED), (SYSTEM, ASKED), (ANSWERED, ASKED)], "a": [(ASKED, ANSWERED)]}

Cell = dict[tuple[int, int], tuple[int, str]]


def _cheapest(ways: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, way in ways:
        if symbol not in cell or way < cell[symbol]:
            cell[symbol] = way
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans read as one. Equally dear audits of a span are never
    the beginning of one another, so the least audit of a whole consists of least parts."""
    return _cheapest(
        ((p, q), (cost + more, audit + rest))
        for (p, r), (cost, audit) in left.items() for (at, q), (more, rest) in right.items() if at == r
    )


def _insertions() -> Cell:
    """Cheapest turns to insert between any two places; none from a place to itself."""
    none: Cell = {(p, p): (0, "") for p in range(4)}
    one: Cell = {step: (INSERT, "I") for role in "ua" for step in STEPS[role]}
    closure = none
    for _ in range(3):
        closure = _cheapest([*closure.items(), *joined(closure, one).items()])
    return closure


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def turn_cell(turn: str) -> Cell:
    """The cell of one turn, given as its role's initial (``x`` for all others), in upper case if
    its text is cut off, or ``-`` if it must go."""
    ways = [((p, p), (DELETE, "D")) for p in range(4)]
    if turn != "-":
        more = TRUNCATED if turn.isupper() else 0
        ways += [(step, (more, "K")) for step in STEPS.get(turn.lower(), [])]
        ways += [(step, (more + REROLE, "R")) for role in "ua" for step in STEPS[role]]
    return joined(joined(INSERTIONS, _cheapest(ways)), INSERTIONS)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation, one character a turn as in
    :func:`turn_cell`. Of equally cheap repairs, the one whose audit comes first in ASCII order."""
    cells = [turn_cell(turn) for turn in turns] or [INSERTIONS]
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return min(cells[0][START, end] for end in (START, ANSWERED) if (START, end) in cells[0])


_remembered = lru_cache(maxsize=50_000)(cheapest_repair)


def repaired(messages: list[tuple[str, str]], turns: str, audit: str) -> list[dict[str, str]]:
    """The messages after the edits of ``audit``: K keeps a message, R gives it the role due at its
    place, D deletes it, and I inserts an empty one."""
    done, place, waiting = [], START, zip(messages, turns)
    for edit in audit:
        (role, text), turn = ("", ""), ""
        if edit != "I":
            (role, text), turn = next(waiting)
        if edit == "D":
            continue
        if edit != "K":
            role, turn = ("assistant", "a") if place == ASKED else ("user", "u")
        done.append({"role": role, "text": text})
        place = dict(STEPS[turn.lower()])[place]
    return done


def repair(messages: list[tuple[str, str]]) -> dict:
    """Faults and cheapest repair of one conversation, given as (role, text) in order."""
    turns, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in messages:
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        initial = role[:1] if role[:1] in STEPS else "x"
        turns.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        if fault:
            faults[fault] += 1
    code = "".join(turns)
    cost, audit = (_remembered if len(code) <= 64 else cheapest_repair)(code)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    return faults | {"illegal": illegal, "cost": cost, "audit": audit, "messages": repaired(messages, code, audit)}


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, messages array<struct<role: string, text: string>>"


def repair_conversations(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``gaps`` (turn numbers missing between the first and the
    last), the number of ``blank``, ``duplicate`` and ``truncated`` turns (each turn counts under
    its first fault), ``illegal`` (neighbours in a forbidden order), and the cheapest repair as
    ``cost``, ``audit`` (one letter an edit: Keep, Rerole, Delete, Insert) and ``messages``.

    Turns are taken in order of ``turn``, nulls first, then role and text, so the result doesn't
    depend on the order of the rows. A null text is blank and a null role fits no place. Rows
    without a conversation id form one conversation. Other columns are left out; an empty table
    gives no rows.

    All turns of a conversation pass through one task, which holds one conversation at a time: the
    result has it whole in one row."""
    given = rows.select(
        F.col(conv_id).alias("conv"), F.col(turn).cast("long").alias("at"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    kind = given.schema["conv"].dataType.simpleString()
    schema = rows.sparkSession.createDataFrame([], f"`{conv_id}` {kind}, {RESULT}").schema
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, at, messages, done = None, [], [], []

        def close() -> None:
            known = [a for a in at if a is not None]
            gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
            done.append({names[0]: current, "gaps": gaps} | repair(messages))

        for batch in batches:
            for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != current and messages:
                    close()
                    at, messages = [], []
                current = conv
                at.append(turn)
                messages.append((role, text))
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow_schema)
                done.clear()
        if messages:
            close()
            yield pa.RecordBatch.from_pylist(done, arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    return given.repartition("conv").sortWithinPartitions("conv", F.col("at").asc_nulls_first(), "role", "text").mapInArrow(run, schema)
