"""Conversation repair against a shortest-path search over all edits."""

from __future__ import annotations

import heapq
import itertools

import pytest

from vatlens.llm.conversation_repair import cheapest_repair, repair_conversations

# After "", "s", "...u" and "...a": the roles that may follow, and what they lead to.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def searched(turns):
    """Cheapest (cost, audit) by visiting edits in order of cost."""
    waiting, seen = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, at, last = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        for role in "ua":
            if role in NEXT[last]:
                heapq.heappush(waiting, (cost + 5, audit + "I", at, role))
        if at < len(turns):
            turn, cut = turns[at], 5 * turns[at].isupper()
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, last))
            if turn != "-":
                if turn.lower() in NEXT[last]:
                    heapq.heappush(waiting, (cost + cut, audit + "K", at + 1, turn.lower()))
                for role in "ua":
                    if role in NEXT[last]:
                        heapq.heappush(waiting, (cost + cut + 1, audit + "R", at + 1, role))


@pytest.mark.parametrize("length", range(5))
def test_every_short_conversation_gets_the_cheapest_repair(length):
    for turns in map("".join, itertools.product("suaxUA-", repeat=length)):
        assert cheapest_repair(turns) == searched(turns), turns


def test_long_conversations_are_repaired_whole():
    assert cheapest_repair("s" + "ua" * 3000) == (0, "K" * 6001)
    turns = "suauUa-uaxxauua" * 9
    assert cheapest_repair(turns) == searched(turns)


# Invented chat turns for the test.
TURNS = [
    (1, 1, "system", "Be brief."), (1, 2, "user", "Hi?"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
    (2, 4, "user", " \n"), (2, 9, "assistant", "Cut off in the"),
    (3, None, "user", "One."), (3, 1, "user", "Two."),
    (4, None, None, None),
    (None, 1, "user", "No id."), (None, 2, "assistant", "Right."),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn int, role string, text string, cost string")
    return {r["conv_id"]: r.asDict(recursive=True) for r in repair_conversations(rows.repartition(5)).collect()}


def test_faults_are_counted_and_repaired(found):
    assert set(found) == {1, 2, 3, 4, None}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [found[1][n] for n in names] == [0, 0, 1, 0, 1, 2, "KKKD"]
    assert [found[2][n] for n in names] == [4, 1, 0, 1, 0, 4, "DD"] and found[2]["messages"] == []
    assert [found[3][n] for n in names] == [0, 0, 0, 0, 1, 1, "KR"]
    assert found[3]["messages"] == [{"role": "user", "text": "One."}, {"role": "assistant", "text": "Two."}]
    assert [found[4][n] for n in names] == [0, 1, 0, 0, 0, 2, "D"]
    assert found[None]["audit"] == "KK"


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
