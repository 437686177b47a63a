"""The history of party records, against runs found by plain Python over all lists."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest

from tests.ledgers import GOLDEN_PARTIES, lines_df, parties_df
from vatlens.sources import party_history


def _day(month):
    return dt.date(2024, month, 1)


# Made-up lists by month: which of four records each holds. Repeats are copies within a list.
LISTS = {1: "aab", 2: "b", 3: "ab", 4: "", 5: "acd", 6: "acd"}
BLANK = (None,) * 5
RECORDS = {"a": GOLDEN_PARTIES[0], "b": GOLDEN_PARTIES[1], "c": ("S1", "Stahl GmbH", "S", None, BLANK, BLANK), "d": (None, "", None, None, BLANK, BLANK)}


def _expected(lists):
    days, found = sorted(lists), []
    for key, (i, n, t, x, billing, delivery) in RECORDS.items():
        for held, run in itertools.groupby(range(len(days)), lambda k: key in lists[days[k]]):
            run = list(run)
            if held:
                end = _day(days[run[-1] + 1]) if run[-1] + 1 < len(days) else None
                found.append((i, n, t, x, *billing, *delivery, _day(days[run[0]]), end))
    return sorted(found, key=str)


def _stored(spark, table):
    return sorted(map(tuple, party_history.party_history(spark, table).collect()), key=str)


@pytest.mark.parametrize("arrival", [(1, 2, 3, 4, 5, 6), (6, 1, 4, 2, 5, 3, 2, 6), (3, 5, 4, 4, 1, 6, 2)])
def test_order_of_arrival_does_not_matter(spark, scratch, arrival):
    table, arrived = os.path.join(scratch, "history"), {}
    assert party_history.party_history(spark, table).count() == 0
    for month in arrival:
        party_history.add_party_list(parties_df(spark, [RECORDS[k] for k in LISTS[month]]), table, _day(month))
        arrived[month] = LISTS[month]
        assert _stored(spark, table) == _expected(arrived)


def test_another_list_for_a_date_replaces_the_first(spark, scratch):
    table, lists = os.path.join(scratch, "history"), {1: "ab", 2: "bc", 3: "ac"}
    for month, held in [*lists.items(), (2, "a"), (1, "c"), (3, "")]:
        party_history.add_party_list(parties_df(spark, [RECORDS[k] for k in held]), table, _day(month))
        lists[month] = held
    assert _stored(spark, table) == _expected(lists)


def test_lines_get_the_record_of_their_day(spark, scratch):
    table = os.path.join(scratch, "history")
    moved = ("S1", "Stahl GmbH", "S", "AT009", BLANK, BLANK)
    for day, record in ((dt.date(2022, 1, 1), RECORDS["b"]), (dt.date(2022, 3, 10), moved), (dt.date(2022, 3, 11), RECORDS["b"])):
        party_history.add_party_list(parties_df(spark, [record]), table, day)
    history = party_history.party_history(spark, table)
    assert [r["custTaxRegIdent"] for r in party_history.parties_on(history, dt.date(2022, 3, 9)).collect()] == ["DE002"]
    lines = lines_df(spark)
    for column, tax_id in (("effDate", "AT009"), ("trDt", "DE002")):
        rows = party_history.with_party_then(lines, history, column).select("transNr", "custSupID", "custTaxRegIdent").collect()
        assert len(rows) == lines.count()
        assert {(r["custSupID"], r["custTaxRegIdent"]) for r in rows} == {("S1", tax_id), ("C1", None), ("X0", None)}
