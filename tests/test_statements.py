"""Supplier statements read from files and compared with the purchase ledger."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from tests.ledgers import lines_df
from vatlens.operators.statements import supplier_statement_check
from vatlens.sources.statements import read_statements


def _write(folder, **texts):
    for name, text in texts.items():
        with open(os.path.join(folder, name.replace("_", ".")), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_statements_in_both_formats_meet_the_ledger(spark, scratch):
    # Made-up statements. The ledger has invoice D1 of 121.00, the reversal D3 of -60.50 and D8 of 5.00.
    _write(
        scratch,
        a_csv='supplier;invoice;amount\nS1;D1;100.00\nS1;D1;21.00\n"S;1";"say ""D1""\nagain";7\n007;D9;0.10\n;;1.00\n',
        b_json='[{"supplier": "S1", "invoice": "D3", "amount": -60.49}, {"amount": "0.20", "invoice": "D9", "supplier": "7"}]',
        c_json="[]", d_csv="supplier;invoice;amount\n", notes_txt="not a statement",
    )
    lines = lines_df(spark)
    found = supplier_statement_check(lines.union(lines), read_statements(spark, scratch)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("S1", "D3", "amount_differs", Decimal("-60.50"), Decimal("-60.49")),
        ("X0", "D8", "not_stated", Decimal("5.00"), None),
        ("S;1", 'say "D1"\nagain', "not_booked", None, Decimal("7.00")),
        ("007", "D9", "not_booked", None, Decimal("0.10")),
        ("7", "D9", "not_booked", None, Decimal("0.20")),
        (None, None, "not_booked", None, Decimal("1.00")),
    ], key=str)


def test_without_statements_every_invoice_is_unstated(spark, scratch):
    found = supplier_statement_check(lines_df(spark), read_statements(spark, scratch)).collect()
    assert sorted((r["docRef"], r["status"]) for r in found) == [("D1", "not_stated"), ("D3", "not_stated"), ("D8", "not_stated")]
    assert supplier_statement_check(lines_df(spark).limit(0), read_statements(spark, scratch)).count() == 0


@pytest.mark.parametrize("name, text", [
    ("bad_json", '[{"supplier": "S1"}] and more'), ("bad_json", '[{"supplier": "S1", "amount": "much"}]'),
    ("bad_csv", "supplier;invoice;amount\nS1;D1;much\n"), ("bad_csv", "supplier;amount;invoice\nS1;1;D1\n"),
])
def test_a_malformed_statement_fails_by_name(spark, scratch, name, text):
    _write(scratch, **{name: text})
    with pytest.raises(Exception, match=name.replace("_", r"\.")):
        read_statements(spark, scratch).collect()
