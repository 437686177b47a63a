"""Truth tables of the signed amounts: every journal, account class and side, including
NULL, lower-case and unknown codes, zero amounts and zero-padded or malformed accounts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vatlens.functions.accounts import account_number
from vatlens.functions.amounts import exact_fx_vat, saldo, saldo_fx, saldo_vat, saldo_vat_fx

D = Decimal

SALDO_CASES = [
    # jrnTp, accID, amntTp, expected sign (+1, -1 or 0 for a zero result)
    ("P", "16000", "C", 1), ("P", "16000", "D", -1), ("P", "40000", "D", 1), ("P", "40000", "C", -1),
    ("S", "36000", "D", 1), ("S", "36000", "C", -1), ("S", "80000", "C", 1), ("S", "80000", "D", -1),
    ("M", "38360", "D", 1), ("M", "38360", "C", -1), ("M", "80000", "C", 1), ("M", "80000", "D", -1),
    ("P", "016000", "C", 1), ("P", "40260O", "D", 0), ("P", None, "D", 0), ("P", "40000", None, 0),
    ("P", "40000", "d", 0), ("B", "11000", "D", 0), ("p", "40000", "D", 0), ("S", "15100", "C", 1),
]


@pytest.mark.parametrize("jrn,acc,side,sign", SALDO_CASES)
def test_saldo_sign(spark, jrn, acc, side, sign):
    df = spark.createDataFrame([(jrn, acc, side, D("12.34"))], "jrnTp string, accID string, amntTp string, amnt decimal(18,2)")
    value = df.select(saldo(account_number("accID"))).first()[0]
    assert value == D("12.34") * sign


def test_saldo_keeps_null_amount_in_a_matching_cell(spark):
    df = spark.createDataFrame([("P", "40000", "D", None)], "jrnTp string, accID string, amntTp string, amnt decimal(18,2)")
    assert df.select(saldo(account_number("accID"))).first()[0] is None


@pytest.mark.parametrize("vat_side,signed,vat,expected", [
    ("D", D("10"), D("2.10"), D("2.10")), ("C", D("10"), D("2.10"), D("2.10")),
    ("D", D("-10"), D("2.10"), D("-2.10")), ("C", D("0"), D("2.10"), D("-2.10")),
    (None, D("10"), D("2.10"), D("0")), ("x", D("10"), D("2.10"), D("0")), ("D", D("10"), None, D("0")),
])
def test_saldo_vat(spark, vat_side, signed, vat, expected):
    df = spark.createDataFrame([(vat_side, signed, vat)], "vatAmntTp string, s decimal(18,2), vatAmnt decimal(18,2)")
    assert df.select(saldo_vat(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("signed,cur,expected", [
    (D("10"), D("11.00"), D("11.00")), (D("-10"), D("11.00"), D("-11.00")), (D("0"), D("11.00"), D("-11.00")),
    (D("10"), None, D("0")),
])
def test_saldo_fx(spark, signed, cur, expected):
    df = spark.createDataFrame([(signed, cur)], "s decimal(18,2), curAmnt decimal(18,2)")
    assert df.select(saldo_fx(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("vat,fx,signed,double,exact", [
    (D("18.00"), D("220.00"), D("200.00"), 19.8, D("19.80")),
    (D("-10.50"), D("5.55"), D("-50.00"), -1.1655, D("-1.17")),
    (D("0.01"), D("0.01"), D("0.02"), 0.005, D("0.01")),
    (D("1.00"), D("1.00"), D("0.00"), None, None),
])
def test_fx_vat_double_and_exact(spark, vat, fx, signed, double, exact):
    df = spark.createDataFrame([(vat, fx, signed)], "v decimal(18,2), f decimal(18,2), s decimal(18,2)")
    row = df.select(saldo_vat_fx(F.col("v"), F.col("f"), F.col("s")), exact_fx_vat(F.col("v"), F.col("f"), F.col("s"))).first()
    assert (row[0] is None) == (double is None) and (row[0] is None or abs(row[0] - double) < 1e-12)
    assert row[1] == exact
