"""Small ledgers built by the tests. All names, ids and amounts are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from vatlens.schemas import COMPANY_HEADER, JOURNAL_LINES, LEDGER_PARTIES, VAT_CODES

TRADE_DAY = dt.date(2022, 3, 15)
DOC_DAY = dt.date(2022, 3, 10)

# (nr, jrnTp, custSupID, transNr, accID, amntTp, amnt, vatID, vatAmnt, curAmnt)
GOLDEN_LINES = [
    ("1", "P", "S1", "101", "16000", "C", "121.00", None, None, None),
    ("1", "P", "S1", "102", "40000", "D", "100.00", "V21", "21.00", None),
    ("1", "P", "S1", "103", "15000", "D", "21.00", None, None, None),
    ("2", "S", "C1", "201", "36000", "D", "218.00", None, None, "239.80"),
    ("2", "S", "C1", "202", "80000", "C", "200.00", "V9", "18.00", "220.00"),
    ("2", "S", "C1", "203", "15100", "C", "18.00", None, None, "19.80"),
    ("3", "P", "S1", "301", "16000", "D", "60.50", None, None, None),
    ("3", "P", "S1", "302", "40000", "C", "50.00", "V21", "10.50", None),
    ("3", "P", "S1", "303", "15000", "C", "10.50", None, None, None),
    ("4", "M", "C1", "401", "36000", "D", "100.00", None, None, None),
    ("4", "M", "C1", "402", "36000", "D", "21.00", None, None, None),
    ("4", "M", "C1", "403", "80000", "C", "100.00", "V21", "21.00", None),
    ("4", "M", "C1", "404", "15100", "C", "21.00", None, None, None),
    ("5", "M", "C1", "501", "36000", "D", "10.00", None, None, None),
    ("5", "M", "C1", "502", "80000", "C", "10.00", None, None, None),
    ("6", "B", "C1", "601", "11000", "D", "218.00", None, None, None),
    ("6", "B", "C1", "602", "36000", "C", "218.00", None, None, None),
    ("7", "S", "C1", "701", "36000", "D", "230.00", None, None, None),
    ("7", "S", "C1", "702", "80000", "C", "100.00", "V21", "21.00", None),
    ("7", "S", "C1", "703", "80001", "C", "100.00", "V9", "9.00", None),
    ("7", "S", "C1", "704", "15100", "C", "21.00", None, None, None),
    ("7", "S", "C1", "705", "15101", "C", "9.00", None, None, None),
    ("8", "P", "X0", "801", "16000", "C", "5.00", None, None, None),
    ("8", "P", "X0", "802", "14999", "D", "5.00", None, None, None),
    ("8", "P", "X0", "803", "40000", "D", "0.00", "V21", "0.00", None),
]

# custSupID, name, type, tax id, billing (street, number, city, postcode, country), delivery (same five)
GOLDEN_PARTIES = [
    ("OWN", "Acme BV", "C", "NL001", ("Kade", "1", "Utrecht", "3500", "NL"), (None,) * 5),
    ("S1", "Stahl GmbH", "S", "DE002", ("Ring", "2", "Bonn", "53111", "DE"), ("Dock", "9", "Graz", "8010", "AT")),
    ("C1", "Chez SA", "C", "FR003", ("Rue", "3", "Lyon", "69001", "FR"), ("Quai", "4", "Gent", "9000", "BE")),
]


def _dec(v):
    return None if v is None else Decimal(v)


def line_row(nr, jrn, party, trans, acc, side, amnt, vat_id=None, vat_amnt=None, cur_amnt=None):
    rate = None if vat_id is None else Decimal(vat_id[1:])
    return (
        "J" + jrn, jrn, "Journal " + jrn, nr, 3, "U1", TRADE_DAY, trans, f"Line {trans}", acc, "D" + nr, "I" + nr,
        DOC_DAY, party, _dec(amnt), side, vat_id, rate, _dec(vat_amnt), side if vat_id else None,
        "USD" if cur_amnt else None, _dec(cur_amnt),
    )


def lines_df(spark: SparkSession, rows=GOLDEN_LINES) -> DataFrame:
    return spark.createDataFrame([line_row(*r) for r in rows], JOURNAL_LINES)


def parties_df(spark: SparkSession, rows=GOLDEN_PARTIES) -> DataFrame:
    return spark.createDataFrame([(i, n, t, x, *b, *d) for i, n, t, x, b, d in rows], LEDGER_PARTIES)


def company_df(spark: SparkSession, name: str = "Acme BV") -> DataFrame:
    return spark.createDataFrame([("ACME", name, "NL", "NL001", "EUR", 2022, None, None, None, "test", "1")], COMPANY_HEADER)


def vat_codes_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("V9", "Reduced", Decimal("9.00"), "15100", "15000"),
                                  ("V21", "Standard", Decimal("21.00"), "15100", "15000")], VAT_CODES)
