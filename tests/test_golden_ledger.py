"""The VAT report of a small hand-worked ledger, row by row, and its variants."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.ledgers import GOLDEN_LINES, GOLDEN_PARTIES, company_df, lines_df, parties_df, vat_codes_df
from vatlens.operators import checks, postings, report

D = Decimal

# OrderID, RecordID, total, gross, base, VAT, FX base, FX VAT, VAT account
EXPECTED_AMOUNTS = sorted([
    (1, 102, D("121.00"), D("121.00"), D("100.00"), D("21.00"), D("0.00"), D("0.00"), "15000"),
    (2, 202, D("218.00"), D("218.00"), D("200.00"), D("18.00"), D("239.80"), D("19.80"), "15100"),
    (3, 302, D("-60.50"), D("-60.50"), D("-50.00"), D("-10.50"), D("0.00"), D("0.00"), "15000"),
    (4, 403, D("121.00"), D("121.00"), D("100.00"), D("21.00"), D("0.00"), D("0.00"), "15100"),
    (7, 702, D("230.00"), D("121.00"), D("100.00"), D("21.00"), D("0.00"), D("0.00"), "15100"),
    (7, 702, D("230.00"), D("121.00"), D("100.00"), D("21.00"), D("0.00"), D("0.00"), "15101"),
    (7, 703, D("230.00"), D("109.00"), D("100.00"), D("9.00"), D("0.00"), D("0.00"), "15100"),
    (7, 703, D("230.00"), D("109.00"), D("100.00"), D("9.00"), D("0.00"), D("0.00"), "15101"),
    (8, 803, D("5.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00"), None, None),
], key=str)

AMOUNT_COLUMNS = [
    "OrderID", "RecordID", "VAT_TotalAmount_LocalCurrency", "VAT_GrossAmount_LocalCurrency",
    "VAT_BaseAmount_LocalCurrency", "VAT_Amount_LocalCurrency", "VAT_BaseAmount_ForeignCurrency",
    "VAT_Amount_ForeignCurrency", "VAT_LedgerAccountCode",
]

PARTY_COLUMNS = [
    "VAT_Buyer_VAT_Registration_Nr", "VAT_Seller_VAT_Registration_Nr", "BuyVendor_SellCustomer_Code",
    "PayVendor_BillCustomer_Code", "PayVendor_BillCustomer_Name", "PayVendor_BillCustomer_Address",
    "PayVendor_BillCustomer_City", "PayVendor_BillCustomer_PostCode", "PayVendor_BillCustomer_Country",
    "Ship_to_Name", "Ship_to_Address", "Ship_to_City", "Ship_to_PostCode", "Ship_to_Code", "Ship_to_Country",
    "Ship_From_Country",
]

EXPECTED_PARTIES = {
    1: ("NL001", "DE002", "OWN", "S1", "Stahl GmbH", "Ring 2", "Bonn", "53111", "NL",
        "Stahl GmbH", "Ring 2", "Bonn", "53111", "NL", "NL", "AT"),
    2: ("FR003", "NL001", "C1", "OWN", "Chez SA", "Rue 3", "Lyon", "69001", "FR",
        "Chez SA", "Rue 3", "Lyon", "69001", "BE", "BE", "NL"),
    8: ("Error", "Error", "Error", "Error", None, None, None, None, "Error",
        "Error", None, None, None, "Error", "Error", "Error"),
}


def _report(spark, lines=GOLDEN_LINES, parties=GOLDEN_PARTIES, company="Acme BV"):
    return report.vat_report(lines_df(spark, lines), parties_df(spark, parties), company_df(spark, company),
                             vat_codes_df(spark))


def _amounts(df):
    return sorted((tuple(r) for r in df.select(*AMOUNT_COLUMNS).collect()), key=str)


def test_report_rows_and_amounts(spark):
    df = _report(spark)
    assert df.columns == report.REPORT_COLUMNS
    assert _amounts(df) == EXPECTED_AMOUNTS


def test_party_columns_by_party_type(spark):
    rows = {r["OrderID"]: tuple(r[c] for c in PARTY_COLUMNS) for r in _report(spark).collect()}
    for order, expected in EXPECTED_PARTIES.items():
        assert rows[order] == expected
    assert rows[3] == EXPECTED_PARTIES[1]
    assert rows[4][:4] == EXPECTED_PARTIES[2][:4]


def test_company_columns_and_constants(spark):
    df = _report(spark)
    assert {tuple(r) for r in df.select("CompanyID", "CurrencyCode_LocalCurrency", "VAT_Amount_Deducted",
                                        "FinancialYear").distinct().collect()} == {("Acme BV", "EUR", 0, 2022)}
    assert {r[0] for r in df.select("VAT_Group").collect()} == {"Standard", "Reduced"}


def test_company_delivery_address_switches_ship_to(spark):
    parties = [GOLDEN_PARTIES[0][:5] + (("Dijk", "5", "Esch", "4000", "LU"),)] + GOLDEN_PARTIES[1:]
    rows = {r["OrderID"]: r for r in _report(spark, parties=parties).collect()}
    assert (rows[1]["Ship_to_Address"], rows[1]["Ship_to_City"], rows[1]["Ship_to_Country"]) == ("Dock 9", "Graz", "LU")
    assert rows[1]["PayVendor_BillCustomer_Country"] == "NL"
    assert rows[2]["Ship_From_Country"] == "LU"
    assert rows[2]["Ship_to_Address"] == "Quai 4"


def test_missing_company_party_nulls_company_values(spark):
    df = _report(spark, parties=GOLDEN_PARTIES[1:])
    assert df.count() == 9
    assert df.filter(F.col("CompanyID").isNotNull() | F.col("CurrencyCode_LocalCurrency").isNotNull()).count() == 0


def test_booking_without_gross_line_disappears(spark):
    without_total = [r for r in GOLDEN_LINES if r[3] != "101"]
    assert 1 not in {r["OrderID"] for r in _report(spark, lines=without_total).collect()}
    without_base = [r for r in GOLDEN_LINES if r[3] != "102"]
    rows = [r for r in _report(spark, lines=without_base).collect() if r["OrderID"] == 1]
    assert len(rows) == 1 and rows[0]["RecordID"] is None and rows[0]["VAT_BaseAmount_LocalCurrency"] is None


def test_reused_booking_number_mixes_bookings(spark):
    renumbered = [("1",) + r[1:] if r[0] == "3" else r for r in GOLDEN_LINES]
    assert len([r for r in _report(spark, lines=renumbered).collect() if r["OrderID"] == 1]) == 4


def test_control_totals_and_duplicates(spark):
    declared = spark.createDataFrame([(1, 3, 25, D("983.50"), D("983.50"), None)],
                                     "batchId bigint, periodNumber int, linesCount bigint, totalDebit decimal(28,2), "
                                     "totalCredit decimal(28,2), createdAt timestamp_ntz")
    row = checks.control_totals(lines_df(spark), declared).first()
    assert row["debit_total"] == row["credit_total"] == D("983.50") and row["balanced"]
    assert row["debit_diff"] == row["credit_diff"] == D("0.00")
    dups = {tuple(r) for r in checks.duplicate_records(_report(spark)).collect()}
    assert dups == {(702, "S", 2), (703, "S", 2)}


def test_classes_are_disjoint_and_merge_keeps_saldo(spark):
    signed = postings.signed_lines(lines_df(spark))
    classes = {r["transNr"]: r["line_class"] for r in signed.collect()}
    assert classes["802"] == "none" and classes["101"] == "gross" and classes["103"] == "vat"
    memo = postings.gross_totals(signed).filter(F.col("nr") == "4").collect()
    assert len(memo) == 1 and memo[0]["saldo"] == D("121.00") and memo[0]["transNr"] == "402"


def test_swapping_sides_negates_saldo(spark):
    swapped = [r[:5] + ({"D": "C", "C": "D"}[r[5]],) + r[6:] for r in GOLDEN_LINES]
    a = {r["transNr"]: r["saldo"] for r in postings.signed_lines(lines_df(spark)).collect()}
    b = {r["transNr"]: r["saldo"] for r in postings.signed_lines(lines_df(spark, swapped)).collect()}
    assert all(a[k] == -b[k] for k in a)


def test_views_expose_every_stage(spark):
    from vatlens.plans.views import register_views
    from vatlens.sources.snapshot import Ledger

    ledger = Ledger(lines_df(spark), parties_df(spark), company_df(spark), vat_codes_df(spark),
                    spark.createDataFrame([], "accID string"), spark.createDataFrame([], "batchId bigint"))
    names = register_views(ledger)
    assert {"signed_lines", "gross_totals", "base_lines", "vat_lines", "company_profile"} <= set(names)
    assert spark.sql("SELECT count(*) FROM vat_lines").first()[0] == 6
    assert spark.sql("SELECT mainCompanyName FROM company_profile").first()[0] == "Acme BV"
