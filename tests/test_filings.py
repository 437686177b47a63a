"""Jobs around filing a VAT return, on small ledgers made up for the tests."""

from __future__ import annotations

import gzip
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.ledgers import company_df, lines_df, parties_df, vat_codes_df
from vatlens.operators import filings, report
from vatlens.plans import filing_checks, group_report
from vatlens.schemas import TABLES
from vatlens.sources.snapshot import SnapshotError, read_table


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_double_booked_invoice_is_found_until_reversed(spark):
    lines = lines_df(spark)
    again = lines.filter("nr = '1'").withColumns({"nr": F.lit("91"), "docRef": F.lit("# d-1")})
    found = filings.double_booked_invoices(lines.union(again)).collect()
    assert [tuple(r) for r in found] == [("S1", "d1", Decimal("121.00"), 2, 0, ["1", "91"], Decimal("42.00"))]
    side = F.when(F.col("amntTp") == "D", "C").otherwise("D")
    reversal = again.withColumn("nr", F.lit("92")).withColumn("amntTp", side)
    assert filings.double_booked_invoices(lines.union(again).union(reversal)).count() == 0
    assert filings.double_booked_invoices(lines).count() == 0


def test_corrections_are_the_difference_between_exports(spark):
    lines = lines_df(spark)
    assert filings.vat_correction_return(lines, lines.union(lines)).count() == 0
    got = rows_of(filings.vat_correction_return(lines.filter("nr <> '2'"), lines))
    zero = Decimal("0.00")
    before, after = Decimal("100.00"), Decimal("300.00")
    assert got == [(3, "S", "V9", before, after, Decimal("200.00"), Decimal("9.00"), Decimal("27.00"), Decimal("18.00"))]
    withdrawn = rows_of(filings.vat_correction_return(lines, lines.filter("nr <> '4'")))
    assert withdrawn == [(3, "M", "V21", before, zero, -before, Decimal("21.00"), zero, Decimal("-21.00"))]


def test_zero_rate_sales_need_number_and_destination_abroad(spark):
    lines = lines_df(spark).withColumn("vatID", F.when(F.col("nr").isin("2", "4"), F.regexp_replace("vatID", "V.*", "EU0")))
    unknown = lines.withColumn("custSupID", F.when(F.col("nr") == "4", "C9").otherwise(F.col("custSupID")))
    got = rows_of(filings.zero_rate_eu_evidence(unknown, parties_df(spark), company_df(spark)))
    assert got == [("C9", ["destination", "tax_id"], 1, Decimal("100.00"))]


def test_one_period_equals_its_part_of_all_periods(spark):
    lines = lines_df(spark).withColumn("periodNumber", F.when(F.col("nr") < "4", 1).otherwise(2))
    tables = parties_df(spark), company_df(spark), vat_codes_df(spark)
    everything = report.vat_report_by_period(lines, *tables)
    second = report.vat_report_by_period(lines, *tables, period=2)
    assert rows_of(second) == rows_of(everything.filter("periodNumber = 2")) and second.count() > 0
    assert rows_of(everything.drop("periodNumber").distinct()) == rows_of(report.vat_report(lines, *tables))


def write_company(spark, folder, company, lines, header):
    declared = spark.createDataFrame([], TABLES["declared_totals"])
    accounts = spark.createDataFrame([], TABLES["ledger_accounts"])
    tables = {"journal_lines": lines, "ledger_parties": parties_df(spark), "company_header": header,
              "vat_codes": vat_codes_df(spark), "declared_totals": declared, "ledger_accounts": accounts}
    for table, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{company}{group_report.EXPORT_NAMES[table]}.parquet"))


def test_group_report_keeps_companies_and_journals_apart(spark, scratch):
    lines = lines_df(spark)
    reused = lines.filter("nr = '1'").union(lines.filter("nr = '2'").withColumn("nr", F.lit("1")))
    write_company(spark, scratch, "east", reused, company_df(spark))
    alone = rows_of(group_report.group_vat_report(spark, scratch).rows)
    pairs = {(r[5], r[1 + report.REPORT_COLUMNS.index("COST_LedgerAccountCode")]) for r in alone}
    assert len(alone) == 2 and pairs == {("P", "40000"), ("S", "80000")}
    write_company(spark, scratch, "west", lines, company_df(spark))
    both = group_report.group_vat_report(spark, scratch)
    assert rows_of(both.rows.filter("company = 'east'")) == alone
    assert [r[0] for r in rows_of(both.control_totals)] == ["east", "west"]
    write_company(spark, scratch, "void", lines, company_df(spark).limit(0))
    with pytest.raises(SnapshotError, match="exactly one row"):
        group_report.group_vat_report(spark, scratch)


def test_every_check_is_counted_and_its_findings_kept(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    counts = {r["check_name"]: r["findings"] for r in filing_checks.run_checks(spark, folder, scratch).collect()}
    assert len(counts) == 21 and set(counts) == {c for c in os.listdir(scratch) if not c.startswith(".")}
    assert counts["booking_balance_check"] == filing_checks.ledger_jobs.booking_balance_check(spark, folder).count()
