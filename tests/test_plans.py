"""Plan checks: the report stays inside the JVM and never plans a cartesian product,
and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import os
import re

import pytest
from vatlens.operators import quality, report
from vatlens.plans import ledger_jobs, views
from vatlens.sources import booking_store
from vatlens.sources.snapshot import load_ledger, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_has_no_python_and_no_cartesian_product(spark, data_dir):
    plan = _plan(ledger_jobs.vat_report(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_filters_and_projection_reach_the_scan(spark, data_dir):
    plan = _plan(ledger_jobs.vat_rate_check(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(vatID), IsNotNull(vatPerc), IsNotNull(vatAmnt)]" in plan
    assert "ReadSchema: struct<jrnTp:string,nr:string,transNr:string,amnt:decimal(18,2),vatID:string" in plan


@pytest.mark.parametrize("job", ["gross_balance_check", "bookings_without_gross", "vat_account_reconciliation", "missing_vat_lines"])
def test_booking_checks_read_and_shuffle_the_ledger_once(spark, data_dir, job):
    plan = _plan(getattr(ledger_jobs, job)(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def ledger_scans(plan):
    """The ledger reads of a plan, without those of stages that other parts reuse."""
    return [scan for scan in plan.split("FileScan parquet")[1:] if "journal_lines" in scan.split("\n")[0]]


def test_report_reads_cost_lines_once_and_joins_by_key(spark, data_dir):
    report_rows = ledger_jobs.vat_report(spark, os.path.join(data_dir, "sf0.001"))
    report_rows.collect()
    plan = _plan(report_rows).split("== Initial Plan ==")[0]
    assert "NestedLoopJoin" not in plan
    lines = ledger_scans(plan)
    assert len(lines) == 4
    assert sum("transDesc" in scan.split("ReadSchema")[1].split("\n")[0] and "docRef" not in scan.split("ReadSchema")[1].split("\n")[0] for scan in lines) == 1


def test_multiple_vat_accounts_are_found_in_one_scan(spark, data_dir):
    assert len(ledger_scans(_plan(ledger_jobs.multi_vat_account_bookings(spark, os.path.join(data_dir, "sf0.001"))))) == 1


def test_duplicate_records_do_not_shuffle_whole_rows(spark, data_dir):
    plan = _plan(ledger_jobs.duplicate_records(spark, os.path.join(data_dir, "sf0.001")))
    counted = plan.split("Exchange hashpartitioning(RecordID", 2)
    assert len(counted) == 3 and "hashpartitioning(CompanyID" not in plan and "hashpartitioning(Ship" not in plan


def test_report_on_lines_kept_by_booking(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    lines, *others = (read_table(spark, folder, t) for t in ("journal_lines", "ledger_parties", "company_header", "vat_codes"))
    path = os.path.join(scratch, "by-booking")
    saved = booking_store.save_by_booking(lines, "lines_by_booking", path, 4)
    expected = sorted(map(str, report.vat_report(lines, *others).collect()))
    assert sorted(map(str, report.vat_report(saved, *others).collect())) == expected
    plan = _plan(report.vat_report(saved, *others))
    # Only the finished invoice totals are dealt out by booking, no ledger lines.
    assert len(re.findall(r"Exchange hashpartitioning\(nr", plan)) == 1
    assert "Exchange" not in _plan(saved.groupBy("nr").count())
    spark.sql("DROP TABLE lines_by_booking")
    again = booking_store.open_by_booking(spark, "lines_by_booking", path, 4)
    assert "Exchange" not in _plan(again.groupBy("nr").count()) and again.count() == lines.count()
    spark.sql("DROP TABLE lines_by_booking")


def test_stored_views_read_the_signed_lines_once_each_and_go_away(spark, data_dir):
    ledger = load_ledger(spark, os.path.join(data_dir, "sf0.001"))
    views.register_views(ledger)
    lazily = spark.sql(views.SPEND_BY_LEDGER_GROUP).collect()
    with views.stored_views(ledger) as names:
        spend = spark.sql(views.SPEND_BY_LEDGER_GROUP)
        assert _plan(spend).count("FileScan parquet") <= 6
        assert sorted(map(str, spend.collect())) == sorted(map(str, lazily))
        assert {"xa", "xg", "xv", "signed_lines"} <= set(names)
    assert not any(spark.catalog.tableExists(name) for name in names)


def test_marking_copies_does_not_shuffle_whole_lines(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "journal_lines")
    plan = _plan(quality.with_copy_counts(lines))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_counting_duplicate_lines_does_not_shuffle_whole_lines(spark, data_dir):
    plan = _plan(ledger_jobs.exact_duplicate_lines(spark, os.path.join(data_dir, "sf0.001")))
    dealt_by = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert dealt_by and not any("transDesc" in keys for keys in dealt_by)


def test_report_takes_any_number_of_own_party_records(spark, data_dir, monkeypatch):
    rows = spark.createDataFrame([("C1",), (None,)], "custSupID string")
    parties = read_table(spark, os.path.join(data_dir, "sf0.001"), "ledger_parties")
    own = [tuple(f"{c}{i}" for c in report.PROFILE_COLUMNS) for i in range(3)]
    profile = spark.createDataFrame(own + own[:1], ", ".join(f"{c} string" for c in report.PROFILE_COLUMNS))
    expected = sorted(map(str, report.with_party_columns(rows, parties, profile).collect()))
    monkeypatch.setattr(report, "MOST_OWN_RECORDS", 2)
    assert sorted(map(str, report.with_party_columns(rows, parties, profile).collect())) == expected
    assert len(expected) == 6


def test_booking_sums_have_the_width_of_money_totals(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert dict(ledger_jobs.bookings_without_gross(spark, folder).dtypes)["base_saldo"] == "decimal(28,2)"
    assert dict(ledger_jobs.missing_vat_lines(spark, folder).dtypes)["base_vat"] == "decimal(28,2)"


@pytest.mark.parametrize("job", ["stored_vat_report", "vat_report_by_period"])
def test_stored_reports_shuffle_no_finished_rows(spark, data_dir, job):
    plan = _plan(getattr(ledger_jobs, job)(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
