"""Every query with a DuckDB statement returns the same bag of rows as that statement,
on the smallest snapshot and on the snapshot with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_bag
from vatlens.operators import analytics, audits, checks, filings, graphs, postings, quality, report
from vatlens.plans import ledger_jobs, sharing, views

CASES = {
    "vat_memo_bookings": postings.VAT_MEMO_BOOKINGS_SQL,
    "vat_relevant_lines": postings.VAT_RELEVANT_LINES_SQL,
    "signed_lines": postings.SIGNED_LINES_SQL,
    "gross_totals": postings.GROSS_TOTALS_SQL,
    "base_lines": postings.BASE_LINES_SQL,
    "vat_lines": postings.VAT_LINES_SQL,
    "unclassified_lines": postings.UNCLASSIFIED_LINES_SQL,
    "company_profile": report.COMPANY_PROFILE_SQL,
    "report_amounts": report.REPORT_AMOUNTS_SQL,
    "report_descriptive": report.REPORT_DESCRIPTIVE_SQL,
    "report_party_columns": report.REPORT_PARTY_COLUMNS_SQL,
    "vat_report": report.VAT_REPORT_SQL,
    "vat_report_by_period": report.VAT_REPORT_BY_PERIOD_SQL,
    "duplicate_records": report.DUPLICATE_RECORDS_SQL,
    "report_vat_vs_ledger_vat": report.REPORT_VAT_VS_LEDGER_VAT_SQL,
    "control_totals": checks.CONTROL_TOTALS_SQL,
    "period_control_totals": checks.PERIOD_CONTROL_TOTALS_SQL,
    "booking_balance_check": checks.BOOKING_BALANCE_CHECK_SQL,
    "vat_account_reconciliation": checks.VAT_ACCOUNT_RECONCILIATION_SQL,
    "gross_balance_check": checks.GROSS_BALANCE_CHECK_SQL,
    "bookings_without_gross": checks.BOOKINGS_WITHOUT_GROSS_SQL,
    "multi_vat_account_bookings": checks.MULTI_VAT_ACCOUNT_BOOKINGS_SQL,
    "reused_booking_numbers": checks.REUSED_BOOKING_NUMBERS_SQL,
    "missing_vat_lines": checks.MISSING_VAT_LINES_SQL,
    "unknown_party_references": checks.UNKNOWN_PARTY_REFERENCES_SQL,
    "party_type_errors": checks.PARTY_TYPE_ERRORS_SQL,
    "unknown_vat_codes": checks.UNKNOWN_VAT_CODES_SQL,
    "unknown_ledger_accounts": checks.UNKNOWN_LEDGER_ACCOUNTS_SQL,
    "vat_account_mapping_check": checks.VAT_ACCOUNT_MAPPING_CHECK_SQL,
    "vat_rate_check": checks.VAT_RATE_CHECK_SQL,
    "period_mismatch_lines": checks.PERIOD_MISMATCH_LINES_SQL,
    "document_date_anomalies": checks.DOCUMENT_DATE_ANOMALIES_SQL,
    "exact_duplicate_lines": checks.EXACT_DUPLICATE_LINES_SQL,
    "party_address_conflicts": checks.PARTY_ADDRESS_CONFLICTS_SQL,
    "parties_sharing_tax_id": checks.PARTIES_SHARING_TAX_ID_SQL,
    "trial_balance": analytics.TRIAL_BALANCE_SQL,
    "vat_return_summary": analytics.VAT_RETURN_SUMMARY_SQL,
    "vat_position_by_period": analytics.VAT_POSITION_BY_PERIOD_SQL,
    "foreign_currency_summary": analytics.FOREIGN_CURRENCY_SUMMARY_SQL,
    "zero_rate_eu_sales_by_party": analytics.ZERO_RATE_EU_SALES_BY_PARTY_SQL,
    "top_parties_by_turnover": analytics.TOP_PARTIES_BY_TURNOVER_SQL,
    "zero_rate_eu_evidence": filings.ZERO_RATE_EU_EVIDENCE_SQL,
    "double_booked_invoices": filings.DOUBLE_BOOKED_INVOICES_SQL,
    "reverse_charge_summary": analytics.REVERSE_CHARGE_SUMMARY_SQL,
    "vat_return_boxes": analytics.VAT_RETURN_BOXES_SQL,
    "benford_first_digit": analytics.BENFORD_FIRST_DIGIT_SQL,
    "bookings_by_source": analytics.BOOKINGS_BY_SOURCE_SQL,
    "open_invoice_items": analytics.OPEN_INVOICE_ITEMS_SQL,
    "vat_code_consistency": analytics.VAT_CODE_CONSISTENCY_SQL,
    "dedup_journal_lines": quality.DEDUP_JOURNAL_LINES_SQL,
    "party_entity_groups": graphs.PARTY_ENTITY_GROUPS_SQL,
    "document_reference_roots": graphs.DOCUMENT_REFERENCE_ROOTS_SQL,
    "booking_number_gaps": audits.BOOKING_NUMBER_GAPS_SQL,
    "audit_money_sample": audits.AUDIT_MONEY_SAMPLE_SQL,
    "vat_deduction_prorata": audits.VAT_DEDUCTION_PRORATA_SQL,
}


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, data_dir, snapshot, name):
    folder = os.path.join(data_dir, snapshot)
    df = getattr(ledger_jobs, name)(spark, folder)
    assert_same_bag(df, folder, CASES[name])


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_spend_over_named_views_matches_statement(spark, data_dir, snapshot):
    folder = os.path.join(data_dir, snapshot)
    assert_same_bag(views.spend_by_ledger_group(spark, folder), folder, views.SPEND_BY_LEDGER_GROUP_SQL)


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_shareable_lines_match_statement(spark, data_dir, snapshot):
    folder = os.path.join(data_dir, snapshot)
    assert_same_bag(sharing.shareable_ledger_snapshot(spark, folder), folder, sharing.SHAREABLE_LINES_SQL)
