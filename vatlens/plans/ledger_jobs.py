"""Ready-to-run jobs over one snapshot folder.

Each function takes a Spark session and the folder that holds the snapshot's
tables, reads only the tables it needs with their fixed schemas, and returns
the job's result as a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vatlens.operators import analytics, anomalies, audits, checks, filings, graphs, postings, quality, report, sketches, suggest
from vatlens.session import work_folder
from vatlens.sources.snapshot import load_ledger, read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "journal_lines")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Selecting and classifying the lines of a VAT report.

def vat_memo_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Memo booking numbers with at least one VAT-coded line."""
    return postings.vat_memo_bookings(_lines(spark, folder))


def vat_relevant_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase and sales lines plus all lines of memo bookings that carry VAT."""
    return postings.vat_relevant_lines(_lines(spark, folder))


def signed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """VAT-relevant lines with signed local, VAT and foreign-currency amounts."""
    return postings.signed_lines(_lines(spark, folder)).select(*postings.SIGNED_LINE_COLUMNS)


def gross_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice-total lines, with split memo totals merged."""
    return postings.gross_totals(postings.signed_lines(_lines(spark, folder)))


def base_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cost, revenue and balance lines of VAT-relevant bookings."""
    return postings.base_lines(postings.signed_lines(_lines(spark, folder))).select(*postings.BASE_COLUMNS)


def vat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of VAT-relevant bookings posted to a VAT account."""
    return postings.vat_lines(postings.signed_lines(_lines(spark, folder))).select(*postings.VAT_LINE_COLUMNS)


def unclassified_lines(spark: SparkSession, folder: str) -> DataFrame:
    """VAT-relevant lines in no class, which never reach the report."""
    return postings.unclassified_lines(postings.vat_relevant_lines(_lines(spark, folder)))


# The report and its parts.

def company_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting company with its own party id and delivery address."""
    return report.company_profile(_table(spark, folder, "company_header"), _table(spark, folder, "ledger_parties"))


def _report_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [_table(spark, folder, name) for name in ("journal_lines", "ledger_parties", "company_header", "vat_codes")]


def vat_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 42-column VAT report."""
    return report.vat_report(*_report_tables(spark, folder))


def stored_vat_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 42-column VAT report of a large ledger, its rows stored before equal ones are merged."""
    return report.stored_vat_report(*_report_tables(spark, folder))


def vat_report_by_period(spark: SparkSession, folder: str, period: int | None = None) -> DataFrame:
    """The VAT report per accounting period, of one period or of all."""
    return report.vat_report_by_period(
        _lines(spark, folder),
        _table(spark, folder, "ledger_parties"),
        _table(spark, folder, "company_header"),
        _table(spark, folder, "vat_codes"),
        period,
    )


def report_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The report's identifiers and rounded amounts per pairing."""
    return report.report_amounts(_lines(spark, folder))


def report_descriptive(spark: SparkSession, folder: str) -> DataFrame:
    """The report's journal, date, description and VAT-code columns per pairing."""
    return report.report_descriptive(_lines(spark, folder), _table(spark, folder, "vat_codes"))


def report_party_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The report's buyer, seller, payee and shipping columns per party."""
    return report.report_party_columns(
        _lines(spark, folder), _table(spark, folder, "ledger_parties"), _table(spark, folder, "company_header")
    )


def report_vat_vs_ledger_vat(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: VAT in the report, VAT carried by cost lines, VAT on VAT accounts."""
    return report.report_vat_vs_ledger_vat(stored_vat_report(spark, folder), _lines(spark, folder))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Report record ids on more than one row within a document type."""
    return checks.duplicate_records(report.vat_report_rows(*_report_tables(spark, folder)))


def ledger_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """The journal lines of a validated snapshot, exactly as stored."""
    return load_ledger(spark, folder).lines


# Reconciliation and checks.

def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger debit and credit totals against the declared control totals."""
    return checks.control_totals(_lines(spark, folder), _table(spark, folder, "declared_totals"))


def period_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Computed against declared totals per accounting period."""
    return checks.period_control_totals(_lines(spark, folder), _table(spark, folder, "declared_totals"))


def booking_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings that do not balance or hold lines without a valid side."""
    return checks.booking_balance_check(_lines(spark, folder))


def vat_account_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose line VAT differs from the VAT-account postings."""
    return checks.vat_account_reconciliation(_lines(spark, folder))


def gross_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose invoice total differs from base plus VAT lines."""
    return checks.gross_balance_check(_lines(spark, folder))


def bookings_without_gross(spark: SparkSession, folder: str) -> DataFrame:
    """VAT-relevant bookings without an invoice-total line."""
    return checks.bookings_without_gross(_lines(spark, folder))


def multi_vat_account_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings posting to more than one VAT account."""
    return checks.multi_vat_account_bookings(_lines(spark, folder))


def reused_booking_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Booking numbers used by more than one journal."""
    return checks.reused_booking_numbers(_lines(spark, folder))


def missing_vat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice bookings whose cost lines carry VAT without a VAT-account line."""
    return checks.missing_vat_lines(_lines(spark, folder))


def unknown_party_references(spark: SparkSession, folder: str) -> DataFrame:
    """Party ids on invoice totals without a party record."""
    return checks.unknown_party_references(_lines(spark, folder), _table(spark, folder, "ledger_parties"))


def party_type_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Parties on invoice totals whose type is neither customer nor supplier."""
    return checks.party_type_errors(_lines(spark, folder), _table(spark, folder, "ledger_parties"))


def unknown_vat_codes(spark: SparkSession, folder: str) -> DataFrame:
    """VAT codes on lines missing from the code list."""
    return checks.unknown_vat_codes(_lines(spark, folder), _table(spark, folder, "vat_codes"))


def unknown_ledger_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account codes on lines missing from the chart of accounts."""
    return checks.unknown_ledger_accounts(_lines(spark, folder), _table(spark, folder, "ledger_accounts"))


def vat_account_mapping_check(spark: SparkSession, folder: str) -> DataFrame:
    """VAT-account postings that the booking's VAT codes do not prescribe."""
    return checks.vat_account_mapping_check(_lines(spark, folder), _table(spark, folder, "vat_codes"))


def vat_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose VAT amount does not match amount times rate."""
    return checks.vat_rate_check(_lines(spark, folder))


def period_mismatch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose period disagrees with their posting month."""
    return checks.period_mismatch_lines(_lines(spark, folder))


def document_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings with a missing, later or stale document date."""
    return checks.document_date_anomalies(_lines(spark, folder))


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines stored more than once as identical rows."""
    return checks.exact_duplicate_lines(_lines(spark, folder))


def party_address_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Party ids described by more than one different record."""
    return checks.party_address_conflicts(_table(spark, folder, "ledger_parties"))


def parties_sharing_tax_id(spark: SparkSession, folder: str) -> DataFrame:
    """VAT numbers shared by several party ids."""
    return checks.parties_sharing_tax_id(_table(spark, folder, "ledger_parties"))


# Summaries.

def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Debit, credit and net movement per account and period."""
    return analytics.trial_balance(_lines(spark, folder), _table(spark, folder, "ledger_accounts"))


def vat_return_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Taxable base and VAT per period, journal type and VAT code."""
    return analytics.vat_return_summary(_lines(spark, folder), _table(spark, folder, "vat_codes"))


def vat_position_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Output, input and net payable VAT per period."""
    return analytics.vat_position_by_period(_lines(spark, folder))


def foreign_currency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-currency postings per currency and period with the implied rate."""
    return analytics.foreign_currency_summary(_lines(spark, folder))


def zero_rate_eu_sales_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-rated intra-EU sales per customer and period."""
    return analytics.zero_rate_eu_sales_by_party(_lines(spark, folder), _table(spark, folder, "ledger_parties"))


def zero_rate_eu_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Customers billed at the intra-EU zero rate without the evidence it needs."""
    return filings.zero_rate_eu_evidence(
        _lines(spark, folder), _table(spark, folder, "ledger_parties"), _table(spark, folder, "company_header")
    )


def double_booked_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase invoices booked more than once, with the VAT deducted for them."""
    return filings.double_booked_invoices(_lines(spark, folder))


def reverse_charge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reverse-charged purchase base and self-assessed VAT per period and supplier."""
    return analytics.reverse_charge_summary(_lines(spark, folder), _table(spark, folder, "vat_codes"))


def vat_return_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Base and VAT per period and VAT-return box."""
    return analytics.vat_return_boxes(_lines(spark, folder))


def top_parties_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest suppliers and customers by signed invoice totals."""
    return analytics.top_parties_by_turnover(_lines(spark, folder))


def benford_first_digit(spark: SparkSession, folder: str) -> DataFrame:
    """First-digit distribution of cost and revenue amounts against Benford's law."""
    return analytics.benford_first_digit(_lines(spark, folder))


def bookings_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, lines and debit volume per user or feed and journal."""
    return analytics.bookings_by_source(_lines(spark, folder))


def open_invoice_items(spark: SparkSession, folder: str) -> DataFrame:
    """Invoiced, paid and open amount per invoice document."""
    return analytics.open_invoice_items(_lines(spark, folder))


def vat_code_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts booked with more than one VAT code, with the dominant code."""
    return analytics.vat_code_consistency(_lines(spark, folder))


# Line quality.

def dedup_journal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct journal line."""
    return quality.dedup_journal_lines(_lines(spark, folder))


# Graphs, sketches and models.

def party_entity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Party ids grouped through shared VAT numbers or normalised names."""
    return graphs.party_entity_groups(_table(spark, folder, "ledger_parties"))


def document_reference_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Each document traced through its invoice references to its original document."""
    return graphs.document_reference_roots(_lines(spark, folder))


def approx_distinct_parties_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct parties per period."""
    return sketches.approx_distinct_parties_by_period(_lines(spark, folder))


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated amount percentiles of cost and revenue lines per journal type."""
    return sketches.approx_amount_percentiles(_lines(spark, folder))


def heavy_hitter_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Parties holding a large share of all ledger lines."""
    return sketches.heavy_hitter_parties(_lines(spark, folder))


def vat_code_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested VAT codes for uncoded cost and revenue lines; the held-out accuracy of
    the model and of the per-account baseline is written beside the run as a side output."""
    result = suggest.vat_code_suggestion(_lines(spark, folder))
    result.accuracy.write.mode("overwrite").parquet(os.path.join(work_folder(spark, "vat-code-suggestion"), "accuracy"))
    return result.scored


def booking_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A weighted score and the signals behind it for every booking."""
    return anomalies.booking_anomaly_scores(_lines(spark, folder), _table(spark, folder, "ledger_parties"))


# Questions of an audit.

def booking_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of booking numbers that the ledger lacks."""
    return audits.booking_number_gaps(_lines(spark, folder))


def audit_money_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A monetary-unit sample of cost and revenue lines."""
    return audits.audit_money_sample(_lines(spark, folder))


def vat_deduction_prorata(spark: SparkSession, folder: str) -> DataFrame:
    """Deductible input VAT per period of a company with exempt sales."""
    return audits.vat_deduction_prorata(_lines(spark, folder))
