"""All ledger checks in one job, run before a VAT return is filed."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from vatlens.plans import file_jobs, ledger_jobs
from vatlens.session import work_folder

CHECKS = [
    ledger_jobs.bookings_without_gross, ledger_jobs.booking_balance_check, ledger_jobs.document_date_anomalies,
    ledger_jobs.exact_duplicate_lines, ledger_jobs.gross_balance_check, file_jobs.ledger_line_validation,
    ledger_jobs.missing_vat_lines, ledger_jobs.multi_vat_account_bookings, ledger_jobs.parties_sharing_tax_id,
    ledger_jobs.party_address_conflicts, ledger_jobs.party_type_errors, ledger_jobs.period_mismatch_lines,
    ledger_jobs.reused_booking_numbers, ledger_jobs.unclassified_lines, ledger_jobs.unknown_ledger_accounts,
    ledger_jobs.unknown_party_references, ledger_jobs.unknown_vat_codes, ledger_jobs.vat_account_mapping_check,
    ledger_jobs.vat_account_reconciliation, ledger_jobs.vat_code_consistency, ledger_jobs.vat_rate_check,
]


def run_checks(spark: SparkSession, snapshot: str, evidence: str, at_once: int = 4) -> DataFrame:
    """Run every check on the snapshot and store its findings as the Parquet table
    ``<evidence>/<check name>``, ``at_once`` checks side by side. Returns ``check_name,
    findings``: the number of stored rows, 0 for a check that finds nothing."""

    def findings(check) -> tuple[str, int]:
        table = os.path.join(evidence, check.__name__)
        check(spark, snapshot).write.mode("overwrite").parquet(table)
        return check.__name__, spark.read.parquet(table).count()

    with ThreadPoolExecutor(at_once) as pool:
        counts = list(pool.map(findings, CHECKS))
    return spark.createDataFrame(counts, "check_name string, findings bigint")


def pre_filing_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Number of findings of every ledger check; the findings themselves are kept in a new
    folder of the shared checkpoint folder."""
    return run_checks(spark, folder, work_folder(spark, "filing-checks"))
