"""One VAT report for a group of companies, from a folder of company snapshots."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatlens.operators import checks, report
from vatlens.rules import DEFAULT_RULES, LedgerRules
from vatlens.sources import files
from vatlens.sources.snapshot import SnapshotError, load_ledger

# File names of a company's tables after the company's name.
EXPORT_NAMES = {
    "journal_lines": "transactionLines", "ledger_parties": "customerSupplier", "company_header": "company_header",
    "vat_codes": "vatCodes", "declared_totals": "transactions_total", "ledger_accounts": "generalLedger",
}

# Companies of a group may use one booking number in several journals.
GROUP_RULES = replace(DEFAULT_RULES, booking_key=("jrnID", "nr"))


@dataclass(frozen=True)
class GroupReport:
    """Report rows and control totals of all companies, each with its ``company``."""

    rows: DataFrame
    control_totals: DataFrame


def companies(spark: SparkSession, folder: str) -> list[str]:
    """Names of the companies with journal lines in ``folder``, each the part of a file or
    table name before ``transactionLines.parquet``."""
    ending = EXPORT_NAMES["journal_lines"] + ".parquet"
    names = files.list_files(spark, folder, ending) + [n for n in files.list_folders(spark, folder) if n.endswith(ending)]
    return sorted(n.removesuffix(ending) for n in names)


def group_vat_report(spark: SparkSession, folder: str, rules: LedgerRules = GROUP_RULES) -> GroupReport:
    """The VAT report of every company in ``folder``, each from its own tables alone.

    A folder without companies, a missing table, or a company header that isn't exactly one
    row raises ``SnapshotError``."""
    found = companies(spark, folder)
    if not found:
        raise SnapshotError(f"no company snapshots in {folder}")
    rows, totals = [], []
    for company in found:
        ledger = load_ledger(spark, folder, company, file_names=EXPORT_NAMES)
        name = F.lit(company).alias("company")
        own = report.stored_vat_report(ledger.lines, ledger.parties, ledger.company, ledger.vat_codes, rules)
        rows.append(own.select(name, "*"))
        totals.append(checks.control_totals(ledger.lines, ledger.declared_totals, rules).select(name, "*"))
    return GroupReport(reduce(DataFrame.unionByName, rows), reduce(DataFrame.unionByName, totals))


def publish_group_report(spark: SparkSession, folder: str, output: str, rules: LedgerRules = GROUP_RULES) -> DataFrame:
    """Store the group's control totals and report as the Parquet tables ``control_totals``
    and ``report`` under ``output``, and return the report."""
    group = group_vat_report(spark, folder, rules)
    group.control_totals.write.mode("overwrite").parquet(os.path.join(output, "control_totals"))
    stored = os.path.join(output, "report")
    group.rows.write.mode("overwrite").parquet(stored)
    return spark.read.parquet(stored)
