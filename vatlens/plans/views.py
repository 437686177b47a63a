"""Exposing a snapshot and its report stages to Spark SQL as temporary views."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vatlens.operators import postings, report
from vatlens.rules import DEFAULT_RULES, LedgerRules
from vatlens.session import discard, materialized, stored
from vatlens.sources.snapshot import Ledger, load_ledger


def report_stages(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES, signed: DataFrame | None = None) -> dict[str, DataFrame]:
    """The snapshot's tables and every stage of the VAT report, by view name. The later stages
    start from ``signed``, the signed lines, if they are already at hand."""
    signed = postings.signed_lines(ledger.lines, rules) if signed is None else signed
    return {
        "journal_lines": ledger.lines,
        "ledger_parties": ledger.parties,
        "company_header": ledger.company,
        "vat_codes": ledger.vat_codes,
        "ledger_accounts": ledger.accounts,
        "declared_totals": ledger.declared_totals,
        "vat_relevant_lines": postings.vat_relevant_lines(ledger.lines, rules),
        "signed_lines": signed,
        "gross_totals": postings.gross_totals(signed, rules),
        "base_lines": postings.base_lines(signed, rules),
        "vat_lines": postings.vat_lines(signed, rules),
        "company_profile": report.company_profile(ledger.company, ledger.parties),
    }


# Short names under which analysts query the parts of a report, and the stage each shows.
SHORT_NAMES = {
    "cus": "ledger_parties", "vatc": "vat_codes", "gl": "ledger_accounts", "main": "signed_lines",
    "head": "company_profile", "xg": "gross_totals", "xa": "base_lines", "xv": "vat_lines",
}


def register_views(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES, signed: DataFrame | None = None) -> list[str]:
    """Register each table and stage as a temporary view, the main ones also under a short
    name, so analysts can query them with ``spark.sql``; returns the view names. The views are
    lazy: each query plans them afresh, so registering costs nothing until a view is used. For
    queries that combine several stages, see :func:`stored_views`."""
    stages = report_stages(ledger, rules, signed)
    stages |= {short: stages[name] for short, name in SHORT_NAMES.items()}
    for name, df in stages.items():
        df.createOrReplaceTempView(name)
    return list(stages)


@contextmanager
def stored_views(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES) -> Iterator[list[str]]:
    """The views of :func:`register_views` for the length of a ``with`` block. The signed lines, from
    which the invoice totals, cost lines and VAT lines all come, are stored once, in one folder per
    class of line; at the end of the block the stored lines and the views are dropped, so results
    must be written within it."""
    spark = ledger.lines.sparkSession
    signed, path = stored(postings.signed_lines(ledger.lines, rules), "signed-lines", partition_by="line_class")
    names = register_views(ledger, rules, signed)
    try:
        yield names
    finally:
        for name in names:
            spark.catalog.dropTempView(name)
        discard(spark, path)


# Costs, revenue and VAT by journal type, ledger group and the party's country. Every cost or
# revenue line counts once: its booking stands for the first party on its invoice totals.
SPEND_BY_LEDGER_GROUP = """
WITH chart AS (
    SELECT number, min_by(leadCode, accID) AS leadCode
    FROM (SELECT TRY_CAST(accID AS BIGINT) AS number, accID, leadCode FROM gl WHERE translate(accID, '0123456789', '') = '') AS numbered
    WHERE number IS NOT NULL GROUP BY number
),
party AS (SELECT nr, min(custSupID) AS custSupID FROM xg GROUP BY nr),
home AS (SELECT custSupID, min(custBillingCountry) AS country FROM cus GROUP BY custSupID)
SELECT xa.jrnTp, chart.leadCode, home.country, count(*) AS line_count,
       CAST(sum(xa.saldo) AS DECIMAL(38,2)) AS base_total, CAST(sum(xa.saldo_vat) AS DECIMAL(38,2)) AS vat_total
FROM xa
LEFT JOIN chart ON chart.number = xa.acct
LEFT JOIN party ON party.nr = xa.nr
LEFT JOIN home ON home.custSupID = party.custSupID
GROUP BY xa.jrnTp, chart.leadCode, home.country
"""


def spend_by_ledger_group(spark: SparkSession, folder: str) -> DataFrame:
    """Total costs, revenue and VAT per ledger group and party country of one snapshot."""
    with stored_views(load_ledger(spark, folder)):
        return materialized(spark.sql(SPEND_BY_LEDGER_GROUP), "spend")


# The same statement for DuckDB, with the views it reads built from the snapshot's tables.
SPEND_BY_LEDGER_GROUP_SQL = "WITH " + postings.SIGNED_LINES_CTE + f""",
gl AS (SELECT * FROM ledger_accounts), cus AS (SELECT * FROM ledger_parties),
xg AS (SELECT * FROM gross), xa AS (SELECT * FROM base)
SELECT * FROM ({SPEND_BY_LEDGER_GROUP}) AS spend
"""
