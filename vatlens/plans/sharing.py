"""Copies of a company snapshot that outsiders may see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatlens.schemas import TABLES
from vatlens.session import work_folder
from vatlens.sources.snapshot import read_table, table_path

# Columns whose values tell who the company and its partners are, by table.
PERSONAL = {
    "journal_lines": ["custSupID", "sourceID", "docRef", "invRef", "transDesc"],
    "ledger_parties": [
        "custSupID", "custSupName", "custBillingStreetname", "custBillingNumber", "custBillingCity", "custBillingPostalCode",
        "custTransStreetname", "custTransNumber", "custTransCity", "custTransPostalCode",
    ],
    "company_header": ["mainCompanyIdent", "mainCompanyName"],
}
# VAT numbers, of which the country stays readable.
TAX_NUMBERS = {"ledger_parties": ["custTaxRegIdent"], "company_header": ["mainTaxRegIdent"]}


def pseudonym(value: Column, secret: str) -> Column:
    """16 hexadecimal digits that stand for a value. Whoever lacks the secret can neither turn them
    back nor test a guess. Null stays null."""
    return F.substring(F.sha2(F.concat(F.lit(secret + ":"), value), 256), 1, 16)


def write_shareable_snapshot(spark: SparkSession, snapshot: str, target: str, secret: str) -> str:
    """Write the six tables of ``snapshot`` to ``target`` with personal values replaced by their
    pseudonyms. Equal values get equal pseudonyms in every table, so joins, the VAT report and the
    checks work as before. The secret isn't written to ``target``, but Spark's own event log may
    hold the plan with it. Returns ``target``."""
    for table in TABLES:
        rows = read_table(spark, snapshot, table)
        hidden = {c: pseudonym(F.col(c), secret) for c in PERSONAL.get(table, [])}
        hidden |= {c: F.concat(F.substring(c, 1, 2), pseudonym(F.col(c), secret)) for c in TAX_NUMBERS.get(table, [])}
        rows.withColumns(hidden).write.parquet(table_path(target, table))
    return target


def shareable_ledger_snapshot(spark: SparkSession, folder: str, secret: str = "demo-key") -> DataFrame:
    """The journal lines of a pseudonymised copy of the snapshot, as written."""
    return read_table(spark, write_shareable_snapshot(spark, folder, work_folder(spark, "shareable"), secret), "journal_lines")


# DuckDB statement of the journal lines of such a copy, for the secret 'demo-key'.
SHAREABLE_LINES_SQL = "SELECT * REPLACE (" + ", ".join(
    f"left(sha256('demo-key:' || {c}), 16) AS {c}" for c in PERSONAL["journal_lines"]
) + ") FROM journal_lines"
