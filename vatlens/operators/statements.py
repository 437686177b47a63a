"""Reconciliation of supplier statements with the purchase ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatlens.operators.postings import GROSS, SIGNED_LINES_CTE, sign_lines
from vatlens.rules import DEFAULT_RULES, LedgerRules
from vatlens.schemas import LINE_COLUMNS

SUM = "decimal(38,2)"


def booked_invoices(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """(custSupID, docRef, saldo) of the purchase invoice totals that name supplier and
    reference; rows that the export repeats count once."""
    signed = sign_lines(lines.filter(F.col("jrnTp") == rules.purchase), rules)
    named = (F.col("custSupID") != "") & (F.col("docRef") != "")
    return signed.filter((F.col("line_class") == GROSS) & named).dropDuplicates(LINE_COLUMNS).select("custSupID", "docRef", "saldo")


def supplier_statement_check(lines: DataFrame, statements: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Invoices on which a supplier's statement and the purchase ledger disagree.

    ``statements`` has one row (supplier, invoice, amount) per stated amount. Amounts are added
    per supplier and invoice on both sides; ids and references match exactly. ``status`` is
    'not_booked' for an invoice that is only stated (an invoice to ask for, with VAT not yet
    deducted), 'not_stated' for one that is only booked, and 'amount_differs'. A stated amount
    without supplier or invoice can match nothing and counts as not booked.

    Both sides meet in one aggregation, which adds up a busy supplier's rows before the shuffle."""
    booked = booked_invoices(lines, rules).select("custSupID", "docRef", F.col("saldo").alias("booked"), F.lit(True).alias("in_ledger"))
    stated = statements.select(
        F.col("supplier").alias("custSupID"), F.col("invoice").alias("docRef"), F.col("amount").alias("stated"), F.lit(True).alias("on_statement")
    )
    met = booked.unionByName(stated, allowMissingColumns=True).groupBy("custSupID", "docRef").agg(
        F.sum("booked").cast(SUM).alias("booked_amount"), F.sum("stated").cast(SUM).alias("stated_amount"),
        F.max("in_ledger").alias("in_ledger"), F.max("on_statement").alias("on_statement"),
    )
    status = (
        F.when(F.col("in_ledger").isNull(), "not_booked")
        .when(F.col("on_statement").isNull(), "not_stated")
        .when(~F.col("booked_amount").eqNullSafe(F.col("stated_amount")), "amount_differs")
    )
    return met.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "custSupID", "docRef", "status", "booked_amount", "stated_amount"
    )


# DuckDB statements: the booked invoices, and the check against a table statements(supplier, invoice, amount).
BOOKED_INVOICES_SQL = f"""
WITH journal_lines AS (SELECT DISTINCT * FROM main.journal_lines), {SIGNED_LINES_CTE}
SELECT custSupID, docRef, sum(saldo) AS amount FROM gross
WHERE jrnTp = 'P' AND custSupID <> '' AND docRef <> '' GROUP BY ALL
"""

SUPPLIER_STATEMENT_CHECK_SQL = f"""
WITH booked AS ({BOOKED_INVOICES_SQL}),
stated AS (SELECT supplier, invoice, sum(amount) AS amount FROM statements GROUP BY ALL)
SELECT coalesce(custSupID, supplier) AS custSupID, coalesce(docRef, invoice) AS docRef,
       CASE WHEN b.docRef IS NULL THEN 'not_booked' WHEN s.invoice IS NULL THEN 'not_stated' ELSE 'amount_differs' END AS status,
       b.amount AS booked_amount, s.amount AS stated_amount
FROM booked b FULL JOIN stated s ON custSupID = supplier AND docRef = invoice
WHERE b.amount IS DISTINCT FROM s.amount
"""
