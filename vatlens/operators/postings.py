"""Selecting, signing and classifying the ledger lines a VAT report works on.

The chain is: all purchase and sales lines plus every line of a memo booking
that carries a VAT code (:func:`vat_relevant_lines`), signed in local, VAT and
foreign currency (:func:`signed_lines`), then split by account into invoice
totals (:func:`gross_totals`), cost/revenue lines (:func:`base_lines`) and
VAT-account lines (:func:`vat_lines`). Everything is a lazy DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatlens.functions.accounts import account_number, is_base_account, is_trade, is_vat_account
from vatlens.functions.amounts import saldo, saldo_fx, saldo_vat, saldo_vat_fx
from vatlens.rules import DEFAULT_RULES, LedgerRules
from vatlens.schemas import LINE_COLUMNS, MONEY

# Line classes: invoice totals, cost/revenue/balance lines, VAT-account lines, none.
GROSS, BASE, VAT, UNCLASSIFIED = "gross", "base", "vat", "none"

# Column names of the signed amounts added by signed_lines.
SIGNED_AMOUNTS = ["saldo", "saldo_vat", "saldo_fx", "saldo_vat_fx"]

# Published projection of signed lines.
SIGNED_LINE_COLUMNS = [
    "transNr", "nr", "jrnTp", "accID", "amntTp", "amnt", "vatAmnt", "curAmnt",
    "saldo", "saldo_vat", "saldo_fx", "saldo_vat_fx",
]

# Keys that merge the split totals of one memo booking.
MEMO_MERGE_KEYS = [
    "desc", "jrnID", "jrnTp", "nr", "periodNumber", "sourceID", "trDt", "accID",
    "custSupID", "effDate", "vatAmntTp", "vatID", "vatPerc", "curCode",
]

GROSS_COLUMNS = [
    "nr", "jrnTp", "jrnID", "desc", "periodNumber", "sourceID", "trDt", "effDate", "accID",
    "custSupID", "curCode", "transNr", "transDesc", "docRef", "invRef", "amnt", "saldo", "saldo_fx",
]

BASE_COLUMNS = [
    "nr", "transNr", "jrnTp", "accID", "transDesc", "vatID", "vatPerc", "saldo", "saldo_vat", "saldo_vat_fx",
]

VAT_LINE_COLUMNS = ["nr", "transNr", "jrnTp", "accID", "saldo"]


def vat_memo_bookings(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Distinct bookings of memo lines that carry a VAT code (an empty code counts)."""
    return (
        lines.filter((F.col("jrnTp") == rules.memo) & F.col("vatID").isNotNull())
        .select(*rules.booking_key)
        .distinct()
    )


def vat_relevant_lines(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Purchase and sales lines, plus all lines of memo bookings that carry VAT.

    Journal types compare exactly as stored. The memo selection is a left semi
    join on the booking, which AQE can split when one booking is hot."""
    invoices = lines.filter(F.col("jrnTp").isin(*rules.invoice_journals))
    memos = lines.filter(F.col("jrnTp") == rules.memo).join(
        vat_memo_bookings(lines, rules), list(rules.booking_key), "left_semi"
    )
    return invoices.unionByName(memos.select(*lines.columns))


def fill_amounts(lines: DataFrame) -> DataFrame:
    """Read a missing VAT or foreign-currency amount as 0; ``amnt`` is left as is."""
    zero = F.lit(0).cast(MONEY)
    return lines.withColumns(
        {"vatAmnt": F.coalesce("vatAmnt", zero), "curAmnt": F.coalesce("curAmnt", zero)}
    )


def line_class(acct, rules: LedgerRules = DEFAULT_RULES):
    """'gross' (trade account), 'vat' (VAT account), 'base' (cost, revenue or balance
    account) or 'none' (gap account, missing or malformed account)."""
    return (
        F.when(is_trade(acct, rules), F.lit(GROSS))
        .when(is_vat_account(acct, rules), F.lit(VAT))
        .when(is_base_account(acct, rules), F.lit(BASE))
        .otherwise(F.lit(UNCLASSIFIED))
    )


def sign_lines(relevant: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Add ``acct`` (the account as a number), its ``line_class`` and the four signed
    amounts to lines."""
    filled = (
        fill_amounts(relevant)
        .withColumn("acct", account_number("accID"))
        .withColumn("line_class", line_class(F.col("acct"), rules))
    )
    with_saldo = filled.withColumn("saldo", saldo(F.col("acct"), rules))
    signed = with_saldo.withColumns(
        {"saldo_vat": saldo_vat(F.col("saldo"), rules), "saldo_fx": saldo_fx(F.col("saldo"))}
    )
    return signed.withColumn(
        "saldo_vat_fx", saldo_vat_fx(F.col("saldo_vat"), F.col("saldo_fx"), F.col("saldo"))
    )


def signed_lines(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Every VAT-relevant line with its signed amounts, all columns kept."""
    return sign_lines(vat_relevant_lines(lines, rules), rules)


def gross_totals(signed: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Invoice-total lines: purchase and sales lines on a trade account one by one, and
    the split totals of each memo booking merged into one line."""
    trade = signed.filter(F.col("line_class") == GROSS)
    invoices = trade.filter(F.col("jrnTp").isin(*rules.invoice_journals)).select(
        *[F.col(c).cast("decimal(28,2)").alias(c) if c in ("amnt", "saldo", "saldo_fx") else F.col(c) for c in GROSS_COLUMNS]
    )
    merged = (
        trade.filter(F.col("jrnTp") == rules.memo)
        .groupBy(*MEMO_MERGE_KEYS)
        .agg(
            F.sum("amnt").alias("amnt"),
            F.sum("saldo").alias("saldo"),
            F.sum("saldo_fx").alias("saldo_fx"),
            F.max("transNr").alias("transNr"),
            F.max("transDesc").alias("transDesc"),
            F.max("docRef").alias("docRef"),
            F.max("invRef").alias("invRef"),
        )
        .select(*GROSS_COLUMNS)
    )
    return invoices.unionByName(merged)


def base_lines(signed: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Cost, revenue and balance lines, which carry the VAT code and VAT amount.

    Account 14999 and missing or malformed accounts belong to no class."""
    return signed.filter(F.col("line_class") == BASE)


def vat_lines(signed: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Lines posted to a VAT account."""
    return signed.filter(F.col("line_class") == VAT)


def unclassified_lines(relevant: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """VAT-relevant lines in no class, with the reason they never reach the report."""
    acct = account_number("accID")
    reason = (
        F.when(F.col("accID").isNull(), "missing_account")
        .when(acct.isNull(), "malformed_account")
        .when(acct == rules.base_below, "account_gap")
    )
    return (
        relevant.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("nr", "transNr", "jrnTp", "accID", "amnt", "reason")
    )


__all__ = [
    "BASE_COLUMNS",
    "GROSS_COLUMNS",
    "LINE_COLUMNS",
    "SIGNED_LINE_COLUMNS",
    "VAT_LINE_COLUMNS",
    "base_lines",
    "fill_amounts",
    "gross_totals",
    "sign_lines",
    "signed_lines",
    "unclassified_lines",
    "vat_lines",
    "vat_memo_bookings",
    "vat_relevant_lines",
]


# DuckDB statements of what the operators above return, over tables registered
# under their snapshot names; used to test the Spark plans.

TRADE_ACCOUNTS_SQL = "(16000, 16001, 36000, 36001, 38360)"

SIGNED_LINES_CTE = """
relevant AS (
    SELECT * FROM journal_lines WHERE jrnTp IN ('P', 'S')
    UNION ALL
    SELECT * FROM journal_lines
    WHERE jrnTp = 'M' AND nr IN (SELECT nr FROM journal_lines WHERE jrnTp = 'M' AND vatID IS NOT NULL)
),
numbered AS (
    SELECT * REPLACE (CAST(coalesce(vatAmnt, 0) AS DECIMAL(18,2)) AS vatAmnt,
                      CAST(coalesce(curAmnt, 0) AS DECIMAL(18,2)) AS curAmnt),
           CASE WHEN regexp_full_match(accID, '[0-9]+') THEN TRY_CAST(accID AS BIGINT) END AS acct
    FROM relevant
),
with_saldo AS (
    SELECT *, CAST(CASE
        WHEN acct IS NULL THEN 0
        WHEN jrnTp = 'P' AND acct IN TRADE AND amntTp = 'C' THEN amnt
        WHEN jrnTp = 'P' AND acct IN TRADE AND amntTp = 'D' THEN -amnt
        WHEN jrnTp = 'P' AND acct NOT IN TRADE AND amntTp = 'D' THEN amnt
        WHEN jrnTp = 'P' AND acct NOT IN TRADE AND amntTp = 'C' THEN -amnt
        WHEN jrnTp IN ('S', 'M') AND acct IN TRADE AND amntTp = 'D' THEN amnt
        WHEN jrnTp IN ('S', 'M') AND acct IN TRADE AND amntTp = 'C' THEN -amnt
        WHEN jrnTp IN ('S', 'M') AND acct NOT IN TRADE AND amntTp = 'C' THEN amnt
        WHEN jrnTp IN ('S', 'M') AND acct NOT IN TRADE AND amntTp = 'D' THEN -amnt
        ELSE 0 END AS DECIMAL(18,2)) AS saldo
    FROM numbered
),
with_vat AS (
    SELECT *,
        CAST(CASE WHEN vatAmntTp IN ('D', 'C') THEN (CASE WHEN saldo <= 0 THEN -vatAmnt ELSE vatAmnt END)
                  ELSE 0 END AS DECIMAL(18,2)) AS saldo_vat,
        CAST(CASE WHEN saldo <= 0 THEN -curAmnt ELSE curAmnt END AS DECIMAL(18,2)) AS saldo_fx
    FROM with_saldo
),
signed AS (
    SELECT *, CASE WHEN saldo <> 0
                   THEN CAST(saldo_vat AS DOUBLE) * abs(CAST(saldo_fx AS DOUBLE) / CAST(saldo AS DOUBLE)) END AS saldo_vat_fx
    FROM with_vat
),
gross AS (
    SELECT nr, jrnTp, jrnID, "desc", periodNumber, sourceID, trDt, effDate, accID, custSupID, curCode,
           transNr, transDesc, docRef, invRef, CAST(amnt AS DECIMAL(28,2)) AS amnt,
           CAST(saldo AS DECIMAL(28,2)) AS saldo, CAST(saldo_fx AS DECIMAL(28,2)) AS saldo_fx
    FROM signed WHERE acct IN TRADE AND jrnTp IN ('P', 'S')
    UNION ALL
    SELECT nr, jrnTp, jrnID, "desc", periodNumber, sourceID, trDt, effDate, accID, custSupID, curCode,
           max(transNr), max(transDesc), max(docRef), max(invRef), CAST(sum(amnt) AS DECIMAL(28,2)),
           CAST(sum(saldo) AS DECIMAL(28,2)), CAST(sum(saldo_fx) AS DECIMAL(28,2))
    FROM signed WHERE acct IN TRADE AND jrnTp = 'M'
    GROUP BY "desc", jrnID, jrnTp, nr, periodNumber, sourceID, trDt, accID, custSupID, effDate,
             vatAmntTp, vatID, vatPerc, curCode
),
base AS (SELECT * FROM signed WHERE acct < 14999 OR (acct > 15999 AND acct NOT IN TRADE)),
vat AS (SELECT * FROM signed WHERE acct BETWEEN 15000 AND 15999)
""".replace("TRADE", TRADE_ACCOUNTS_SQL)

VAT_MEMO_BOOKINGS_SQL = "SELECT DISTINCT nr FROM journal_lines WHERE jrnTp = 'M' AND vatID IS NOT NULL"

VAT_RELEVANT_LINES_SQL = "WITH " + SIGNED_LINES_CTE + " SELECT * FROM relevant"

SIGNED_LINES_SQL = "WITH " + SIGNED_LINES_CTE + " SELECT " + ", ".join(SIGNED_LINE_COLUMNS) + " FROM signed"

GROSS_TOTALS_SQL = "WITH " + SIGNED_LINES_CTE + " SELECT * FROM gross"

BASE_LINES_SQL = "WITH " + SIGNED_LINES_CTE + " SELECT " + ", ".join(BASE_COLUMNS) + " FROM base"

VAT_LINES_SQL = "WITH " + SIGNED_LINES_CTE + " SELECT " + ", ".join(VAT_LINE_COLUMNS) + " FROM vat"

UNCLASSIFIED_LINES_SQL = "WITH " + SIGNED_LINES_CTE + """
SELECT nr, transNr, jrnTp, accID, amnt,
       CASE WHEN accID IS NULL THEN 'missing_account'
            WHEN NOT regexp_full_match(accID, '[0-9]+') THEN 'malformed_account'
            ELSE 'account_gap' END AS reason
FROM relevant
WHERE accID IS NULL OR NOT regexp_full_match(accID, '[0-9]+') OR TRY_CAST(accID AS BIGINT) = 14999
"""
