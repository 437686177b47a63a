"""Summaries behind a VAT return and general audit screens over the ledger."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatlens.functions.accounts import account_number, is_trade
from vatlens.functions.amounts import side_sum
from vatlens.operators.postings import (
    SIGNED_LINES_CTE,
    base_lines,
    gross_totals,
    signed_lines,
    vat_lines,
)
from vatlens.rules import DEFAULT_RULES, LedgerRules

SUM = "decimal(38,2)"


def _total(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(SUM)


def trial_balance(lines: DataFrame, accounts: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Debit, credit and net movement per account number and period, all journals."""
    movements = lines.withColumn("account", account_number("accID")).groupBy("account", "periodNumber").agg(
        F.count(F.lit(1)).alias("line_count"),
        side_sum("amnt", rules.debit, zero=True).cast(SUM).alias("debit"),
        side_sum("amnt", rules.credit, zero=True).cast(SUM).alias("credit"),
    )
    chart = (
        accounts.select(account_number("accID").alias("account"), "accDesc")
        .filter(F.col("account").isNotNull())
        .groupBy("account")
        .agg(F.min("accDesc").alias("accDesc"))
    )
    return movements.join(chart, "account", "left").select(
        "account", "periodNumber", "accDesc", "line_count", "debit", "credit",
        (F.col("debit") - F.col("credit")).cast(SUM).alias("net"),
    )


def vat_return_summary(lines: DataFrame, vat_codes: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Taxable base and VAT per period, journal type and VAT code (NULL code is a group)."""
    return summarize_vat_return(base_lines(signed_lines(lines, rules), rules), vat_codes)


def summarize_vat_return(base: DataFrame, vat_codes: DataFrame) -> DataFrame:
    """The VAT return aggregation over already selected base lines."""
    sums = base.groupBy("periodNumber", "jrnTp", "vatID").agg(
        F.count(F.lit(1)).alias("line_count"), _total("saldo").alias("base_total"), _total("saldo_vat").alias("vat_total")
    )
    codes = vat_codes.select("vatID", "vatDesc")
    return sums.join(codes, "vatID", "left").select(
        "periodNumber", "jrnTp", "vatID", "vatDesc", "line_count", "base_total", "vat_total"
    )


def vat_position_by_period(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Output VAT, input VAT and net VAT payable per period, from VAT-account lines."""
    vat = vat_lines(signed_lines(lines, rules), rules)
    zero = F.lit(0)
    per_period = vat.groupBy("periodNumber").agg(
        F.coalesce(_total(F.when(F.col("jrnTp").isin(rules.sales, rules.memo), F.col("saldo"))), zero)
        .cast(SUM).alias("output_vat"),
        F.coalesce(_total(F.when(F.col("jrnTp") == rules.purchase, F.col("saldo"))), zero).cast(SUM).alias("input_vat"),
    )
    return per_period.withColumn("net_payable", (F.col("output_vat") - F.col("input_vat")).cast(SUM))


def foreign_currency_summary(lines: DataFrame) -> DataFrame:
    """Foreign-currency postings per currency and period with their implied exchange rate."""
    sums = lines.filter(F.col("curCode").isNotNull()).groupBy("curCode", "periodNumber").agg(
        F.count(F.lit(1)).alias("line_count"), _total("amnt").alias("amnt_total"), _total("curAmnt").alias("cur_total")
    )
    rate = F.when(F.col("amnt_total") != 0, F.col("cur_total").cast("double") / F.col("amnt_total").cast("double"))
    return sums.withColumn("implied_rate", rate)


def zero_rate_eu_sales_by_party(
    lines: DataFrame, parties: DataFrame, codes: Iterable[str] = ("EU0",), rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Zero-rated intra-EU sales per customer and period, with the customer's VAT numbers.

    Base lines are summed per booking and period first, then attributed to each
    party id on the booking's invoice totals."""
    signed = signed_lines(lines, rules)
    sales = base_lines(signed, rules).filter(
        F.col("jrnTp").isin(rules.sales, rules.memo) & F.col("vatID").isin(*list(codes))
    )
    per_booking = sales.groupBy("nr", "periodNumber").agg(
        F.count(F.lit(1)).alias("n"), F.sum("saldo").alias("s")
    )
    owners = gross_totals(signed, rules).filter(F.col("custSupID").isNotNull()).select("nr", "custSupID").distinct()
    per_party = per_booking.join(owners, "nr", "inner").groupBy("custSupID", "periodNumber").agg(
        F.sum("n").cast("bigint").alias("line_count"), _total("s").alias("base_total")
    )
    tax_ids = (
        parties.filter(F.col("custTaxRegIdent").isNotNull())
        .select("custSupID", "custTaxRegIdent")
        .distinct()
        .groupBy("custSupID")
        .agg(F.sort_array(F.collect_list("custTaxRegIdent")).alias("tax_ids"))
    )
    return per_party.join(tax_ids, "custSupID", "left").select(
        "custSupID", "periodNumber", "line_count", "base_total",
        F.coalesce("tax_ids", F.array().cast("array<string>")).alias("tax_ids"),
    )


def reverse_charge_summary(
    lines: DataFrame, vat_codes: DataFrame, codes: Iterable[str] = ("VR21",), rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Reverse-charged purchases per period and supplier: the taxable base and the VAT the
    buyer self-assesses on it (declared as output VAT and reclaimed as input VAT).

    Takes the purchase base lines with a reverse-charge code; each belongs to every
    distinct supplier id on its booking's invoice totals (NULL when none).
    self_assessed_vat sums, per line, saldo x vatPerc / 100 rounded half away from zero
    to cents; a line without a rate takes that of its code in ``vat_codes``."""
    signed = signed_lines(lines, rules)
    charged = base_lines(signed, rules).filter(
        (F.col("jrnTp") == rules.purchase) & F.col("vatID").isin(*list(codes))
    ).join(vat_codes.groupBy("vatID").agg(F.max("vatPerc").alias("code_rate")), "vatID", "left")
    line_vat = F.round(F.col("saldo") * F.coalesce("vatPerc", "code_rate", F.lit(0)) * F.lit(0.01).cast("decimal(3,2)"), 2)
    per_booking = charged.groupBy("nr", "periodNumber").agg(
        F.count(F.lit(1)).alias("n"), F.sum("saldo").alias("s"), F.sum(line_vat).alias("v")
    )
    suppliers = gross_totals(signed, rules).select("nr", "custSupID").distinct()
    return (
        per_booking.join(suppliers, "nr", "left")
        .groupBy("periodNumber", "custSupID")
        .agg(
            F.sum("n").cast("bigint").alias("line_count"),
            _total("s").alias("base_total"),
            _total("v").alias("self_assessed_vat"),
        )
    )


# Boxes of the periodic VAT return, by journal side and VAT code of the cost or
# revenue line: sales ('S' and 'M') and purchases ('P').
VAT_RETURN_BOXES = {
    ("sales", "H21"): "1a_high_rate_sales",
    ("sales", "H19"): "1a_high_rate_sales",
    ("sales", "L9"): "1b_low_rate_sales",
    ("sales", "L6"): "1b_low_rate_sales",
    ("sales", "N0"): "1e_zero_rate_or_exempt_sales",
    ("sales", "VX"): "1e_zero_rate_or_exempt_sales",
    ("sales", "EU0"): "3b_intra_eu_supplies",
    ("purchase", "VR21"): "2a_reverse_charge_purchases",
    ("purchase", "IM21"): "4a_imports_from_outside_eu",
    ("purchase", "EU0"): "4b_intra_eu_acquisitions",
    # Domestic purchases have no base box of their own; their VAT is in 5b.
    **{("purchase", code): "domestic_purchases" for code in ("H21", "H19", "L9", "L6", "N0", "VX")},
}


def vat_return_boxes(
    lines: DataFrame, boxes: dict[tuple[str, str], str] | None = None, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Base and VAT per period and VAT-return box. Sales and purchase base lines are
    mapped to boxes by their VAT code; every purchase line's VAT also counts towards
    '5b_input_vat'. Lines without a code or with one that maps to no box are in the box
    'unmapped', so the bases of all boxes add up to that of the cost lines."""
    mapping = boxes or VAT_RETURN_BOXES
    base = base_lines(signed_lines(lines, rules), rules)
    side = F.when(F.col("jrnTp").isin(rules.sales, rules.memo), F.lit("sales")).when(
        F.col("jrnTp") == rules.purchase, F.lit("purchase")
    )
    box = F.lit("unmapped")
    for (kind, code), name in mapping.items():
        box = F.when((F.col("side") == kind) & (F.col("vatID") == code), F.lit(name)).otherwise(box)
    coded = base.withColumn("side", side).withColumn("box", box)
    by_code = coded.select("periodNumber", "box", "saldo", "saldo_vat")
    input_vat = coded.filter(F.col("side") == "purchase").select(
        "periodNumber", F.lit("5b_input_vat").alias("box"), F.lit(0).cast("decimal(18,2)").alias("saldo"), "saldo_vat"
    )
    return (
        by_code.unionByName(input_vat)
        .groupBy("periodNumber", "box")
        .agg(F.count(F.lit(1)).alias("line_count"), _total("saldo").alias("base_total"), _total("saldo_vat").alias("vat_total"))
    )


def top_parties_by_turnover(lines: DataFrame, top: int = 10, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The largest suppliers and customers by signed invoice totals, ranked per journal type.

    The rank filter lets Spark keep only the top rows per partition before the
    window's shuffle (window group limit)."""
    gross = gross_totals(signed_lines(lines, rules), rules)
    per_party = (
        gross.filter(F.col("jrnTp").isin(*rules.invoice_journals) & F.col("custSupID").isNotNull())
        .groupBy("jrnTp", "custSupID")
        .agg(_total("saldo").alias("saldo_total"), F.count(F.lit(1)).alias("gross_lines"))
    )
    order = Window.partitionBy("jrnTp").orderBy(F.col("saldo_total").desc(), F.col("custSupID").asc())
    return (
        per_party.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .select("jrnTp", F.col("rank").cast("int").alias("rank"), "custSupID", "saldo_total", "gross_lines")
    )


def benford_first_digit(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """First significant digit of cost and revenue amounts against Benford's law, per journal type."""
    base = base_lines(signed_lines(lines, rules), rules).filter(F.col("amnt") != 0)
    digit = F.regexp_extract(F.abs("amnt").cast("string"), "[1-9]", 0).cast("int")
    counts = base.groupBy("jrnTp", digit.alias("digit")).agg(F.count(F.lit(1)).alias("line_count"))
    totals = counts.groupBy("jrnTp").agg(F.sum("line_count").alias("total"))
    grid = totals.select("jrnTp", "total", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("digit"))
    share = F.col("line_count") / F.col("total")
    expected = F.log10(1 + 1 / F.col("digit"))
    return (
        grid.join(counts, ["jrnTp", "digit"], "left")
        .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("bigint"))
        .select(
            "jrnTp", F.col("digit").cast("int").alias("digit"), "line_count",
            share.cast("double").alias("share"), expected.alias("expected"), (share - expected).alias("deviation"),
        )
    )


def bookings_by_source(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Bookings, lines and debit volume per entering user or feed and journal."""
    return lines.groupBy("sourceID", "jrnID").agg(
        F.count_distinct("nr").alias("bookings"),
        F.count(F.lit(1)).alias("line_count"),
        side_sum("amnt", rules.debit, zero=True).cast(SUM).alias("debit_total"),
    )


def open_invoice_items(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per invoice document: invoiced amount, payments referring to it and the amount still open.

    Exact repeated lines count once; the rows are filtered before they are made distinct."""
    trade = is_trade(account_number("accID"), rules)
    invoices = (
        lines.filter(F.col("jrnTp").isin(*rules.invoice_journals) & trade & F.col("docRef").isNotNull())
        .distinct()
        .groupBy("docRef")
        .agg(_total("amnt").alias("invoice_amount"), F.min("custSupID").alias("custSupID"))
    )
    payments = (
        lines.filter((F.col("jrnTp") == rules.bank) & trade & F.col("invRef").isNotNull())
        .distinct()
        .groupBy(F.col("invRef").alias("docRef"))
        .agg(_total("amnt").alias("paid"), F.count(F.lit(1)).alias("payment_count"))
    )
    joined = invoices.join(payments, "docRef", "left")
    paid = F.coalesce("paid", F.lit(0)).cast(SUM)
    return joined.select(
        "docRef", "custSupID", "invoice_amount", paid.alias("paid_amount"),
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        (F.col("invoice_amount") - paid).cast(SUM).alias("open_amount"),
    )


def vat_code_consistency(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Cost and revenue accounts booked with two or more VAT codes, with their dominant code."""
    coded = base_lines(signed_lines(lines, rules), rules).filter(F.col("vatID").isNotNull())
    per_code = coded.groupBy("accID", "vatID").agg(F.count(F.lit(1)).alias("n"))
    per_account = per_code.groupBy("accID").agg(
        F.sum("n").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("code_count"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("vatID").alias("code"))).alias("top"),
    )
    return per_account.filter(F.col("code_count") >= 2).select(
        "accID", "line_count", "code_count", F.col("top.code").alias("dominant_code"),
        ((-F.col("top.neg")) / F.col("line_count")).cast("double").alias("dominant_share"),
    )


__all__ = [
    "benford_first_digit",
    "bookings_by_source",
    "foreign_currency_summary",
    "open_invoice_items",
    "summarize_vat_return",
    "top_parties_by_turnover",
    "trial_balance",
    "vat_code_consistency",
    "vat_position_by_period",
    "vat_return_summary",
    "zero_rate_eu_sales_by_party",
]


# DuckDB statements of what the summaries above return, over tables registered
# under their snapshot names; used to test the Spark plans.

TRIAL_BALANCE_SQL = """
WITH l AS (
    SELECT *, CASE WHEN regexp_full_match(accID, '[0-9]+') THEN TRY_CAST(accID AS BIGINT) END AS account
    FROM journal_lines
), m AS (
    SELECT account, periodNumber, count(*) AS line_count,
           CAST(coalesce(sum(CASE WHEN amntTp = 'D' THEN amnt END), 0) AS DECIMAL(38,2)) AS debit,
           CAST(coalesce(sum(CASE WHEN amntTp = 'C' THEN amnt END), 0) AS DECIMAL(38,2)) AS credit
    FROM l GROUP BY account, periodNumber
), c AS (
    SELECT TRY_CAST(accID AS BIGINT) AS account, min(accDesc) AS accDesc FROM ledger_accounts
    WHERE regexp_full_match(accID, '[0-9]+') GROUP BY 1
)
SELECT m.account, periodNumber, accDesc, line_count, debit, credit, CAST(debit - credit AS DECIMAL(38,2)) AS net
FROM m LEFT JOIN c ON c.account = m.account
"""

VAT_RETURN_SUMMARY_SQL = "WITH " + SIGNED_LINES_CTE + """
SELECT periodNumber, jrnTp, b.vatID, c.vatDesc, count(*) AS line_count,
       CAST(sum(saldo) AS DECIMAL(38,2)) AS base_total, CAST(sum(saldo_vat) AS DECIMAL(38,2)) AS vat_total
FROM base b LEFT JOIN vat_codes c ON c.vatID = b.vatID
GROUP BY periodNumber, jrnTp, b.vatID, c.vatDesc
"""

VAT_POSITION_BY_PERIOD_SQL = "WITH " + SIGNED_LINES_CTE + """,
p AS (
    SELECT periodNumber,
           CAST(coalesce(sum(saldo) FILTER (WHERE jrnTp IN ('S', 'M')), 0) AS DECIMAL(38,2)) AS output_vat,
           CAST(coalesce(sum(saldo) FILTER (WHERE jrnTp = 'P'), 0) AS DECIMAL(38,2)) AS input_vat
    FROM vat GROUP BY periodNumber
)
SELECT *, CAST(output_vat - input_vat AS DECIMAL(38,2)) AS net_payable FROM p
"""

FOREIGN_CURRENCY_SUMMARY_SQL = """
WITH s AS (
    SELECT curCode, periodNumber, count(*) AS line_count, CAST(sum(amnt) AS DECIMAL(38,2)) AS amnt_total,
           CAST(sum(curAmnt) AS DECIMAL(38,2)) AS cur_total
    FROM journal_lines WHERE curCode IS NOT NULL GROUP BY curCode, periodNumber
)
SELECT *, CASE WHEN amnt_total <> 0 THEN CAST(cur_total AS DOUBLE) / CAST(amnt_total AS DOUBLE) END AS implied_rate
FROM s
"""

ZERO_RATE_EU_SALES_BY_PARTY_SQL = "WITH " + SIGNED_LINES_CTE + """,
owners AS (SELECT DISTINCT nr, custSupID FROM gross WHERE custSupID IS NOT NULL),
s AS (
    SELECT o.custSupID, b.periodNumber, count(*) AS line_count, CAST(sum(b.saldo) AS DECIMAL(38,2)) AS base_total
    FROM base b JOIN owners o ON o.nr = b.nr
    WHERE b.jrnTp IN ('S', 'M') AND b.vatID IN ('EU0')
    GROUP BY o.custSupID, b.periodNumber
)
SELECT s.*, coalesce((SELECT list_sort(list(DISTINCT custTaxRegIdent)) FROM ledger_parties p
                      WHERE p.custSupID = s.custSupID AND custTaxRegIdent IS NOT NULL), []::VARCHAR[]) AS tax_ids
FROM s
"""

TOP_PARTIES_BY_TURNOVER_SQL = "WITH " + SIGNED_LINES_CTE + """,
p AS (
    SELECT jrnTp, custSupID, CAST(sum(saldo) AS DECIMAL(38,2)) AS saldo_total, count(*) AS gross_lines
    FROM gross WHERE jrnTp IN ('P', 'S') AND custSupID IS NOT NULL GROUP BY jrnTp, custSupID
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY jrnTp ORDER BY saldo_total DESC, custSupID ASC) AS INTEGER) AS rank
    FROM p
)
SELECT jrnTp, rank, custSupID, saldo_total, gross_lines FROM r WHERE rank <= 10
"""

BENFORD_FIRST_DIGIT_SQL = "WITH " + SIGNED_LINES_CTE + """,
d AS (
    SELECT jrnTp, CAST(regexp_extract(CAST(abs(amnt) AS VARCHAR), '[1-9]') AS INTEGER) AS digit
    FROM base WHERE amnt <> 0
), t AS (SELECT jrnTp, count(*) AS total FROM d GROUP BY jrnTp),
g AS (SELECT jrnTp, total, CAST(x AS INTEGER) AS digit FROM t, range(1, 10) r(x)),
c AS (SELECT jrnTp, digit, count(*) AS n FROM d GROUP BY ALL)
SELECT g.jrnTp, g.digit, coalesce(c.n, 0) AS line_count, coalesce(c.n, 0) / g.total AS share,
       log10(1 + 1 / g.digit) AS expected, coalesce(c.n, 0) / g.total - log10(1 + 1 / g.digit) AS deviation
FROM g LEFT JOIN c ON c.jrnTp = g.jrnTp AND c.digit = g.digit
"""

BOOKINGS_BY_SOURCE_SQL = """
SELECT sourceID, jrnID, count(DISTINCT nr) AS bookings, count(*) AS line_count,
       CAST(coalesce(sum(CASE WHEN amntTp = 'D' THEN amnt END), 0) AS DECIMAL(38,2)) AS debit_total
FROM journal_lines GROUP BY sourceID, jrnID
"""

OPEN_INVOICE_ITEMS_SQL = """
WITH d AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(accID, '[0-9]+') THEN TRY_CAST(accID AS BIGINT) END
                       IN (16000, 16001, 36000, 36001, 38360) AS trade
    FROM journal_lines
), inv AS (
    SELECT docRef, CAST(sum(amnt) AS DECIMAL(38,2)) AS invoice_amount, min(custSupID) AS custSupID
    FROM d WHERE jrnTp IN ('P', 'S') AND trade AND docRef IS NOT NULL GROUP BY docRef
), pay AS (
    SELECT invRef, CAST(sum(amnt) AS DECIMAL(38,2)) AS paid, count(*) AS payment_count
    FROM d WHERE jrnTp = 'B' AND trade AND invRef IS NOT NULL GROUP BY invRef
)
SELECT docRef, custSupID, invoice_amount, CAST(coalesce(paid, 0) AS DECIMAL(38,2)) AS paid_amount,
       coalesce(payment_count, 0) AS payment_count,
       CAST(invoice_amount - coalesce(paid, 0) AS DECIMAL(38,2)) AS open_amount
FROM inv LEFT JOIN pay ON pay.invRef = inv.docRef
"""

VAT_CODE_CONSISTENCY_SQL = "WITH " + SIGNED_LINES_CTE + """,
c AS (SELECT accID, vatID, count(*) AS n FROM base WHERE vatID IS NOT NULL GROUP BY accID, vatID),
r AS (SELECT *, row_number() OVER (PARTITION BY accID ORDER BY n DESC, vatID ASC) AS k,
             sum(n) OVER (PARTITION BY accID) AS line_count, count(*) OVER (PARTITION BY accID) AS code_count FROM c)
SELECT accID, CAST(line_count AS BIGINT) AS line_count, code_count, vatID AS dominant_code,
       n / line_count AS dominant_share
FROM r WHERE k = 1 AND code_count >= 2
"""

REVERSE_CHARGE_SUMMARY_SQL = "WITH " + SIGNED_LINES_CTE + """,
charged AS (SELECT * FROM base WHERE jrnTp = 'P' AND vatID IN ('VR21')),
suppliers AS (SELECT DISTINCT nr, custSupID FROM gross)
SELECT c.periodNumber, s.custSupID, count(*) AS line_count, CAST(sum(c.saldo) AS DECIMAL(38,2)) AS base_total,
       CAST(sum(round(c.saldo * coalesce(c.vatPerc, r.vatPerc, 0) * 0.01, 2)) AS DECIMAL(38,2)) AS self_assessed_vat
FROM charged c LEFT JOIN suppliers s ON s.nr = c.nr
LEFT JOIN (SELECT vatID, max(vatPerc) AS vatPerc FROM vat_codes GROUP BY vatID) r ON r.vatID = c.vatID
GROUP BY c.periodNumber, s.custSupID
"""

VAT_RETURN_BOXES_SQL = "WITH " + SIGNED_LINES_CTE + """,
sided AS (
    SELECT *, CASE WHEN jrnTp IN ('S', 'M') THEN 'sales' WHEN jrnTp = 'P' THEN 'purchase' END AS side FROM base
),
boxed AS (
    SELECT periodNumber, saldo, saldo_vat, CASE
        WHEN side = 'sales' AND vatID IN ('H21', 'H19') THEN '1a_high_rate_sales'
        WHEN side = 'sales' AND vatID IN ('L9', 'L6') THEN '1b_low_rate_sales'
        WHEN side = 'sales' AND vatID IN ('N0', 'VX') THEN '1e_zero_rate_or_exempt_sales'
        WHEN side = 'sales' AND vatID = 'EU0' THEN '3b_intra_eu_supplies'
        WHEN side = 'purchase' AND vatID = 'VR21' THEN '2a_reverse_charge_purchases'
        WHEN side = 'purchase' AND vatID = 'IM21' THEN '4a_imports_from_outside_eu'
        WHEN side = 'purchase' AND vatID = 'EU0' THEN '4b_intra_eu_acquisitions'
        WHEN side = 'purchase' AND vatID IN ('H21', 'H19', 'L9', 'L6', 'N0', 'VX') THEN 'domestic_purchases'
        ELSE 'unmapped' END AS box
    FROM sided
),
all_boxes AS (
    SELECT periodNumber, box, saldo, saldo_vat FROM boxed
    UNION ALL
    SELECT periodNumber, '5b_input_vat', CAST(0 AS DECIMAL(18,2)), saldo_vat FROM sided WHERE side = 'purchase'
)
SELECT periodNumber, box, count(*) AS line_count, CAST(sum(saldo) AS DECIMAL(38,2)) AS base_total,
       CAST(sum(saldo_vat) AS DECIMAL(38,2)) AS vat_total
FROM all_boxes GROUP BY periodNumber, box
"""
