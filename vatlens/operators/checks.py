"""Reconciliation and data-quality checks on a ledger snapshot.

Each check returns only the rows that need attention. Checks over bookings are
written as one union of tagged line sets followed by a single aggregation on
the booking number, so every check costs one shuffle with map-side partial
aggregation, and a hot booking never sits in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatlens.functions.accounts import account_number, is_trade, whole_number
from vatlens.functions.amounts import round_half_away, side_sum
from vatlens.functions.rows import row_code
from vatlens.operators.postings import (
    BASE,
    GROSS,
    SIGNED_LINES_CTE,
    VAT,
    base_lines,
    gross_totals,
    signed_lines,
    vat_lines,
    sign_lines,
)
from vatlens.rules import DEFAULT_RULES, LedgerRules
from vatlens.schemas import LINE_COLUMNS

SUM = "decimal(38,2)"


def _dec(c: Column | str, type_name: str = SUM) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(type_name)


def control_totals(lines: DataFrame, declared: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Debit and credit totals of all lines against the export's declared totals; one row."""
    declared_debit = declared.select(_dec(F.sum("totalDebit"))).scalar()
    declared_credit = declared.select(_dec(F.sum("totalCredit"))).scalar()
    totals = lines.agg(
        _dec(side_sum("amnt", rules.debit)).alias("debit_total"),
        _dec(side_sum("amnt", rules.credit)).alias("credit_total"),
    )
    return totals.select(
        "debit_total",
        "credit_total",
        declared_debit.alias("declared_debit"),
        declared_credit.alias("declared_credit"),
    ).select(
        "*",
        _dec(F.col("debit_total") - F.col("declared_debit")).alias("debit_diff"),
        _dec(F.col("credit_total") - F.col("declared_credit")).alias("credit_diff"),
        (F.col("debit_total") == F.col("credit_total")).alias("balanced"),
    )


def period_control_totals(lines: DataFrame, declared: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Computed against declared line counts and totals per accounting period."""
    computed = lines.groupBy("periodNumber").agg(
        F.count(F.lit(1)).alias("line_count"),
        _dec(side_sum("amnt", rules.debit, zero=True)).alias("debit_total"),
        _dec(side_sum("amnt", rules.credit, zero=True)).alias("credit_total"),
    )
    stated = declared.groupBy("periodNumber").agg(
        F.sum("linesCount").cast("bigint").alias("declared_lines"),
        _dec(F.sum("totalDebit")).alias("declared_debit"),
        _dec(F.sum("totalCredit")).alias("declared_credit"),
    )
    return computed.join(stated, "periodNumber", "full").select(
        "periodNumber", "line_count", "debit_total", "credit_total", "declared_lines", "declared_debit",
        "declared_credit",
        _dec(F.col("debit_total") - F.col("declared_debit")).alias("debit_diff"),
        _dec(F.col("credit_total") - F.col("declared_credit")).alias("credit_diff"),
        (F.col("line_count") - F.col("declared_lines")).alias("lines_diff"),
    )


def booking_balance_check(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Bookings whose debit and credit differ or that hold lines without a valid side."""
    unsided = ~F.coalesce(F.col("amntTp").isin(rules.debit, rules.credit), F.lit(False))
    per_booking = lines.groupBy("nr").agg(
        F.count(F.lit(1)).alias("line_count"),
        _dec(side_sum("amnt", rules.debit, zero=True)).alias("debit"),
        _dec(side_sum("amnt", rules.credit, zero=True)).alias("credit"),
        F.sum(F.when(unsided, 1).otherwise(0)).cast("bigint").alias("unsided_lines"),
    )
    return per_booking.filter((F.col("debit") != F.col("credit")) | (F.col("unsided_lines") > 0)).select(
        "nr", "line_count", "debit", "credit", _dec(F.col("debit") - F.col("credit")).alias("difference"),
        "unsided_lines",
    )


def _per_booking(lines: DataFrame, rules: LedgerRules, **values: Column) -> DataFrame:
    """``nr`` and the sum of each value over the booking's VAT-relevant lines, in one pass.

    A value is null on lines that don't take part. Memo lines count when any memo line of
    the booking carries a VAT code, which is known once the booking's lines have met, so
    they are summed apart and added then."""
    signed = sign_lines(lines.filter(F.col("jrnTp").isin(*rules.invoice_journals, rules.memo)), rules)
    memo = F.col("jrnTp") == rules.memo
    sums = [
        F.sum(F.when(which, value)).alias(prefix + name)
        for name, value in values.items() for prefix, which in (("", ~memo), ("memo_", memo))
    ]
    met = signed.groupBy("nr").agg(F.max(memo & F.col("vatID").isNotNull() & F.col("nr").isNotNull()).alias("coded"), *sums)
    return met.select("nr", *[
        F.when(F.col("coded"), F.coalesce(F.col(n) + F.col("memo_" + n), n, "memo_" + n)).otherwise(F.col(n)).alias(n) for n in values
    ])


def _on(of: str, value, *others: str) -> Column:
    """``value`` on lines of class ``of``, 0 on lines of the other classes, null elsewhere."""
    return F.when(F.col("line_class") == of, value).when(F.col("line_class").isin(*others), 0)


def vat_account_reconciliation(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per booking: VAT on cost/revenue lines against the amounts posted to VAT accounts."""
    sums = _per_booking(lines, rules, line_vat=_on(BASE, F.col("saldo_vat"), VAT), booked_vat=_on(VAT, F.col("saldo"), BASE))
    return sums.filter(F.col("line_vat") != F.col("booked_vat")).select(
        "nr", _dec(F.col("line_vat")).alias("line_vat"), _dec(F.col("booked_vat")).alias("booked_vat"),
        _dec(F.col("line_vat") - F.col("booked_vat")).alias("difference"),
    )


def gross_balance_check(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per booking: invoice total against its cost/revenue lines plus its VAT-account lines."""
    s = F.col("saldo")
    sums = _per_booking(lines, rules, gross=_on(GROSS, s, BASE, VAT), base=_on(BASE, s, GROSS, VAT), vat=_on(VAT, s, GROSS, BASE))
    difference = F.col("gross") - F.col("base") - F.col("vat")
    return sums.filter(difference != 0).select(
        "nr", *[_dec(F.col(c)).alias(c) for c in ("gross", "base", "vat")], _dec(difference).alias("difference")
    )


def bookings_without_gross(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Bookings with cost or VAT lines but no invoice total, which vanish from the report."""
    sums = _per_booking(
        lines, rules, gross_count=_on(GROSS, 1, BASE, VAT), base_line_count=_on(BASE, 1, GROSS, VAT),
        vat_line_count=_on(VAT, 1, GROSS, BASE), base_saldo=_on(BASE, F.col("saldo"), GROSS, VAT),
    )
    return sums.filter(F.col("gross_count") == 0).select(
        "nr", F.col("base_line_count").cast("bigint").alias("base_line_count"),
        F.col("vat_line_count").cast("bigint").alias("vat_line_count"), F.col("base_saldo").cast("decimal(28,2)").alias("base_saldo"),
    )


def multi_vat_account_bookings(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Bookings posting to two or more VAT accounts (compared as stored), found in one pass."""
    signed = sign_lines(lines.filter(F.col("jrnTp").isin(*rules.report_journals)), rules)
    memo, account = F.col("jrnTp") == rules.memo, F.when(F.col("line_class") == VAT, F.col("accID"))
    is_base = F.when(F.col("line_class") == BASE, 1)
    met = signed.filter(F.col("nr").isNotNull()).groupBy("nr").agg(
        F.max(memo & F.col("vatID").isNotNull()).alias("coded"),
        F.collect_set(F.when(~memo, account)).alias("accounts"), F.collect_set(account).alias("all_accounts"),
        F.count(F.when(~memo, is_base)).alias("costs"), F.count(is_base).alias("all_costs"),
    )
    return met.select(
        "nr", F.sort_array(F.when(F.col("coded"), F.col("all_accounts")).otherwise(F.col("accounts"))).alias("vat_accounts"),
        F.when(F.col("coded"), F.col("all_costs")).otherwise(F.col("costs")).alias("base_line_count"),
    ).filter(F.size("vat_accounts") >= 2)


def reused_booking_numbers(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Booking numbers used by two or more journals."""
    trade = F.coalesce(is_trade(account_number("accID"), rules), F.lit(False))
    per_nr = lines.groupBy("nr").agg(
        F.sort_array(F.collect_set("jrnID")).alias("journals"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.when(trade, 1).otherwise(0)).cast("bigint").alias("gross_line_count"),
    )
    return per_nr.filter(F.size("journals") >= 2)


def missing_vat_lines(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Purchase and sales bookings whose cost lines carry VAT but that post no VAT-account line."""
    carries = (F.col("jrnTp").isin(*rules.invoice_journals) & (F.col("saldo_vat") != 0)).cast("int")
    sums = _per_booking(lines, rules, carrying=_on(BASE, carries, VAT), posted=_on(VAT, 1, BASE), base_vat=_on(BASE, F.col("saldo_vat"), VAT))
    return sums.filter((F.col("carrying") > 0) & (F.col("posted") == 0)).select("nr", F.col("base_vat").cast("decimal(28,2)").alias("base_vat"))


def _gross(lines: DataFrame, rules: LedgerRules) -> DataFrame:
    return gross_totals(signed_lines(lines, rules), rules)


def unknown_party_references(lines: DataFrame, parties: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Party ids on invoice totals that no party record describes (NULL included)."""
    per_party = _gross(lines, rules).groupBy("custSupID", "jrnTp").agg(
        F.count(F.lit(1)).alias("gross_lines"), _dec(F.sum("saldo")).alias("saldo_total")
    )
    known = parties.select("custSupID").distinct()
    return per_party.join(known, "custSupID", "left_anti")


def party_type_errors(lines: DataFrame, parties: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Parties on invoice totals whose type is neither 'C' nor 'S' exactly.

    The gross lines are counted per party id before the join, so a hot party
    never meets the party table as raw rows."""
    per_party = _gross(lines, rules).groupBy("custSupID").agg(F.count(F.lit(1)).alias("n"))
    bad = parties.filter(~F.coalesce(F.col("custSupTp").isin("C", "S"), F.lit(False))).select("custSupID", "custSupTp")
    return (
        per_party.join(bad, "custSupID", "inner")
        .groupBy("custSupID", "custSupTp")
        .agg(F.sum("n").cast("bigint").alias("gross_lines"))
    )


def unknown_vat_codes(lines: DataFrame, vat_codes: DataFrame) -> DataFrame:
    """VAT codes used on lines that the code list lacks ('' is a value)."""
    per_code = lines.filter(F.col("vatID").isNotNull()).groupBy("vatID").agg(
        F.count(F.lit(1)).alias("line_count"),
        _dec(F.sum("amnt")).alias("amnt_total"),
        _dec(F.sum("vatAmnt")).alias("vat_total"),
    )
    return per_code.join(vat_codes.select("vatID"), "vatID", "left_anti")


def unknown_ledger_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account codes on lines that the chart of accounts lacks (as stored), with whether
    the code matches a chart account as a number."""
    per_code = lines.filter(F.col("accID").isNotNull()).groupBy("accID").agg(F.count(F.lit(1)).alias("line_count"))
    chart = accounts.select("accID")
    unknown = per_code.join(chart, "accID", "left_anti")
    numbers = accounts.select(whole_number("accID").alias("number")).filter(F.col("number").isNotNull()).distinct()
    return (
        unknown.withColumn("number", whole_number("accID"))
        .join(numbers.withColumn("numeric_match", F.lit(True)), "number", "left")
        .select("accID", "line_count", F.coalesce("numeric_match", F.lit(False)).alias("numeric_match"))
    )


def vat_account_mapping_check(lines: DataFrame, vat_codes: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """VAT-account lines whose account is none of those the booking's VAT codes prescribe."""
    signed = signed_lines(lines, rules)
    codes = vat_codes.select("vatID", "vatToPayAccID", "vatToClaimAccID")
    prescribed_account = F.when(F.col("jrnTp") == rules.purchase, F.col("vatToClaimAccID")).when(
        F.col("jrnTp").isin(rules.sales, rules.memo), F.col("vatToPayAccID")
    )
    prescribed = (
        base_lines(signed, rules).filter(F.col("vatID").isNotNull()).select("nr", "jrnTp", "vatID")
        .join(codes, "vatID", "inner")
        .select("nr", prescribed_account.alias("account"))
        .filter(F.col("account").isNotNull())
        .distinct()
        .groupBy("nr")
        .agg(F.sort_array(F.collect_list("account")).alias("prescribed"))
    )
    posted = vat_lines(signed, rules).select("nr", "transNr", "jrnTp", "accID")
    joined = posted.join(prescribed, "nr", "left").withColumn(
        "prescribed", F.coalesce("prescribed", F.array().cast("array<string>"))
    )
    acct = account_number("accID")
    matches = F.exists("prescribed", lambda x: whole_number(x) == acct)
    return joined.filter(~F.coalesce(matches, F.lit(False))).select("nr", "transNr", "jrnTp", "accID", "prescribed")


def vat_rate_check(lines: DataFrame) -> DataFrame:
    """Lines whose VAT amount differs from amount x rate by more than one cent."""
    coded = lines.filter(F.col("vatID").isNotNull() & F.col("vatPerc").isNotNull() & F.col("vatAmnt").isNotNull())
    expected = round_half_away(F.col("amnt") * F.col("vatPerc") * F.lit(0.01).cast("decimal(3,2)"), 2, "decimal(18,2)")
    checked = coded.withColumn("expected_vat", expected).withColumn(
        "difference", (F.col("vatAmnt") - F.col("expected_vat")).cast("decimal(18,2)")
    )
    return checked.filter(F.abs("difference") > F.lit(0.01)).select(
        "transNr", "nr", "jrnTp", "vatID", "vatPerc", "amnt", "vatAmnt", "expected_vat", "difference"
    )


def period_mismatch_lines(lines: DataFrame) -> DataFrame:
    """Lines whose period differs from the month of the posting date (period 13 is fine in December)."""
    month = F.month("trDt")
    fine = (F.col("periodNumber") == month) | ((F.col("periodNumber") == 13) & (month == 12))
    return lines.filter(~F.coalesce(fine, F.lit(False))).select(
        "transNr", "nr", "jrnTp", "trDt", "periodNumber", month.alias("trDt_month")
    )


def document_date_anomalies(lines: DataFrame, stale_days: int = 90) -> DataFrame:
    """Booking dates whose document date is missing, after posting, or long before it."""
    per_date = lines.groupBy("nr", "trDt", "effDate").agg(F.count(F.lit(1)).alias("line_count"))
    lag = F.datediff("trDt", "effDate")
    issue = (
        F.when(F.col("effDate").isNull(), "missing")
        .when(F.col("effDate") > F.col("trDt"), "after_posting")
        .when(lag > stale_days, "stale")
    )
    return (
        per_date.withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select("nr", "trDt", "effDate", "issue", lag.cast("int").alias("lag_days"), "line_count")
    )


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of identical lines (all columns equal, NULLs equal) with more than one copy.

    Whole lines are never shuffled: a line is told from others by its number, its booking and a
    64-bit code of all its columns."""
    return (
        lines.groupBy("transNr", "nr", row_code(LINE_COLUMNS).alias("code"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("transNr", "nr", "copies")
    )


def party_address_conflicts(parties: DataFrame) -> DataFrame:
    """Party ids described by two or more different party records."""
    distinct_rows = parties.groupBy(*parties.columns).agg(F.count(F.lit(1)).alias("n"))
    per_party = distinct_rows.groupBy("custSupID").agg(
        F.sum("n").cast("bigint").alias("record_count"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sort_array(F.collect_set("custBillingCity")).alias("billing_cities"),
    )
    return per_party.filter(F.col("distinct_records") >= 2)


def parties_sharing_tax_id(parties: DataFrame) -> DataFrame:
    """VAT numbers held by two or more party ids."""
    per_id = parties.filter(F.col("custTaxRegIdent").isNotNull()).groupBy("custTaxRegIdent", "custSupID").agg(
        F.collect_set("custSupTp").alias("types")
    )
    per_tax = per_id.groupBy("custTaxRegIdent").agg(
        F.sort_array(F.collect_list("custSupID")).alias("party_ids"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("types")))).alias("party_types"),
    )
    return per_tax.filter(F.size("party_ids") >= 2)


def duplicate_records(report: DataFrame) -> DataFrame:
    """Report record ids that occur on more than one different row within a document type.

    Rows are told apart by a 64-bit code, so whole rows are never shuffled and ``report`` may
    still repeat them. Informational: publishing does not stop on it."""
    return (
        report.select("RecordID", "DocumentType", row_code(report.columns).alias("code")).distinct()
        .groupBy("RecordID", "DocumentType")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )


# DuckDB statements of what the checks above return, over tables registered
# under their snapshot names; used to test the Spark plans.

CONTROL_TOTALS_SQL = """
WITH t AS (
    SELECT CAST(sum(CASE WHEN amntTp = 'D' THEN amnt END) AS DECIMAL(38,2)) AS debit_total,
           CAST(sum(CASE WHEN amntTp = 'C' THEN amnt END) AS DECIMAL(38,2)) AS credit_total
    FROM journal_lines
), d AS (
    SELECT CAST(sum(totalDebit) AS DECIMAL(38,2)) AS declared_debit,
           CAST(sum(totalCredit) AS DECIMAL(38,2)) AS declared_credit
    FROM declared_totals
)
SELECT debit_total, credit_total, declared_debit, declared_credit,
       CAST(debit_total - declared_debit AS DECIMAL(38,2)) AS debit_diff,
       CAST(credit_total - declared_credit AS DECIMAL(38,2)) AS credit_diff,
       debit_total = credit_total AS balanced
FROM t, d
"""

PERIOD_CONTROL_TOTALS_SQL = """
WITH c AS (
    SELECT periodNumber, count(*) AS line_count,
           CAST(coalesce(sum(CASE WHEN amntTp = 'D' THEN amnt END), 0) AS DECIMAL(38,2)) AS debit_total,
           CAST(coalesce(sum(CASE WHEN amntTp = 'C' THEN amnt END), 0) AS DECIMAL(38,2)) AS credit_total
    FROM journal_lines GROUP BY periodNumber
), d AS (
    SELECT periodNumber, CAST(sum(linesCount) AS BIGINT) AS declared_lines,
           CAST(sum(totalDebit) AS DECIMAL(38,2)) AS declared_debit,
           CAST(sum(totalCredit) AS DECIMAL(38,2)) AS declared_credit
    FROM declared_totals GROUP BY periodNumber
)
SELECT coalesce(c.periodNumber, d.periodNumber) AS periodNumber, line_count, debit_total, credit_total,
       declared_lines, declared_debit, declared_credit,
       CAST(debit_total - declared_debit AS DECIMAL(38,2)) AS debit_diff,
       CAST(credit_total - declared_credit AS DECIMAL(38,2)) AS credit_diff,
       line_count - declared_lines AS lines_diff
FROM c FULL OUTER JOIN d ON c.periodNumber = d.periodNumber
"""

BOOKING_BALANCE_CHECK_SQL = """
WITH b AS (
    SELECT nr, count(*) AS line_count,
           CAST(coalesce(sum(CASE WHEN amntTp = 'D' THEN amnt END), 0) AS DECIMAL(38,2)) AS debit,
           CAST(coalesce(sum(CASE WHEN amntTp = 'C' THEN amnt END), 0) AS DECIMAL(38,2)) AS credit,
           CAST(count(*) FILTER (WHERE amntTp IS NULL OR amntTp NOT IN ('D', 'C')) AS BIGINT) AS unsided_lines
    FROM journal_lines GROUP BY nr
)
SELECT nr, line_count, debit, credit, CAST(debit - credit AS DECIMAL(38,2)) AS difference, unsided_lines
FROM b WHERE debit <> credit OR unsided_lines > 0
"""

VAT_ACCOUNT_RECONCILIATION_SQL = "WITH " + SIGNED_LINES_CTE + """,
k AS (SELECT nr FROM base UNION SELECT nr FROM vat),
s AS (
    SELECT k.nr,
           CAST(coalesce((SELECT sum(saldo_vat) FROM base b WHERE b.nr = k.nr), 0) AS DECIMAL(38,2)) AS line_vat,
           CAST(coalesce((SELECT sum(saldo) FROM vat v WHERE v.nr = k.nr), 0) AS DECIMAL(38,2)) AS booked_vat
    FROM k
)
SELECT nr, line_vat, booked_vat, CAST(line_vat - booked_vat AS DECIMAL(38,2)) AS difference
FROM s WHERE line_vat <> booked_vat
"""

GROSS_BALANCE_CHECK_SQL = "WITH " + SIGNED_LINES_CTE + """,
k AS (SELECT nr FROM gross UNION SELECT nr FROM base UNION SELECT nr FROM vat),
s AS (
    SELECT k.nr,
           CAST(coalesce((SELECT sum(saldo) FROM gross g WHERE g.nr = k.nr), 0) AS DECIMAL(38,2)) AS gross,
           CAST(coalesce((SELECT sum(saldo) FROM base b WHERE b.nr = k.nr), 0) AS DECIMAL(38,2)) AS base,
           CAST(coalesce((SELECT sum(saldo) FROM vat v WHERE v.nr = k.nr), 0) AS DECIMAL(38,2)) AS vat
    FROM k
)
SELECT nr, gross, base, vat, CAST(gross - base - vat AS DECIMAL(38,2)) AS difference
FROM s WHERE gross <> base + vat
"""

BOOKINGS_WITHOUT_GROSS_SQL = "WITH " + SIGNED_LINES_CTE + """,
k AS ((SELECT nr FROM base UNION SELECT nr FROM vat) EXCEPT SELECT nr FROM gross)
SELECT k.nr,
       (SELECT count(*) FROM base b WHERE b.nr = k.nr) AS base_line_count,
       (SELECT count(*) FROM vat v WHERE v.nr = k.nr) AS vat_line_count,
       CAST(coalesce((SELECT sum(saldo) FROM base b WHERE b.nr = k.nr), 0) AS DECIMAL(28,2)) AS base_saldo
FROM k
"""

MULTI_VAT_ACCOUNT_BOOKINGS_SQL = "WITH " + SIGNED_LINES_CTE + """,
a AS (SELECT nr, list_sort(list(DISTINCT accID)) AS vat_accounts FROM vat GROUP BY nr)
SELECT nr, vat_accounts, (SELECT count(*) FROM base b WHERE b.nr = a.nr) AS base_line_count
FROM a WHERE len(vat_accounts) >= 2
"""

REUSED_BOOKING_NUMBERS_SQL = """
SELECT nr, list_sort(list(DISTINCT jrnID)) AS journals, count(*) AS line_count,
       CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(accID, '[0-9]+') THEN TRY_CAST(accID AS BIGINT) END
                                   IN (16000, 16001, 36000, 36001, 38360)) AS BIGINT) AS gross_line_count
FROM journal_lines GROUP BY nr HAVING count(DISTINCT jrnID) >= 2
"""

MISSING_VAT_LINES_SQL = "WITH " + SIGNED_LINES_CTE + """
SELECT nr, CAST(sum(saldo_vat) AS DECIMAL(28,2)) AS base_vat
FROM base
WHERE nr NOT IN (SELECT nr FROM vat)
GROUP BY nr
HAVING count(*) FILTER (WHERE jrnTp IN ('P', 'S') AND saldo_vat <> 0) > 0
"""

UNKNOWN_PARTY_REFERENCES_SQL = "WITH " + SIGNED_LINES_CTE + """
SELECT custSupID, jrnTp, count(*) AS gross_lines, CAST(sum(saldo) AS DECIMAL(38,2)) AS saldo_total
FROM gross g
WHERE custSupID IS NULL OR NOT EXISTS (SELECT 1 FROM ledger_parties p WHERE p.custSupID = g.custSupID)
GROUP BY custSupID, jrnTp
"""

PARTY_TYPE_ERRORS_SQL = "WITH " + SIGNED_LINES_CTE + """
SELECT g.custSupID, p.custSupTp, count(*) AS gross_lines
FROM gross g JOIN ledger_parties p ON p.custSupID = g.custSupID
WHERE p.custSupTp IS NULL OR p.custSupTp NOT IN ('C', 'S')
GROUP BY g.custSupID, p.custSupTp
"""

UNKNOWN_VAT_CODES_SQL = """
SELECT vatID, count(*) AS line_count, CAST(sum(amnt) AS DECIMAL(38,2)) AS amnt_total,
       CAST(sum(vatAmnt) AS DECIMAL(38,2)) AS vat_total
FROM journal_lines
WHERE vatID IS NOT NULL AND vatID NOT IN (SELECT vatID FROM vat_codes WHERE vatID IS NOT NULL)
GROUP BY vatID
"""

UNKNOWN_LEDGER_ACCOUNTS_SQL = """
SELECT accID, count(*) AS line_count,
       coalesce(CASE WHEN regexp_full_match(accID, '[0-9]+') THEN TRY_CAST(accID AS BIGINT) END IN (
           SELECT TRY_CAST(accID AS BIGINT) FROM ledger_accounts
           WHERE regexp_full_match(accID, '[0-9]+') AND TRY_CAST(accID AS BIGINT) IS NOT NULL), false) AS numeric_match
FROM journal_lines
WHERE accID IS NOT NULL AND accID NOT IN (SELECT accID FROM ledger_accounts)
GROUP BY accID
"""

VAT_ACCOUNT_MAPPING_CHECK_SQL = "WITH " + SIGNED_LINES_CTE + """,
presc AS (
    SELECT DISTINCT b.nr, CASE WHEN b.jrnTp = 'P' THEN c.vatToClaimAccID
                              WHEN b.jrnTp IN ('S', 'M') THEN c.vatToPayAccID END AS account
    FROM base b JOIN vat_codes c ON c.vatID = b.vatID
),
sets AS (SELECT nr, list_sort(list(account)) AS prescribed FROM presc WHERE account IS NOT NULL GROUP BY nr)
SELECT v.nr, v.transNr, v.jrnTp, v.accID, coalesce(s.prescribed, []::VARCHAR[]) AS prescribed
FROM vat v LEFT JOIN sets s ON s.nr = v.nr
WHERE NOT coalesce(list_bool_or(list_transform(coalesce(s.prescribed, []::VARCHAR[]),
        lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS BIGINT) END = v.acct)), false)
"""

VAT_RATE_CHECK_SQL = """
WITH r AS (
    SELECT transNr, nr, jrnTp, vatID, vatPerc, amnt, vatAmnt,
           CAST(round(amnt * vatPerc * 0.01, 2) AS DECIMAL(18,2)) AS expected_vat
    FROM journal_lines WHERE vatID IS NOT NULL AND vatPerc IS NOT NULL AND vatAmnt IS NOT NULL
)
SELECT *, CAST(vatAmnt - expected_vat AS DECIMAL(18,2)) AS difference FROM r
WHERE abs(vatAmnt - expected_vat) > 0.01
"""

PERIOD_MISMATCH_LINES_SQL = """
SELECT transNr, nr, jrnTp, trDt, periodNumber, CAST(month(trDt) AS INTEGER) AS trDt_month
FROM journal_lines
WHERE NOT coalesce(periodNumber = month(trDt) OR (periodNumber = 13 AND month(trDt) = 12), false)
"""

DOCUMENT_DATE_ANOMALIES_SQL = """
SELECT nr, trDt, effDate,
       CASE WHEN effDate IS NULL THEN 'missing' WHEN effDate > trDt THEN 'after_posting' ELSE 'stale' END AS issue,
       CAST(trDt - effDate AS INTEGER) AS lag_days, count(*) AS line_count
FROM journal_lines
GROUP BY nr, trDt, effDate
HAVING effDate IS NULL OR effDate > trDt OR trDt - effDate > 90
"""

EXACT_DUPLICATE_LINES_SQL = """
SELECT transNr, nr, count(*) AS copies FROM journal_lines
GROUP BY ALL_COLUMNS HAVING count(*) > 1
""".replace("ALL_COLUMNS", ", ".join('"desc"' if c == "desc" else c for c in LINE_COLUMNS))

PARTY_ADDRESS_CONFLICTS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM ledger_parties GROUP BY ALL)
SELECT custSupID, CAST(sum(n) AS BIGINT) AS record_count, count(*) AS distinct_records,
       list_sort(list(DISTINCT custBillingCity) FILTER (WHERE custBillingCity IS NOT NULL)) AS billing_cities
FROM d GROUP BY custSupID HAVING count(*) >= 2
"""

PARTIES_SHARING_TAX_ID_SQL = """
SELECT custTaxRegIdent, list_sort(list(DISTINCT custSupID)) AS party_ids,
       list_sort(list(DISTINCT custSupTp) FILTER (WHERE custSupTp IS NOT NULL)) AS party_types
FROM ledger_parties WHERE custTaxRegIdent IS NOT NULL
GROUP BY custTaxRegIdent HAVING count(DISTINCT custSupID) >= 2
"""
