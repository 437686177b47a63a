"""Questions an auditor asks of the whole ledger in order: missing booking numbers, a
monetary-unit sample, and how much input VAT may be deducted.

Both orders are global, but no task sees more than its share: rows are stored in ranges of the
key, and only one row for each range is compared across ranges."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vatlens.operators.postings import SIGNED_LINES_CTE, base_lines, signed_lines
from vatlens.rules import DEFAULT_RULES, LedgerRules
from vatlens.session import materialized

SUM = "decimal(38,2)"


def _in_ranges(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` stored in ranges of ``key``, with the number of the range as ``part``."""
    return materialized(rows.repartitionByRange(key).withColumn("part", F.spark_partition_id()), "ranges")


def booking_number_gaps(lines: DataFrame) -> DataFrame:
    """Runs of whole booking numbers that no line uses, each between two used numbers, with the
    latest posting of the number below and the earliest of the one above. Numbers are read as
    whole numbers (007 is 7); booking numbers of other characters or over 18 digits are passed over."""
    used = lines.filter(F.col("nr").rlike(r"^[0-9]{1,18}\z")).groupBy(F.col("nr").cast("bigint").alias("number")).agg(
        F.max("trDt").alias("posted_before"), F.min("trDt").alias("first_posted")
    )
    ordered = _in_ranges(used, "number")
    starts = ordered.groupBy("part").agg(F.min(F.struct("number", "first_posted")).alias("start"))
    following = starts.select("part", F.lead("start").over(Window.orderBy("part")).alias("following"))
    within = F.lead(F.struct("number", "first_posted")).over(Window.partitionBy("part").orderBy("number"))
    after = F.coalesce("above", "following")
    return ordered.withColumn("above", within).join(F.broadcast(following), "part").select(
        (F.col("number") + 1).alias("first_missing"), (after["number"] - 1).alias("last_missing"),
        (after["number"] - F.col("number") - 1).alias("missing_count"), "posted_before", after["first_posted"].alias("posted_after"),
    ).filter(F.col("missing_count") > 0)


def audit_money_sample(
    lines: DataFrame, interval: Decimal = Decimal("10000.00"), start: Decimal = Decimal("5000.00"), rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """A monetary-unit sample of cost and revenue lines: their amounts are laid end to end in order of
    line number, and a line is drawn for every mark that falls on it. The first mark lies at
    ``start``, the others ``interval`` apart, so each euro booked has the same chance and every
    line of at least ``interval`` is drawn. ``hits`` counts a line's marks. Repeated rows count once."""
    if not 0 < start <= interval:
        raise ValueError("the first mark must lie within the first interval")
    costs = base_lines(signed_lines(lines.distinct(), rules), rules)
    ordered = _in_ranges(costs.select("transNr", "nr", "jrnTp", "accID", F.abs("saldo").cast(SUM).alias("amount")), "transNr")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("part").agg(F.sum("amount").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast(SUM).alias("offset")
    )
    so_far = Window.partitionBy("part").orderBy("transNr").rowsBetween(Window.unboundedPreceding, 0)
    placed = ordered.withColumn("within", F.sum("amount").over(so_far)).join(F.broadcast(offsets), "part").withColumn(
        "running_total", (F.col("within") + F.col("offset")).cast(SUM)
    )
    marks = f"CAST({{}} + {interval - start} AS {SUM}) DIV CAST({interval} AS {SUM})"  # marks up to a total
    hits = F.expr(marks.format("running_total")) - F.expr(marks.format("running_total - amount"))
    return placed.select("transNr", "nr", "jrnTp", "accID", "amount", "running_total", hits.alias("hits")).filter(F.col("hits") > 0)


def vat_deduction_prorata(lines: DataFrame, exempt: Iterable[str] = ("VX",), rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per accounting period, the input VAT a company with exempt sales may deduct.

    The share of taxed turnover, in whole percent rounded up, is applied to the period's input VAT;
    ``correction`` is what the share of the whole year changes. Sales under an ``exempt`` code are
    exempt, those under any other code taxed, zero rates included; sales without a code count as
    neither. Repeated rows count once."""
    costs = base_lines(signed_lines(lines.distinct(), rules), rules)
    sale, of_exempt = F.col("jrnTp").isin(rules.sales, rules.memo), F.col("vatID").isin(*exempt)

    def total(which, value: str):
        return F.coalesce(F.sum(F.when(which, F.col(value))), F.lit(0)).cast(SUM)

    periods = costs.groupBy("periodNumber").agg(
        total(sale & ~of_exempt & (F.col("vatID") != ""), "saldo").alias("taxed_turnover"),
        total(sale & of_exempt, "saldo").alias("exempt_turnover"),
        total(F.col("jrnTp") == rules.purchase, "saldo_vat").alias("input_vat"),
    )
    year = Window.partitionBy()  # one row for each period
    periods = periods.withColumns({f"year_{c}": F.sum(f"{c}_turnover").over(year).cast(SUM) for c in ("taxed", "exempt")})

    def percent(taxed: str, untaxed: str):
        whole = f"({taxed} + {untaxed})"
        up = f"CAST({taxed} * 100 + {whole} - 0.01 AS {SUM}) DIV CAST({whole} AS {SUM})"
        return F.expr(f"CAST(CASE WHEN {whole} <= 0 THEN 100 WHEN {taxed} <= 0 THEN 0 ELSE least(100, {up}) END AS INT)")

    def part(of: str):
        return F.round(F.col("input_vat").cast("decimal(28,2)") * F.col(of) * F.lit(Decimal("0.01")), 2).cast(SUM)

    shares = periods.withColumns({
        "period_percent": percent("taxed_turnover", "exempt_turnover"), "year_percent": percent("year_taxed", "year_exempt")
    }).withColumns({"deducted": part("period_percent"), "allowed": part("year_percent")})
    return shares.select(
        "periodNumber", "taxed_turnover", "exempt_turnover", "input_vat", "period_percent", "year_percent", "deducted", "allowed",
        (F.col("allowed") - F.col("deducted")).cast(SUM).alias("correction"),
    )


# DuckDB statements of what the operators above return, over tables registered under their
# snapshot names; used to test the Spark plans.

BOOKING_NUMBER_GAPS_SQL = """
WITH used AS (
    SELECT CAST(nr AS BIGINT) AS number, max(trDt) AS posted_before, min(trDt) AS first_posted
    FROM journal_lines WHERE regexp_full_match(nr, '[0-9]{1,18}') GROUP BY 1
),
placed AS (SELECT *, lead(number) OVER w AS above, lead(first_posted) OVER w AS posted_after FROM used WINDOW w AS (ORDER BY number))
SELECT number + 1 AS first_missing, above - 1 AS last_missing, above - number - 1 AS missing_count, posted_before, posted_after
FROM placed WHERE above > number + 1
"""

_DISTINCT_LINES = "WITH journal_lines AS (SELECT DISTINCT * FROM main.journal_lines), " + SIGNED_LINES_CTE

AUDIT_MONEY_SAMPLE_SQL = _DISTINCT_LINES + """,
placed AS (
    SELECT transNr, nr, jrnTp, accID, CAST(abs(saldo) AS DECIMAL(38,2)) AS amount,
           CAST(sum(abs(saldo)) OVER (ORDER BY transNr ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running_total FROM base
),
counted AS (
    SELECT *, CAST(running_total * 100 + 500000 AS HUGEINT) // 1000000
              - CAST((running_total - amount) * 100 + 500000 AS HUGEINT) // 1000000 AS hits FROM placed
)
SELECT transNr, nr, jrnTp, accID, amount, running_total, CAST(hits AS BIGINT) AS hits FROM counted WHERE hits > 0
"""

VAT_DEDUCTION_PRORATA_SQL = _DISTINCT_LINES + """,
periods AS (
    SELECT periodNumber,
           coalesce(sum(saldo) FILTER (jrnTp IN ('S', 'M') AND vatID NOT IN ('VX', '')), 0) AS taxed,
           coalesce(sum(saldo) FILTER (jrnTp IN ('S', 'M') AND vatID = 'VX'), 0) AS exempt,
           coalesce(sum(saldo_vat) FILTER (jrnTp = 'P'), 0) AS input_vat
    FROM base GROUP BY periodNumber
),
years AS (SELECT *, sum(taxed) OVER () AS all_taxed, sum(exempt) OVER () AS all_exempt FROM periods),
cents AS (
    SELECT *, CAST(taxed * 100 AS HUGEINT) AS t, CAST((taxed + exempt) * 100 AS HUGEINT) AS s,
           CAST(all_taxed * 100 AS HUGEINT) AS yt, CAST((all_taxed + all_exempt) * 100 AS HUGEINT) AS ys FROM years
),
shares AS (
    SELECT *, CASE WHEN s <= 0 THEN 100 WHEN t <= 0 THEN 0 ELSE least(100, (t * 100 + s - 1) // s) END AS p,
           CASE WHEN ys <= 0 THEN 100 WHEN yt <= 0 THEN 0 ELSE least(100, (yt * 100 + ys - 1) // ys) END AS y FROM cents
),
parts AS (
    SELECT *, round(CAST(input_vat AS DECIMAL(20,2)) * CAST(p AS DECIMAL(3,0)) * 0.01, 2) AS deducted,
           round(CAST(input_vat AS DECIMAL(20,2)) * CAST(y AS DECIMAL(3,0)) * 0.01, 2) AS allowed FROM shares
)
SELECT periodNumber, taxed AS taxed_turnover, exempt AS exempt_turnover, input_vat, CAST(p AS INT) AS period_percent,
       CAST(y AS INT) AS year_percent, deducted, allowed, allowed - deducted AS correction FROM parts
"""
