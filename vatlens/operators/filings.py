"""Checks and corrections around a VAT return that has been or is about to be filed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatlens.operators.postings import SIGNED_LINES_CTE, base_lines, gross_totals, sign_lines, signed_lines
from vatlens.rules import DEFAULT_RULES, LedgerRules
from vatlens.sources.snapshot import single_header

SUM = "decimal(38,2)"

# Country codes of the EU member states, with both codes in use for Greece.
EU_COUNTRIES = (
    "AT", "BE", "BG", "CY", "CZ", "DE", "DK", "EE", "EL", "ES", "FI", "FR", "GR", "HR", "HU", "IE", "IT", "LT", "LU",
    "LV", "MT", "NL", "PL", "PT", "RO", "SE", "SI", "SK",
)


def double_booked_invoices(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Purchase invoices entered under two or more booking numbers and not reversed, with the
    VAT deducted for them.

    An invoice is a supplier, a document reference and an amount; references compare by their
    letters and digits only, in lower case. Totals without supplier, reference or amount are
    left out. ``vat_deducted`` adds the VAT of the cost lines of all its bookings."""
    signed = sign_lines(lines.filter(F.col("jrnTp") == rules.purchase), rules)
    reference = F.regexp_replace(F.lower("docRef"), r"[^\p{L}\p{Nd}]", "")
    invoice = ["custSupID", "reference", "amount"]
    bookings = (
        gross_totals(signed, rules)
        .select("nr", "custSupID", reference.alias("reference"), F.abs("saldo").cast(SUM).alias("amount"), "saldo")
        .filter(F.col("custSupID").isNotNull() & (F.col("reference") != "") & (F.col("saldo") != 0))
        .groupBy(*invoice, "nr").agg(F.max(F.col("saldo") > 0).alias("entered"), F.max(F.col("saldo") < 0).alias("reversed"))
    )
    vat = base_lines(signed, rules).groupBy("nr").agg(F.sum("saldo_vat").alias("vat"))
    return (
        bookings.join(vat, "nr", "left").groupBy(*invoice).agg(
            F.count_if("entered").alias("entries"),
            F.count_if("reversed").alias("reversals"),
            F.sort_array(F.collect_list(F.when(F.col("entered"), F.col("nr")))).alias("bookings"),
            F.coalesce(F.sum("vat"), F.lit(0)).cast(SUM).alias("vat_deducted"),
        )
        .filter(F.col("entries") - F.col("reversals") >= 2)
    )


def vat_correction_return(earlier: DataFrame, later: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Base and VAT per period, journal type and VAT code where two exports of one ledger
    differ: as filed from the earlier one, as they are now, and the correction to declare.

    Rows that an export repeats count once; a group that one export lacks counts as 0 there."""
    group = ["periodNumber", "jrnTp", "vatID"]
    figures = ["filed_base", "filed_vat", "current_base", "current_vat"]

    def totals(lines: DataFrame, name: str) -> DataFrame:
        costs = base_lines(signed_lines(lines.distinct(), rules), rules)
        return costs.groupBy(*group).agg(F.sum("saldo").alias(name + "_base"), F.sum("saldo_vat").alias(name + "_vat"))

    both = totals(earlier, "filed").unionByName(totals(later, "current"), allowMissingColumns=True)
    met = both.groupBy(*group).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(SUM).alias(c) for c in figures])
    corrected = met.withColumns({
        f"{of}_correction": (F.col(f"current_{of}") - F.col(f"filed_{of}")).cast(SUM) for of in ("base", "vat")
    })
    return corrected.filter((F.col("base_correction") != 0) | (F.col("vat_correction") != 0)).select(
        *group, "filed_base", "current_base", "base_correction", "filed_vat", "current_vat", "vat_correction"
    )


def zero_rate_eu_evidence(
    lines: DataFrame, parties: DataFrame, company: DataFrame, codes: Iterable[str] = ("EU0",),
    countries: Iterable[str] = EU_COUNTRIES, rules: LedgerRules = DEFAULT_RULES,
) -> DataFrame:
    """Customers billed at the intra-EU zero rate without the evidence it needs: a VAT number
    (``tax_id``) and a destination (``destination``) in another EU country, with the sales
    at risk. Sales of a booking without a party stand under a null id and lack both."""
    home = single_header(company)["mainTaxRegistrationCountry"]
    abroad = [c for c in countries if c != home]
    signed = signed_lines(lines, rules)
    sales = base_lines(signed, rules).filter(F.col("jrnTp").isin(rules.sales, rules.memo) & F.col("vatID").isin(*codes))
    per_booking = sales.groupBy("nr").agg(F.count(F.lit(1)).alias("n"), F.sum("saldo").alias("s"))
    owners = gross_totals(signed, rules).filter(F.col("custSupID").isNotNull()).select("nr", "custSupID").distinct()
    per_party = per_booking.join(owners, "nr", "left").groupBy("custSupID").agg(
        F.sum("n").alias("line_count"), F.sum("s").cast(SUM).alias("base_total")
    )
    evidence = parties.groupBy("custSupID").agg(
        F.bool_or(F.substring("custTaxRegIdent", 1, 2).isin(abroad)).alias("tax_id"),
        F.bool_or(F.coalesce("custTransCountry", "custBillingCountry").isin(abroad)).alias("destination"),
    )
    missing = F.array(*[F.when(~F.coalesce(c, F.lit(False)), F.lit(c)) for c in ("destination", "tax_id")])
    return (
        per_party.join(evidence, "custSupID", "left")
        .select("custSupID", F.array_compact(missing).alias("problems"), "line_count", "base_total")
        .filter(F.size("problems") > 0)
    )


# DuckDB statements of what the operators above return, over tables registered under their
# snapshot names; used to test the Spark plans.

DOUBLE_BOOKED_INVOICES_SQL = "WITH " + SIGNED_LINES_CTE + r""",
totals AS (
    SELECT nr, custSupID, regexp_replace(lower(docRef), '[^\p{L}\p{Nd}]', '', 'g') AS reference,
           CAST(abs(saldo) AS DECIMAL(38,2)) AS amount, saldo
    FROM gross WHERE jrnTp = 'P' AND saldo <> 0 AND custSupID IS NOT NULL
),
invoices AS (
    SELECT custSupID, reference, amount, count(DISTINCT nr) FILTER (saldo > 0) AS entries,
           count(DISTINCT nr) FILTER (saldo < 0) AS reversals,
           list_sort(list(DISTINCT nr) FILTER (saldo > 0)) AS bookings, list(DISTINCT nr) AS all_bookings
    FROM totals WHERE reference <> '' GROUP BY ALL
)
SELECT custSupID, reference, amount, entries, reversals, bookings,
       CAST(coalesce((SELECT sum(saldo_vat) FROM base WHERE jrnTp = 'P' AND list_contains(all_bookings, nr)), 0) AS DECIMAL(38,2)) AS vat_deducted
FROM invoices WHERE entries - reversals >= 2
"""
ZERO_RATE_EU_EVIDENCE_SQL = "WITH " + SIGNED_LINES_CTE + f""",
abroad AS (SELECT unnest({list(EU_COUNTRIES)}) AS code EXCEPT SELECT mainTaxRegistrationCountry FROM company_header),
sales AS (
    SELECT o.custSupID, count(*) AS line_count, CAST(sum(b.saldo) AS DECIMAL(38,2)) AS base_total
    FROM base b LEFT JOIN (SELECT DISTINCT nr, custSupID FROM gross WHERE custSupID IS NOT NULL) o ON o.nr = b.nr
    WHERE b.jrnTp IN ('S', 'M') AND b.vatID = 'EU0' GROUP BY o.custSupID
),
flagged AS (
    SELECT custSupID, list_filter([
        CASE WHEN custSupID IS NULL OR custSupID NOT IN (
            SELECT custSupID FROM ledger_parties WHERE coalesce(custTransCountry, custBillingCountry) IN (SELECT code FROM abroad))
            THEN 'destination' END,
        CASE WHEN custSupID IS NULL OR custSupID NOT IN (
            SELECT custSupID FROM ledger_parties WHERE left(custTaxRegIdent, 2) IN (SELECT code FROM abroad))
            THEN 'tax_id' END], lambda x: x IS NOT NULL) AS problems, line_count, base_total
    FROM sales
)
SELECT * FROM flagged WHERE len(problems) > 0
"""
