"""The 42-column VAT report.

One row per pairing of an invoice total (gross line) with a cost or revenue
line (base line) of the same booking and each VAT account the booking posts
to, enriched with the company's and the counterparty's VAT numbers, payee and
shipping details. Identical rows are kept once.

Plan shape, chosen for skewed ledgers: one aggregation per booking finds its VAT
accounts, whether its memo lines count and whether it has cost lines. Its result and
the party details join the invoice totals (about one row per booking) before these meet
the cost lines, which are read once. Invoice totals are read along with them: where a
booking has no cost lines, a total meets its own line instead, so the pairing is an inner
join and AQE can split a hot booking on either side.
Which joins become broadcasts is left to Spark, which goes by the measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatlens.functions.accounts import whole_number
from vatlens.functions.amounts import exact_fx_vat, round_half_away
from vatlens.functions.rows import distinct_rows
from vatlens.operators.postings import (
    BASE,
    GROSS,
    SIGNED_LINES_CTE,
    VAT,
    base_lines,
    gross_totals,
    sign_lines,
    signed_lines,
    vat_lines,
)
from vatlens.rules import DEFAULT_RULES, LedgerRules
from vatlens.schemas import PARTY_COLUMNS
from vatlens.session import materialized
from vatlens.sources.snapshot import single_header

# Up to this many different party records with the company's own name are written into the
# plan; more are joined.
MOST_OWN_RECORDS = 1000

HEADER_PROFILE_COLUMNS = ["mainCompanyName", "curCode", "mainTaxRegIdent", "mainTaxRegistrationCountry"]

PROFILE_COLUMNS = HEADER_PROFILE_COLUMNS + [
    "custSupID", "custTransStreetname", "custTransNumber", "custTransCity", "custTransPostalCode", "custTransCountry",
]

PARTY_REPORT_COLUMNS = [
    "VAT_Buyer_VAT_Registration_Nr", "VAT_Seller_VAT_Registration_Nr", "BuyVendor_SellCustomer_Code",
    "PayVendor_BillCustomer_Code", "PayVendor_BillCustomer_Name", "PayVendor_BillCustomer_Address",
    "PayVendor_BillCustomer_City", "PayVendor_BillCustomer_PostCode", "PayVendor_BillCustomer_Country",
    "Ship_to_Code", "Ship_to_Name", "Ship_to_Address", "Ship_to_City", "Ship_to_PostCode", "Ship_to_Country",
    "Ship_From_Country",
]

REPORT_COLUMNS = [
    "CompanyID", "RecordID", "DocumentID", "OrderID", "DocumentType", "JournalCode", "JournalName",
    "VAT_TotalAmount_LocalCurrency", "VAT_GrossAmount_LocalCurrency", "VAT_BaseAmount_LocalCurrency",
    "VAT_Amount_LocalCurrency", "CurrencyCode_LocalCurrency", "VAT_BaseAmount_ForeignCurrency",
    "VAT_Amount_ForeignCurrency", "CurrencyCode_ForeignCurrency", "VAT_Amount_Deducted", "VAT_Percentage",
    "PostingDate_Invoice", "DocumentDate_Invoice", "FinancialYear", "TransactionDescription",
    "COST_LedgerAccountCode", "VAT_LedgerAccountCode", "VAT_Buyer_VAT_Registration_Nr",
    "VAT_Seller_VAT_Registration_Nr", "VAT_ItemGroup", "VAT_Group", "UserID", "BuyVendor_SellCustomer_Code",
    "PayVendor_BillCustomer_Code", "PayVendor_BillCustomer_Name", "PayVendor_BillCustomer_Address",
    "PayVendor_BillCustomer_City", "PayVendor_BillCustomer_PostCode", "PayVendor_BillCustomer_Country",
    "Ship_to_Code", "Ship_to_Name", "Ship_to_Address", "Ship_to_City", "Ship_to_PostCode", "Ship_to_Country",
    "Ship_From_Country",
]

AMOUNT_REPORT_COLUMNS = [
    "OrderID", "RecordID", "DocumentType", "DocumentID", "CurrencyCode_ForeignCurrency",
    "COST_LedgerAccountCode", "VAT_LedgerAccountCode", "VAT_TotalAmount_LocalCurrency",
    "VAT_GrossAmount_LocalCurrency", "VAT_BaseAmount_LocalCurrency", "VAT_Amount_LocalCurrency",
    "VAT_BaseAmount_ForeignCurrency", "VAT_Amount_ForeignCurrency",
]

DESCRIPTIVE_REPORT_COLUMNS = [
    "OrderID", "RecordID", "DocumentType", "JournalCode", "JournalName", "UserID", "PostingDate_Invoice",
    "DocumentDate_Invoice", "FinancialYear", "TransactionDescription", "VAT_Percentage", "VAT_ItemGroup",
    "VAT_Group", "VAT_Amount_Deducted",
]


def company_profile(company: DataFrame, parties: DataFrame) -> DataFrame:
    """The company header paired with each party row named exactly like the company:
    its own party id and delivery address. No row when no party matches.

    The header's single row is read first, so the name filter reaches the party scan."""
    head = single_header(company)
    return parties.filter(F.col("custSupName") == head["mainCompanyName"]).select(
        *[F.lit(head[c]).cast("string").alias(c) if c in HEADER_PROFILE_COLUMNS else F.col(c) for c in PROFILE_COLUMNS]
    )


def _with_own_records(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """``rows`` with the company's own details in the column ``own``, once for each different
    record of it in the party list, or with nulls when there is none."""
    needed = profile.select(*HEADER_PROFILE_COLUMNS, "custSupID", "custTransCountry").distinct()
    records = needed.limit(MOST_OWN_RECORDS + 1).collect()
    if len(records) > MOST_OWN_RECORDS:
        return rows.crossJoin(needed.select(F.struct(*[F.col(c).cast("string").alias(c) for c in needed.columns]).alias("own")))
    return rows.withColumn("own", F.explode(F.array(*[
        F.struct(*[F.lit(r[c] if r else None).cast("string").alias(c) for c in needed.columns]) for r in records or [None]
    ])))


def _typed(party_type: Column, supplier: Column, customer: Column) -> Column:
    return F.when(party_type == "S", supplier).when(party_type == "C", customer).otherwise(F.lit("Error"))


def with_party_columns(rows: DataFrame, parties: DataFrame, profile: DataFrame) -> DataFrame:
    """``rows`` with the buyer, seller, payee and shipping columns of their ``custSupID`` and
    the company's name and currency.

    A row comes back once for each different party record with exactly that id (or none)
    and each record of the company itself (or none)."""
    known = parties.select(*[F.col(c).alias("p_" + c) for c in PARTY_COLUMNS]).distinct()
    joined = _with_own_records(rows.join(known, F.col("custSupID") == F.col("p_custSupID"), "left"), profile)
    h = F.col("own")
    tp = F.col("p_custSupTp")
    own = F.coalesce(h["custTransCountry"], h["mainTaxRegistrationCountry"])
    their = F.coalesce("p_custTransCountry", "p_custBillingCountry")
    billing_address = F.concat(F.col("p_custBillingStreetname"), F.lit(" "), F.col("p_custBillingNumber"))
    delivery_address = F.concat(F.col("p_custTransStreetname"), F.lit(" "), F.col("p_custTransNumber"))

    def pick(billing: Column, delivery: Column) -> Column:
        return F.when(h["custTransCountry"].isNotNull(), delivery).otherwise(billing)

    return joined.select(
        *rows.columns,
        h["mainCompanyName"].alias("CompanyID"),
        h["curCode"].alias("CurrencyCode_LocalCurrency"),
        _typed(tp, h["mainTaxRegIdent"], F.col("p_custTaxRegIdent")).alias("VAT_Buyer_VAT_Registration_Nr"),
        _typed(tp, F.col("p_custTaxRegIdent"), h["mainTaxRegIdent"]).alias("VAT_Seller_VAT_Registration_Nr"),
        _typed(tp, h["custSupID"], F.col("p_custSupID")).alias("BuyVendor_SellCustomer_Code"),
        _typed(tp, F.col("p_custSupID"), h["custSupID"]).alias("PayVendor_BillCustomer_Code"),
        F.col("p_custSupName").alias("PayVendor_BillCustomer_Name"),
        billing_address.alias("PayVendor_BillCustomer_Address"),
        F.col("p_custBillingCity").alias("PayVendor_BillCustomer_City"),
        F.col("p_custBillingPostalCode").alias("PayVendor_BillCustomer_PostCode"),
        _typed(tp, h["mainTaxRegistrationCountry"], F.col("p_custBillingCountry")).alias("PayVendor_BillCustomer_Country"),
        _typed(tp, own, their).alias("Ship_to_Code"),
        _typed(tp, F.col("p_custSupName"), F.col("p_custSupName")).alias("Ship_to_Name"),
        pick(billing_address, delivery_address).alias("Ship_to_Address"),
        pick(F.col("p_custBillingCity"), F.col("p_custTransCity")).alias("Ship_to_City"),
        pick(F.col("p_custBillingPostalCode"), F.col("p_custTransPostalCode")).alias("Ship_to_PostCode"),
        _typed(tp, own, their).alias("Ship_to_Country"),
        _typed(tp, their, own).alias("Ship_From_Country"),
    )


def _report_lines(lines: DataFrame, rules: LedgerRules) -> DataFrame:
    """Signed purchase, sales and memo lines. Whether a memo booking counts is known only
    from all its lines; see :func:`booking_facts`."""
    return sign_lines(lines.filter(F.col("jrnTp").isin(*rules.report_journals)), rules)


def booking_facts(signed: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per booking: ``coded`` (a memo line carries a VAT code, so its memo lines count),
    ``costed`` (cost or revenue lines take part) and ``accounts`` (the VAT accounts it posts
    to, as many at most as the chart has)."""
    memo = F.col("jrnTp") == rules.memo
    account = F.when(F.col("line_class") == VAT, F.col("accID"))
    met = signed.groupBy(*rules.booking_key).agg(
        F.max(memo & F.col("vatID").isNotNull()).alias("coded"),
        F.max((F.col("line_class") == BASE) & ~memo).alias("invoice_costs"),
        F.max((F.col("line_class") == BASE) & memo).alias("memo_costs"),
        F.collect_set(F.when(~memo, account)).alias("invoice_accounts"),
        F.collect_set(F.when(memo, account)).alias("memo_accounts"),
    )
    return met.select(
        *rules.booking_key, "coded", (F.col("invoice_costs") | (F.col("coded") & F.col("memo_costs"))).alias("costed"),
        F.when(F.col("coded"), F.array_union("invoice_accounts", "memo_accounts")).otherwise(F.col("invoice_accounts")).alias("accounts"),
    )


def _invoice_totals(signed: DataFrame, rules: LedgerRules, period: int | None = None) -> DataFrame:
    """Invoice totals that reach the report, of one accounting period if given, with the
    facts of their booking."""
    gross = gross_totals(signed, rules).select(
        "nr", "jrnTp", "jrnID", "desc", "periodNumber", "sourceID", "trDt", "effDate", "custSupID", "curCode", "docRef",
        F.col("transNr").alias("g_transNr"), F.col("saldo").alias("g_saldo"), F.col("saldo_fx").alias("g_saldo_fx"),
    )
    if period is not None:
        gross = gross.filter(F.col("periodNumber") == period)
    return gross.join(booking_facts(signed, rules), list(rules.booking_key)).filter((F.col("jrnTp") != rules.memo) | F.col("coded"))


def _per_vat_account(totals: DataFrame) -> DataFrame:
    return totals.withColumn("v_accID", F.explode_outer("accounts")).drop("accounts")


def _with_cost_lines(totals: DataFrame, signed: DataFrame, rules: LedgerRules, vat_codes: DataFrame | None = None) -> DataFrame:
    """Each invoice total with each cost or revenue line of its booking, or with nulls when
    the booking has none; with the codes' descriptions when ``vat_codes`` is given. A line
    delivered twice comes back twice."""
    names = ["transNr", "transDesc", "accID", "vatID", "vatPerc", "saldo", "saldo_vat", "saldo_fx"]
    is_cost = F.col("line_class") == BASE
    costs = signed.filter(F.col("line_class").isin(BASE, GROSS)).select(
        *rules.booking_key, (F.col("jrnTp") == rules.memo).alias("a_memo"), F.when(~is_cost, F.col("transNr")).alias("a_total"),
        *[F.when(is_cost, F.col(c)).alias("a_" + c) for c in names],
    )
    if vat_codes is not None:
        codes = vat_codes.select(F.col("vatID").alias("a_vatID"), F.col("vatDesc").alias("a_vatDesc"))
        costs = costs.join(codes, "a_vatID", "left")
    own = F.when(F.col("a_total").isNull(), ~F.col("a_memo") | F.col("coded")).otherwise(
        ~F.col("costed") & (F.col("a_total") == F.col("g_transNr"))
    )
    return costs.join(totals, list(rules.booking_key)).filter(own)


def _amount_columns() -> list[Column]:
    return [
        round_half_away(F.col("g_saldo")).alias("VAT_TotalAmount_LocalCurrency"),
        round_half_away(F.col("a_saldo") + F.col("a_saldo_vat")).alias("VAT_GrossAmount_LocalCurrency"),
        round_half_away(F.col("a_saldo")).alias("VAT_BaseAmount_LocalCurrency"),
        round_half_away(F.col("a_saldo_vat")).alias("VAT_Amount_LocalCurrency"),
        round_half_away(F.col("g_saldo_fx")).alias("VAT_BaseAmount_ForeignCurrency"),
        exact_fx_vat(F.col("a_saldo_vat"), F.col("a_saldo_fx"), F.col("a_saldo")).alias("VAT_Amount_ForeignCurrency"),
        F.col("curCode").alias("CurrencyCode_ForeignCurrency"),
        F.col("a_accID").alias("COST_LedgerAccountCode"),
        F.col("v_accID").alias("VAT_LedgerAccountCode"),
    ]


def _id_columns() -> list[Column]:
    return [
        whole_number("nr", "int").alias("OrderID"),
        whole_number("a_transNr", "int").alias("RecordID"),
        F.col("jrnTp").alias("DocumentType"),
        F.col("docRef").alias("DocumentID"),
    ]


def _descriptive_columns() -> list[Column]:
    return [
        F.col("jrnID").alias("JournalCode"),
        F.col("desc").alias("JournalName"),
        F.col("sourceID").alias("UserID"),
        F.col("trDt").alias("PostingDate_Invoice"),
        F.col("effDate").alias("DocumentDate_Invoice"),
        F.year("trDt").alias("FinancialYear"),
        F.col("a_transDesc").alias("TransactionDescription"),
        F.col("a_vatPerc").alias("VAT_Percentage"),
        F.col("a_vatID").alias("VAT_ItemGroup"),
        F.col("a_vatDesc").alias("VAT_Group"),
        F.lit(0).alias("VAT_Amount_Deducted"),
    ]


def report_amounts(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Identifiers and rounded local and foreign amounts of every gross x base x VAT-account pairing."""
    signed = _report_lines(lines, rules)
    pairs = _with_cost_lines(_per_vat_account(_invoice_totals(signed, rules)), signed, rules)
    return pairs.select(*_id_columns(), *_amount_columns()).select(*AMOUNT_REPORT_COLUMNS).distinct()


def report_descriptive(lines: DataFrame, vat_codes: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Journal, date, description and VAT-code columns of every gross x base pairing."""
    signed = _report_lines(lines, rules)
    pairs = _with_cost_lines(_invoice_totals(signed, rules), signed, rules, vat_codes)
    return pairs.select(*_id_columns(), *_descriptive_columns()).select(*DESCRIPTIVE_REPORT_COLUMNS).distinct()


def report_party_columns(
    lines: DataFrame, parties: DataFrame, company: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Buyer, seller, payee and shipping columns for each party id on an invoice total."""
    ids = gross_totals(signed_lines(lines, rules), rules).select("custSupID").distinct()
    rows = with_party_columns(ids, parties, company_profile(company, parties))
    return rows.select("custSupID", *PARTY_REPORT_COLUMNS).distinct()


def _report_rows(
    lines: DataFrame, parties: DataFrame, company: DataFrame, vat_codes: DataFrame, rules: LedgerRules, period: int | None
) -> DataFrame:
    signed = _report_lines(lines, rules)
    totals = with_party_columns(_invoice_totals(signed, rules, period), parties, company_profile(company, parties))
    pairs = _with_cost_lines(_per_vat_account(totals), signed, rules, vat_codes)
    return pairs.select(
        "periodNumber", "CompanyID", "CurrencyCode_LocalCurrency", *_id_columns(), *_amount_columns(),
        *_descriptive_columns(), *PARTY_REPORT_COLUMNS,
    )


def vat_report_rows(
    lines: DataFrame, parties: DataFrame, company: DataFrame, vat_codes: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """The rows of :func:`vat_report` before equal ones are merged, for uses that don't need whole
    rows told apart."""
    return _report_rows(lines, parties, company, vat_codes, rules, None).select(*REPORT_COLUMNS)


def vat_report(
    lines: DataFrame,
    parties: DataFrame,
    company: DataFrame,
    vat_codes: DataFrame,
    rules: LedgerRules = DEFAULT_RULES,
) -> DataFrame:
    """The 42-column VAT report. The company's own details are read at once (a header that
    isn't exactly one row raises ``SnapshotError``); the rest is one lazy plan."""
    return vat_report_rows(lines, parties, company, vat_codes, rules).distinct()


def stored_vat_report(
    lines: DataFrame, parties: DataFrame, company: DataFrame, vat_codes: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """The rows of :func:`vat_report` for large ledgers. They are stored at once, so that equal
    ones can be merged without shuffling all of them."""
    return distinct_rows(materialized(vat_report_rows(lines, parties, company, vat_codes, rules), "report-rows"))


def vat_report_by_period(
    lines: DataFrame,
    parties: DataFrame,
    company: DataFrame,
    vat_codes: DataFrame,
    period: int | None = None,
    rules: LedgerRules = DEFAULT_RULES,
) -> DataFrame:
    """The VAT report with the accounting period of each row's invoice total as
    ``periodNumber``: of one period, or of every period.

    Cost and VAT lines follow their booking whatever period they carry, so a run for one
    period gives exactly that period's rows of a full run. The rows are stored at once, as in
    :func:`stored_vat_report`."""
    rows = _report_rows(lines, parties, company, vat_codes, rules, period)
    return distinct_rows(materialized(rows.select("periodNumber", *REPORT_COLUMNS), "report-rows"))


def report_vat_vs_ledger_vat(
    report_rows: DataFrame, lines: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Per calendar month of posting: the VAT in the report, the VAT carried once by the
    cost lines of bookings that reach the report, and the VAT posted to VAT accounts.

    ``report_excess`` is what the report adds by listing a cost line once per VAT
    account of its booking (and once per invoice total of a reused booking number);
    summing the report's VAT column overstates the return by that much. Repeated ledger
    rows count once, as in the report."""
    signed = signed_lines(distinct_rows(lines), rules)
    month = [F.year("trDt").cast("int").alias("year"), F.month("trDt").cast("int").alias("month")]
    in_report = report_rows.groupBy(
        F.col("FinancialYear").cast("int").alias("year"), F.month("PostingDate_Invoice").cast("int").alias("month")
    ).agg(F.sum("VAT_Amount_LocalCurrency").alias("report_vat"))
    reported_bookings = gross_totals(signed, rules).select("nr").distinct()
    carried = (
        base_lines(signed, rules).join(reported_bookings, "nr", "left_semi")
        .groupBy(*month).agg(F.sum("saldo_vat").alias("line_vat"))
    )
    posted = vat_lines(signed, rules).groupBy(*month).agg(F.sum("saldo").alias("ledger_vat"))
    zero = F.lit(0)
    joined = in_report.join(carried, ["year", "month"], "full").join(posted, ["year", "month"], "full")
    return joined.filter(F.col("year").isNotNull()).select(
        "year", "month",
        *[F.coalesce(c, zero).cast("decimal(38,2)").alias(c) for c in ("report_vat", "line_vat", "ledger_vat")],
        (F.coalesce("report_vat", zero) - F.coalesce("line_vat", zero)).cast("decimal(38,2)").alias("report_excess"),
    )


# DuckDB statements of what the report operators return, over tables registered
# under their snapshot names; used to test the Spark plans.

COMPANY_PROFILE_SQL = """
SELECT h.mainCompanyName, h.curCode, h.mainTaxRegIdent, h.mainTaxRegistrationCountry, p.custSupID,
       p.custTransStreetname, p.custTransNumber, p.custTransCity, p.custTransPostalCode, p.custTransCountry
FROM company_header h JOIN ledger_parties p ON p.custSupName = h.mainCompanyName
"""

_WHOLE_INT = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"

_EXACT_FX_VAT = """CASE WHEN a.saldo <> 0 THEN CAST(CAST(
    (CASE WHEN a.saldo_vat < 0 THEN -1 ELSE 1 END) *
    ((2 * abs(CAST(a.saldo_vat * 100 AS HUGEINT) * CAST(a.saldo_fx * 100 AS HUGEINT)) + abs(CAST(a.saldo * 100 AS HUGEINT)))
     // (2 * abs(CAST(a.saldo * 100 AS HUGEINT))))
    AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) END"""

_AMOUNTS_SELECT = f"""
    CAST(round(g.saldo, 2) AS DECIMAL(28,2)) AS VAT_TotalAmount_LocalCurrency,
    CAST(round(a.saldo + a.saldo_vat, 2) AS DECIMAL(28,2)) AS VAT_GrossAmount_LocalCurrency,
    CAST(round(a.saldo, 2) AS DECIMAL(28,2)) AS VAT_BaseAmount_LocalCurrency,
    CAST(round(a.saldo_vat, 2) AS DECIMAL(28,2)) AS VAT_Amount_LocalCurrency,
    CAST(round(g.saldo_fx, 2) AS DECIMAL(28,2)) AS VAT_BaseAmount_ForeignCurrency,
    {_EXACT_FX_VAT} AS VAT_Amount_ForeignCurrency"""

_IDS_SELECT = f"""{_WHOLE_INT.format(c="g.nr")} AS OrderID,
    {_WHOLE_INT.format(c="a.transNr")} AS RecordID,
    g.jrnTp AS DocumentType"""

_DESCRIPTIVE_SELECT = """g.jrnID AS JournalCode, g."desc" AS JournalName, g.sourceID AS UserID,
    g.trDt AS PostingDate_Invoice, g.effDate AS DocumentDate_Invoice, CAST(year(g.trDt) AS INTEGER) AS FinancialYear,
    a.transDesc AS TransactionDescription, a.vatPerc AS VAT_Percentage, a.vatID AS VAT_ItemGroup,
    vc.vatDesc AS VAT_Group, 0 AS VAT_Amount_Deducted"""

_PARTY_CTE = """
profile AS (""" + COMPANY_PROFILE_SQL + """),
party_keys AS (SELECT DISTINCT custSupID FROM gross),
party_rows AS (
    SELECT k.custSupID AS key_id, p.*, h.custSupID AS h_custSupID, h.mainCompanyName AS h_mainCompanyName,
           h.curCode AS h_curCode, h.mainTaxRegIdent AS h_mainTaxRegIdent,
           h.mainTaxRegistrationCountry AS h_mainTaxRegistrationCountry, h.custTransCountry AS h_custTransCountry
    FROM party_keys k
    LEFT JOIN ledger_parties p ON p.custSupID = k.custSupID
    LEFT JOIN profile h ON TRUE
),
party_cols AS (
    SELECT DISTINCT key_id AS custSupID, h_mainCompanyName AS CompanyID, h_curCode AS CurrencyCode_LocalCurrency,
        CASE custSupTp WHEN 'S' THEN h_mainTaxRegIdent WHEN 'C' THEN custTaxRegIdent ELSE 'Error' END
            AS VAT_Buyer_VAT_Registration_Nr,
        CASE custSupTp WHEN 'S' THEN custTaxRegIdent WHEN 'C' THEN h_mainTaxRegIdent ELSE 'Error' END
            AS VAT_Seller_VAT_Registration_Nr,
        CASE custSupTp WHEN 'S' THEN h_custSupID WHEN 'C' THEN custSupID ELSE 'Error' END AS BuyVendor_SellCustomer_Code,
        CASE custSupTp WHEN 'S' THEN custSupID WHEN 'C' THEN h_custSupID ELSE 'Error' END AS PayVendor_BillCustomer_Code,
        custSupName AS PayVendor_BillCustomer_Name,
        custBillingStreetname || ' ' || custBillingNumber AS PayVendor_BillCustomer_Address,
        custBillingCity AS PayVendor_BillCustomer_City,
        custBillingPostalCode AS PayVendor_BillCustomer_PostCode,
        CASE custSupTp WHEN 'S' THEN h_mainTaxRegistrationCountry WHEN 'C' THEN custBillingCountry ELSE 'Error' END
            AS PayVendor_BillCustomer_Country,
        CASE custSupTp WHEN 'S' THEN coalesce(h_custTransCountry, h_mainTaxRegistrationCountry)
                       WHEN 'C' THEN coalesce(custTransCountry, custBillingCountry) ELSE 'Error' END AS Ship_to_Code,
        CASE WHEN custSupTp IN ('S', 'C') THEN custSupName ELSE 'Error' END AS Ship_to_Name,
        CASE WHEN h_custTransCountry IS NULL THEN custBillingStreetname || ' ' || custBillingNumber
             ELSE custTransStreetname || ' ' || custTransNumber END AS Ship_to_Address,
        CASE WHEN h_custTransCountry IS NULL THEN custBillingCity ELSE custTransCity END AS Ship_to_City,
        CASE WHEN h_custTransCountry IS NULL THEN custBillingPostalCode ELSE custTransPostalCode END AS Ship_to_PostCode,
        CASE custSupTp WHEN 'S' THEN coalesce(h_custTransCountry, h_mainTaxRegistrationCountry)
                       WHEN 'C' THEN coalesce(custTransCountry, custBillingCountry) ELSE 'Error' END AS Ship_to_Country,
        CASE custSupTp WHEN 'S' THEN coalesce(custTransCountry, custBillingCountry)
                       WHEN 'C' THEN coalesce(h_custTransCountry, h_mainTaxRegistrationCountry) ELSE 'Error' END
            AS Ship_From_Country
    FROM party_rows
)"""

REPORT_AMOUNTS_SQL = "WITH " + SIGNED_LINES_CTE + f"""
SELECT DISTINCT {_IDS_SELECT}, g.docRef AS DocumentID, g.curCode AS CurrencyCode_ForeignCurrency,
    a.accID AS COST_LedgerAccountCode, v.accID AS VAT_LedgerAccountCode, {_AMOUNTS_SELECT}
FROM gross g
LEFT JOIN base a ON a.nr = g.nr
LEFT JOIN (SELECT DISTINCT nr, accID FROM vat) v ON v.nr = g.nr
"""

REPORT_DESCRIPTIVE_SQL = "WITH " + SIGNED_LINES_CTE + f"""
SELECT DISTINCT {_IDS_SELECT}, {_DESCRIPTIVE_SELECT}
FROM gross g
LEFT JOIN base a ON a.nr = g.nr
LEFT JOIN vat_codes vc ON vc.vatID = a.vatID
"""

REPORT_PARTY_COLUMNS_SQL = "WITH " + SIGNED_LINES_CTE + "," + _PARTY_CTE + """
SELECT DISTINCT custSupID, """ + ", ".join(PARTY_REPORT_COLUMNS) + """
FROM party_cols
"""

VAT_REPORT_SQL = "WITH " + SIGNED_LINES_CTE + "," + _PARTY_CTE + f"""
SELECT DISTINCT pc.CompanyID, {_WHOLE_INT.format(c="a.transNr")} AS RecordID, g.docRef AS DocumentID,
    {_WHOLE_INT.format(c="g.nr")} AS OrderID, g.jrnTp AS DocumentType, g.jrnID AS JournalCode,
    g."desc" AS JournalName,
    CAST(round(g.saldo, 2) AS DECIMAL(28,2)) AS VAT_TotalAmount_LocalCurrency,
    CAST(round(a.saldo + a.saldo_vat, 2) AS DECIMAL(28,2)) AS VAT_GrossAmount_LocalCurrency,
    CAST(round(a.saldo, 2) AS DECIMAL(28,2)) AS VAT_BaseAmount_LocalCurrency,
    CAST(round(a.saldo_vat, 2) AS DECIMAL(28,2)) AS VAT_Amount_LocalCurrency,
    pc.CurrencyCode_LocalCurrency,
    CAST(round(g.saldo_fx, 2) AS DECIMAL(28,2)) AS VAT_BaseAmount_ForeignCurrency,
    {_EXACT_FX_VAT} AS VAT_Amount_ForeignCurrency,
    g.curCode AS CurrencyCode_ForeignCurrency, 0 AS VAT_Amount_Deducted, a.vatPerc AS VAT_Percentage,
    g.trDt AS PostingDate_Invoice, g.effDate AS DocumentDate_Invoice, CAST(year(g.trDt) AS INTEGER) AS FinancialYear,
    a.transDesc AS TransactionDescription, a.accID AS COST_LedgerAccountCode, v.accID AS VAT_LedgerAccountCode,
    pc.VAT_Buyer_VAT_Registration_Nr, pc.VAT_Seller_VAT_Registration_Nr, a.vatID AS VAT_ItemGroup,
    vc.vatDesc AS VAT_Group, g.sourceID AS UserID, pc.BuyVendor_SellCustomer_Code, pc.PayVendor_BillCustomer_Code,
    pc.PayVendor_BillCustomer_Name, pc.PayVendor_BillCustomer_Address, pc.PayVendor_BillCustomer_City,
    pc.PayVendor_BillCustomer_PostCode, pc.PayVendor_BillCustomer_Country, pc.Ship_to_Code, pc.Ship_to_Name,
    pc.Ship_to_Address, pc.Ship_to_City, pc.Ship_to_PostCode, pc.Ship_to_Country, pc.Ship_From_Country
FROM gross g
LEFT JOIN base a ON a.nr = g.nr
LEFT JOIN (SELECT DISTINCT nr, accID FROM vat) v ON v.nr = g.nr
LEFT JOIN vat_codes vc ON vc.vatID = a.vatID
LEFT JOIN party_cols pc ON pc.custSupID IS NOT DISTINCT FROM g.custSupID
"""

VAT_REPORT_BY_PERIOD_SQL = VAT_REPORT_SQL.replace("SELECT DISTINCT pc.CompanyID", "SELECT DISTINCT g.periodNumber, pc.CompanyID")

REPORT_VAT_VS_LEDGER_VAT_SQL = (
    "WITH report AS (" + VAT_REPORT_SQL + "), " + SIGNED_LINES_CTE + """,
r AS (SELECT FinancialYear AS year, CAST(month(PostingDate_Invoice) AS INTEGER) AS month,
             CAST(sum(VAT_Amount_LocalCurrency) AS DECIMAL(38,2)) AS report_vat
      FROM report GROUP BY 1, 2),
l AS (SELECT CAST(year(trDt) AS INTEGER) AS year, CAST(month(trDt) AS INTEGER) AS month,
             CAST(sum(saldo_vat) AS DECIMAL(38,2)) AS line_vat
      FROM (SELECT DISTINCT * FROM base) WHERE nr IN (SELECT nr FROM gross) GROUP BY 1, 2),
v AS (SELECT CAST(year(trDt) AS INTEGER) AS year, CAST(month(trDt) AS INTEGER) AS month,
             CAST(sum(saldo) AS DECIMAL(38,2)) AS ledger_vat
      FROM (SELECT DISTINCT * FROM vat) GROUP BY 1, 2),
k AS (SELECT year, month FROM r UNION SELECT year, month FROM l UNION SELECT year, month FROM v)
SELECT k.year, k.month, coalesce(r.report_vat, 0) AS report_vat, coalesce(l.line_vat, 0) AS line_vat,
       coalesce(v.ledger_vat, 0) AS ledger_vat,
       CAST(coalesce(r.report_vat, 0) - coalesce(l.line_vat, 0) AS DECIMAL(38,2)) AS report_excess
FROM k LEFT JOIN r USING (year, month) LEFT JOIN l USING (year, month) LEFT JOIN v USING (year, month)
WHERE k.year IS NOT NULL
"""
)

DUPLICATE_RECORDS_SQL = (
    "SELECT RecordID, DocumentType, count(*) AS count FROM (" + VAT_REPORT_SQL + ") AS report "
    "GROUP BY RecordID, DocumentType HAVING count(*) > 1"
)
