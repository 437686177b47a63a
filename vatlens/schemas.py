"""Fixed column types of the six tables of a flattened general-ledger export.

Every loader reads with these schemas instead of inferring them, so that a
snapshot always yields the same types and column names (matched without
regard to case when Spark resolves Parquet columns).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 2)
TOTAL = T.DecimalType(28, 2)


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


JOURNAL_LINES = T.StructType(
    _strings("jrnID", "jrnTp", "desc", "nr")
    + [T.StructField("periodNumber", T.IntegerType(), True)]
    + _strings("sourceID")
    + [T.StructField("trDt", T.DateType(), True)]
    + _strings("transNr", "transDesc", "accID", "docRef", "invRef")
    + [T.StructField("effDate", T.DateType(), True)]
    + _strings("custSupID")
    + [T.StructField("amnt", MONEY, True)]
    + _strings("amntTp", "vatID")
    + [T.StructField("vatPerc", RATE, True), T.StructField("vatAmnt", MONEY, True)]
    + _strings("vatAmntTp", "curCode")
    + [T.StructField("curAmnt", MONEY, True)]
)

LEDGER_PARTIES = T.StructType(
    _strings(
        "custSupID",
        "custSupName",
        "custSupTp",
        "custTaxRegIdent",
        "custBillingStreetname",
        "custBillingNumber",
        "custBillingCity",
        "custBillingPostalCode",
        "custBillingCountry",
        "custTransStreetname",
        "custTransNumber",
        "custTransCity",
        "custTransPostalCode",
        "custTransCountry",
    )
)

COMPANY_HEADER = T.StructType(
    _strings("mainCompanyIdent", "mainCompanyName", "mainTaxRegistrationCountry", "mainTaxRegIdent", "curCode")
    + [
        T.StructField("fiscalYear", T.IntegerType(), True),
        T.StructField("startDate", T.DateType(), True),
        T.StructField("endDate", T.DateType(), True),
        T.StructField("dateCreated", T.TimestampNTZType(), True),
    ]
    + _strings("softwareDesc", "softwareVersion")
)

VAT_CODES = T.StructType(
    _strings("vatID", "vatDesc")
    + [T.StructField("vatPerc", RATE, True)]
    + _strings("vatToPayAccID", "vatToClaimAccID")
)

LEDGER_ACCOUNTS = T.StructType(_strings("accID", "accDesc", "accTp", "leadCode", "leadDescription"))

DECLARED_TOTALS = T.StructType(
    [
        T.StructField("batchId", T.LongType(), True),
        T.StructField("periodNumber", T.IntegerType(), True),
        T.StructField("linesCount", T.LongType(), True),
        T.StructField("totalDebit", TOTAL, True),
        T.StructField("totalCredit", TOTAL, True),
        T.StructField("createdAt", T.TimestampNTZType(), True),
    ]
)

# Table name -> schema; the file of a table is "<prefix><name>.parquet" in a snapshot folder.
TABLES: dict[str, T.StructType] = {
    "journal_lines": JOURNAL_LINES,
    "ledger_parties": LEDGER_PARTIES,
    "company_header": COMPANY_HEADER,
    "vat_codes": VAT_CODES,
    "ledger_accounts": LEDGER_ACCOUNTS,
    "declared_totals": DECLARED_TOTALS,
}

LINE_COLUMNS: list[str] = JOURNAL_LINES.fieldNames()
PARTY_COLUMNS: list[str] = LEDGER_PARTIES.fieldNames()
