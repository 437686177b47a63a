"""Validation and de-duplication of raw ledger lines.

Repeated rows are found by a 64-bit code of the whole row: only the line number and the
code are shuffled to count copies, and only codes met more than once are stored and joined
back. A short table of them is broadcast and whole lines stay where they are; a long one is left
to Spark, which shuffles both sides, and AQE splits large groups of copies. No group is ever gathered into a single row or array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatlens.functions.rows import distinct_rows, row_code, sent_if_few
from vatlens.functions.text import digits_only
from vatlens.rules import DEFAULT_RULES, LedgerRules
from vatlens.schemas import LINE_COLUMNS
from vatlens.session import materialized

JOURNAL_TYPES = ("P", "S", "M", "B", "G")

VALIDATED_COLUMNS = ["transNr", "nr", "problems"]


def dedup_journal_lines(lines: DataFrame) -> DataFrame:
    """One copy of each distinct line (all columns compared, NULLs equal)."""
    return distinct_rows(lines.select(*LINE_COLUMNS))


def with_copy_counts(lines: DataFrame) -> DataFrame:
    """Every line with ``copies``, the number of identical lines in ``lines``, itself included.

    Lines count as identical when line number and row code are equal; two different lines
    with the same number are taken for copies with a chance of 2^-64."""
    coded = lines.select(*LINE_COLUMNS, row_code(LINE_COLUMNS).alias("code"))
    repeated = (
        coded.groupBy(F.col("transNr").alias("number"), F.col("code").alias("repeated_code"))
        .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    )
    same = (F.col("code") == F.col("repeated_code")) & F.col("transNr").eqNullSafe(F.col("number"))
    return coded.join(sent_if_few(materialized(repeated, "repeated-lines")), same, "left").select(*LINE_COLUMNS, F.coalesce("copies", F.lit(1)).alias("copies"))


def _not_exactly(c: str, values: tuple[str, ...]) -> Column:
    return ~F.coalesce(F.col(c).isin(*values), F.lit(False))


def _not_digits(c: str) -> Column:
    return ~F.coalesce(digits_only(c), F.lit(False))


def line_problems(rules: LedgerRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """(code, condition) pairs of the row-level checks; needs the ``known_vat`` flag column."""
    return [
        ("account", _not_digits("accID")),
        ("booking_number", _not_digits("nr")),
        ("journal_type", _not_exactly("jrnTp", JOURNAL_TYPES)),
        ("line_number", _not_digits("transNr")),
        ("side", _not_exactly("amntTp", (rules.debit, rules.credit))),
        ("vat_code", F.col("vatID").isNotNull() & (F.col("vatID") != "") & ~F.col("known_vat")),
        ("vat_side", F.col("vatID").isNotNull() & _not_exactly("vatAmntTp", (rules.debit, rules.credit))),
    ]


def flag_lines(lines: DataFrame, vat_codes: DataFrame, copies: Column, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Lines with a ``problems`` array (codes in ascending order, empty when the line is fine).

    ``copies`` is the number of identical copies of the line; more than one adds 'repeated'."""
    codes = vat_codes.select("vatID").distinct().withColumn("known_vat", F.lit(True))
    checked = lines.join(codes, "vatID", "left").withColumn("known_vat", F.coalesce("known_vat", F.lit(False)))
    checks = line_problems(rules) + [("repeated", copies > 1)]
    checks.sort(key=lambda item: item[0])
    flags = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    return checked.withColumn("problems", F.filter(flags, lambda x: x.isNotNull())).drop("known_vat")


def validate_lines(lines: DataFrame, vat_codes: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """All lines with their problem codes; 'repeated' marks every copy of a repeated row."""
    counted = with_copy_counts(lines)
    return flag_lines(counted, vat_codes, F.col("copies"), rules).select(*LINE_COLUMNS, "problems")


def quarantine(validated: DataFrame) -> DataFrame:
    return validated.filter(F.size("problems") > 0).select(*VALIDATED_COLUMNS)


def clean(validated: DataFrame) -> DataFrame:
    return validated.filter(F.size("problems") == 0).select(*LINE_COLUMNS)


# DuckDB statements of what the operators above return, over tables registered
# under their snapshot names; used to test the Spark plans.

DEDUP_JOURNAL_LINES_SQL = "SELECT DISTINCT * FROM journal_lines"

LEDGER_LINE_VALIDATION_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY ALL_COLUMNS) AS copies FROM journal_lines),
p AS (
    SELECT transNr, nr, list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(accID, '[0-9]+'), false) THEN 'account' END,
        CASE WHEN NOT coalesce(regexp_full_match(nr, '[0-9]+'), false) THEN 'booking_number' END,
        CASE WHEN NOT coalesce(jrnTp IN ('P', 'S', 'M', 'B', 'G'), false) THEN 'journal_type' END,
        CASE WHEN NOT coalesce(regexp_full_match(transNr, '[0-9]+'), false) THEN 'line_number' END,
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN NOT coalesce(amntTp IN ('D', 'C'), false) THEN 'side' END,
        CASE WHEN vatID IS NOT NULL AND vatID <> '' AND vatID NOT IN (SELECT vatID FROM vat_codes WHERE vatID IS NOT NULL)
             THEN 'vat_code' END,
        CASE WHEN vatID IS NOT NULL AND NOT coalesce(vatAmntTp IN ('D', 'C'), false) THEN 'vat_side' END
    ], lambda x: x IS NOT NULL) AS problems
    FROM c
)
SELECT * FROM p WHERE len(problems) > 0
""".replace("ALL_COLUMNS", ", ".join('"desc"' if c == "desc" else c for c in LINE_COLUMNS))


def write_routed(validated: DataFrame, folder: str, *within: str) -> str:
    """Write validated lines once, routed by outcome into ``route=clean`` (lines without
    problems) and ``route=quarantine`` (flagged lines, with their problem codes), and there into
    a folder per value of the columns ``within``."""
    routed = validated.withColumn(
        "route", F.when(F.size("problems") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    routed.write.mode("overwrite").partitionBy("route", *within).parquet(folder)
    return folder


def read_clean(spark, folder: str) -> DataFrame:
    return spark.read.parquet(folder).filter(F.col("route") == "clean").select(*LINE_COLUMNS)


def read_quarantine(spark, folder: str) -> DataFrame:
    return spark.read.parquet(folder).filter(F.col("route") == "quarantine").select(*VALIDATED_COLUMNS)
