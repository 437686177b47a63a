"""Reading one company snapshot of the general-ledger export.

A snapshot is a folder holding the six tables as ``<prefix><table>.parquet``.
Every table is read with its fixed schema, so column types never depend on
what Parquet writer produced the file, and column names are resolved without
regard to case.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from vatlens.schemas import TABLES


class SnapshotError(ValueError):
    """A snapshot folder that cannot be reported on."""


def table_path(folder: str, name: str, prefix: str = "") -> str:
    return os.path.join(folder, f"{prefix}{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, prefix: str = "") -> DataFrame:
    """One table of a snapshot with its fixed schema (unknown names are read with the file's own)."""
    path = table_path(folder, name, prefix)
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@dataclass(frozen=True)
class Ledger:
    """The six tables of one snapshot."""

    lines: DataFrame
    parties: DataFrame
    company: DataFrame
    vat_codes: DataFrame
    accounts: DataFrame
    declared_totals: DataFrame


def _require_exists(spark: SparkSession, path: str) -> None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise SnapshotError(f"missing table: {path}")


def single_header(company: DataFrame) -> Row:
    """The company header's only row; any other number of rows raises :class:`SnapshotError`."""
    rows = company.limit(2).collect()
    if len(rows) != 1:
        raise SnapshotError(f"company_header must hold exactly one row, found {'several' if rows else 'none'}")
    return rows[0]


def load_ledger(
    spark: SparkSession, folder: str, prefix: str = "", validate: bool = True, file_names: dict[str, str] | None = None
) -> Ledger:
    """Read all six tables of a snapshot, ``<prefix><table>.parquet`` each; ``file_names``
    gives the file's name for tables that are stored under another one.

    With ``validate`` (the default) a missing table, or a company header that is
    not exactly one row, raises :class:`SnapshotError`; the header check reads at
    most two rows."""
    def stored_as(name: str) -> str:
        return (file_names or {}).get(name, name)

    if validate:
        for name in TABLES:
            _require_exists(spark, table_path(folder, stored_as(name), prefix))
    tables = {n: spark.read.schema(s).parquet(table_path(folder, stored_as(n), prefix)) for n, s in TABLES.items()}
    if validate:
        single_header(tables["company_header"])
    return Ledger(
        lines=tables["journal_lines"],
        parties=tables["ledger_parties"],
        company=tables["company_header"],
        vat_codes=tables["vat_codes"],
        accounts=tables["ledger_accounts"],
        declared_totals=tables["declared_totals"],
    )
