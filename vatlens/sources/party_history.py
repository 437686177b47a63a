"""The history of party records over dated party lists.

A ledger export carries the parties as they are on its day. Each list that arrives is fitted
into a stored history by its date, so that an invoice can be reported with the VAT number and
address that were valid then. The history has one row per record (all columns of a party
together, nulls equal) and unbroken run of lists that hold it: ``valid_from`` is the date of the
run's first list, ``valid_to`` that of the first later list without the record, null while there
is none. A party with two addresses has two records at once.

A list only changes runs that touch its neighbours by date. Those meet the list in one
aggregation by record; all other rows are copied without a shuffle.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatlens.schemas import PARTY_COLUMNS
from vatlens.sources import versions

HISTORY = ", ".join(f"{c} string" for c in PARTY_COLUMNS) + ", valid_from date, valid_to date"


def party_history(spark: SparkSession, table: str) -> DataFrame:
    """The stored history; empty before the first list."""
    version = versions.current_version(spark, table)
    if version is None:
        return spark.createDataFrame([], HISTORY)
    return spark.read.schema(HISTORY).parquet(os.path.join(version, "records"))


def list_dates(spark: SparkSession, table: str) -> DataFrame:
    """The dates of all lists in the history, empty lists included."""
    version = versions.current_version(spark, table)
    if version is None:
        return spark.createDataFrame([], "list_date date")
    return spark.read.schema("list_date date").parquet(os.path.join(version, "lists"))


def valid_on(day: Column) -> Column:
    """Whether a row of the history is valid on ``day``; never for a null."""
    return F.coalesce((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)), F.lit(False))


def add_party_list(parties: DataFrame, table: str, day: dt.date) -> str:
    """Fit the party list of ``day`` into the history stored at ``table``.

    Lists may arrive in any order. One that arrives again changes nothing; a different list for
    a date that the history has replaces the earlier one. Copies within a list count once, and
    an empty list ends all records. Returns the folder of the new version."""
    spark = parties.sparkSession
    history, dates = party_history(spark, table), list_dates(spark, table)
    at = F.lit(day)
    date = F.col("list_date")
    neighbours = dates.agg(F.max(F.when(date < at, date)), F.min(F.when(date > at, date))).first()
    before, after = (F.lit(d).cast("date") for d in neighbours)

    touched = valid_on(before) | valid_on(at) | valid_on(after)
    run = F.struct("valid_from", "valid_to")
    known = history.filter(touched).select(
        *PARTY_COLUMNS, F.when(valid_on(before), run).alias("left"), F.when(valid_on(after), run).alias("right"), F.lit(False).alias("held")
    )
    listed = parties.select(*PARTY_COLUMNS, F.lit(True).alias("held"))
    records = known.unionByName(listed, allowMissingColumns=True).groupBy(*PARTY_COLUMNS).agg(
        F.max("left").alias("left"), F.max("right").alias("right"), F.max("held").alias("held")
    )

    def when_run(condition: Column, start: Column, end: Column) -> Column:
        return F.when(condition, F.struct(start.alias("valid_from"), end.alias("valid_to")))

    left, right, held = F.col("left"), F.col("right"), F.col("held")
    runs = F.array_compact(F.array(
        when_run(held, F.coalesce(left["valid_from"], at), F.when(right.isNotNull(), right["valid_to"]).otherwise(after)),
        when_run(~held & left.isNotNull(), left["valid_from"], at),
        when_run(~held & right.isNotNull(), after, right["valid_to"]),
    ))
    updated = history.filter(~touched).unionByName(records.select(*PARTY_COLUMNS, F.inline(runs)))

    version = versions.new_version(spark, table)
    updated.write.parquet(os.path.join(version, "records"))
    dates.union(spark.range(1).select(at)).distinct().coalesce(1).write.parquet(os.path.join(version, "lists"))
    versions.publish_version(spark, table, version)
    return version


def parties_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The party list valid on ``day``, in the form that the VAT report takes."""
    return history.filter(valid_on(F.lit(day))).select(*PARTY_COLUMNS)


def with_party_then(lines: DataFrame, history: DataFrame, day: str = "effDate") -> DataFrame:
    """``lines`` with the party record valid on the date in column ``day``.

    A line appears once for each record that its party had then, and once with nulls if it had
    none, as for a line without party or date."""
    then = valid_on(lines[day]) & (lines["custSupID"] == history["custSupID"])
    return lines.join(history, then, "left").drop(history["custSupID"])


# DuckDB statement of the history of a table party_lists(list_date, party columns) that holds all lists.
PARTY_HISTORY_SQL = """
WITH dates AS (
    SELECT list_date, row_number() OVER (ORDER BY list_date) AS k, lead(list_date) OVER (ORDER BY list_date) AS later
    FROM (SELECT DISTINCT list_date FROM party_lists)
),
held AS (SELECT DISTINCT * FROM party_lists JOIN dates USING (list_date)),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY PARTY ORDER BY k) AS run FROM held)
SELECT PARTY, min(list_date) AS valid_from,
       CASE WHEN max(k) < (SELECT max(k) FROM dates) THEN max(later) END AS valid_to
FROM runs GROUP BY PARTY, run
""".replace("PARTY", ", ".join(PARTY_COLUMNS))
