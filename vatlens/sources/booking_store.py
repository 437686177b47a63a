"""Ledger lines kept by booking number, so that reports and checks need not sort them again.

Almost every job groups or joins the ledger by booking. A table that is bucketed by booking
number has the lines of a booking in one bucket; jobs that read it skip that shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOKING = "nr"


def save_by_booking(lines: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Save ledger lines under the catalog name ``table`` as files in ``path``, in ``buckets`` files
    sorted by booking number, and return the saved table. Replaces an earlier table of that name.

    Choose ``buckets`` so that one holds 100 to 200 MB. A bucket is read by one task, so a ledger in
    which a single booking holds a large share of all lines is better left unbucketed."""
    by_booking = lines.repartition(buckets, BOOKING).write.mode("overwrite").format("parquet").option("path", path)
    by_booking.bucketBy(buckets, BOOKING).sortBy(BOOKING).saveAsTable(table)
    return lines.sparkSession.table(table)


def open_by_booking(spark: SparkSession, table: str, path: str, buckets: int) -> DataFrame:
    """The table that an earlier application saved in ``path`` with as many ``buckets``, entered into
    this session's catalog if it isn't there."""
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        place = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({BOOKING}) SORTED BY ({BOOKING}) INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(table)
