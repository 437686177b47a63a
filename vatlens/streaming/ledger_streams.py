"""Structured Streaming jobs over ledger lines arriving as Parquet files.

Every job reads a folder of journal-line files as a stream (new files are new
micro-batches), keeps its progress and state in a checkpoint folder, and
writes to a sink that is exactly-once under restarts:

* running totals per period: a streaming aggregation whose complete result is
  rewritten by each micro-batch (the result has one row per period);
* distinct lines: streaming de-duplication into a file sink, whose commit log
  makes a replayed micro-batch write nothing twice;
* signed VAT-relevant lines: purchase and sales lines pass straight through,
  memo lines meet the memo bookings that carry VAT in a stream-stream join, so
  a memo line is emitted once its booking qualifies, in whichever order the
  lines arrive;
* the VAT return summary: a second stream over the signed-line sink,
  aggregated per period, journal type and VAT code;
* line validation: each micro-batch adds its rows to a clean or a quarantine table under
  its own batch id, so a replayed batch overwrites its own output; copies that arrived
  earlier are found in those tables, within the accounting periods of the batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vatlens.functions.amounts import side_sum
from vatlens.functions.rows import row_code, sent_if_few
from vatlens.operators import postings, quality
from vatlens.operators.analytics import summarize_vat_return
from vatlens.rules import DEFAULT_RULES, LedgerRules
from vatlens.schemas import JOURNAL_LINES, LINE_COLUMNS
from vatlens.session import open_folders
from vatlens.sources import files

# A line is told from others by its number and the code of its whole row; see quality.with_copy_counts.
LINE_KEY = ["transNr", "code"]


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint and writes its sink."""

    checkpoint: str
    sink: str


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Journal lines read as a stream from the Parquet files of ``source``."""
    reader = spark.readStream.schema(JOURNAL_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query: StreamingQuery, until_idle: bool) -> StreamingQuery:
    if until_idle:
        query.processAllAvailable()
        query.stop()
    return query


# Running totals per period.

def period_totals(lines: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    return lines.groupBy("periodNumber").agg(
        F.count(F.lit(1)).alias("line_count"),
        side_sum("amnt", rules.debit, zero=True).cast("decimal(38,2)").alias("debit_total"),
        side_sum("amnt", rules.credit, zero=True).cast("decimal(38,2)").alias("credit_total"),
    )


def _overwrite_each_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return write


def start_period_totals(
    spark: SparkSession, source: str, folders: StreamFolders, files_per_batch: int | None = None,
    until_idle: bool = False,
) -> StreamingQuery:
    """Keep line counts and debit and credit totals per period up to date. No row is
    dropped for lateness: the aggregation has no watermark, and its state holds one
    row per period."""
    query = (
        period_totals(line_stream(spark, source, files_per_batch))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(_overwrite_each_batch(folders.sink))
        .start()
    )
    return _run(query, until_idle)


# Distinct lines.

# State that grows with the ledger is kept on the executors' disks, with a bound on the memory used.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk; the session's own settings come back after."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_distinct_lines(
    spark: SparkSession, source: str, folders: StreamFolders, files_per_batch: int | None = None,
    until_idle: bool = False,
) -> StreamingQuery:
    """Write each distinct line once to an append-only Parquet sink, however far apart
    its copies arrive. The de-duplication state keeps the line number and row code of every
    distinct line seen, on disk; two different lines with the same number are taken for copies
    with a chance of 2^-64."""
    distinct = (
        line_stream(spark, source, files_per_batch)
        .withColumn("code", row_code(LINE_COLUMNS))
        .dropDuplicates(LINE_KEY)
        .select(*LINE_COLUMNS)
    )
    with _state_on_disk(spark):
        query = (
            distinct.writeStream.outputMode("append")
            .format("parquet")
            .option("checkpointLocation", folders.checkpoint)
            .option("path", folders.sink)
            .start()
        )
    return _run(query, until_idle)


# Signed VAT-relevant lines.

def signed_line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                       rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Signed VAT-relevant lines as a stream: invoices pass through; memo lines are
    joined (stream-stream, inner) with the first VAT-coded memo line of their booking."""
    lines = line_stream(spark, source, files_per_batch)
    invoices = lines.filter(F.col("jrnTp").isin(*rules.invoice_journals))
    memo_lines = lines.filter(F.col("jrnTp") == rules.memo)
    qualifying = (
        line_stream(spark, source, files_per_batch)
        .filter((F.col("jrnTp") == rules.memo) & F.col("vatID").isNotNull())
        .select(F.col("nr").alias("qualified_nr"))
        .dropDuplicates(["qualified_nr"])
    )
    memos = memo_lines.join(qualifying, memo_lines["nr"] == qualifying["qualified_nr"], "inner").select(*LINE_COLUMNS)
    return postings.sign_lines(invoices.unionByName(memos), rules)


def start_signed_lines(
    spark: SparkSession, source: str, folders: StreamFolders, files_per_batch: int | None = None,
    until_idle: bool = False, rules: LedgerRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Write signed VAT-relevant lines, all columns, to an append-only Parquet sink."""
    query = (
        signed_line_stream(spark, source, files_per_batch, rules)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", folders.checkpoint)
        .option("path", folders.sink)
        .start()
    )
    return _run(query, until_idle)


def read_signed_lines(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*postings.SIGNED_LINE_COLUMNS)


# VAT return summary over the signed-line sink.

def start_vat_return_summary(
    spark: SparkSession, signed_sink: str, vat_codes: DataFrame, folders: StreamFolders,
    until_idle: bool = False, rules: LedgerRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Keep the VAT return summary up to date from the signed-line sink of
    :func:`start_signed_lines`, read as a stream of its committed files."""
    schema = spark.read.parquet(signed_sink).schema
    signed = spark.readStream.schema(schema).parquet(signed_sink)
    base = postings.base_lines(signed, rules)
    summary = summarize_vat_return(base, vat_codes)
    query = (
        summary.writeStream.outputMode("complete")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(_overwrite_each_batch(folders.sink))
        .start()
    )
    return _run(query, until_idle)


# Line validation.

ROUTED_LINES = T.StructType(
    [*JOURNAL_LINES.fields, T.StructField("code", T.LongType()), T.StructField("problems", T.ArrayType(T.StringType()))]
    + [T.StructField("batch", T.LongType()), T.StructField("route", T.StringType()), T.StructField("period", T.IntegerType())]
)
NO_PERIOD = -1


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    table = os.path.join(folder, "lines")
    return spark.read.schema(ROUTED_LINES).parquet(table) if files.exists(spark, table) else spark.createDataFrame([], ROUTED_LINES)


def _repeated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("number string, line_code bigint, moved boolean").parquet(path)


def _same_line() -> Column:
    return (F.col("code") == F.col("line_code")) & F.col("transNr").eqNullSafe(F.col("number"))


def validate_batch(batch: DataFrame, batch_id: int, vat_codes: DataFrame, folder: str, rules: LedgerRules = DEFAULT_RULES) -> None:
    """Add the lines of one micro-batch to the clean and quarantine tables in ``folder``.

    Copies of a line are equal in all columns, so they lie in the same accounting period: only
    line numbers and row codes of the batch's periods are read to find copies that arrived
    earlier. A first copy that was clean until now is written to the quarantine with the others,
    and its key to ``repeated``, which :func:`clean_lines` leaves out. Nothing written by earlier
    batches is changed, so a batch that is run again gives the same result.

    The batch is read twice, for its row codes and to be written, and never held in memory. First
    copies are taken from the quarantined lines just written, which hold an equal one."""
    spark = batch.sparkSession
    coded = batch.select(
        *LINE_COLUMNS, row_code(LINE_COLUMNS).alias("code"), F.coalesce("periodNumber", F.lit(NO_PERIOD)).alias("period")
    )
    periods = [r["period"] for r in coded.select("period").distinct().collect()]
    earlier = _routed(spark, folder).filter((F.col("batch") < batch_id) & F.col("period").isin(periods))
    copies = coded.select(*LINE_KEY, F.lit("batch").alias("seen")).unionByName(earlier.select(*LINE_KEY, F.col("route").alias("seen")))
    arrived, before = F.count_if(F.col("seen") == "batch"), F.count_if(F.col("seen") != "batch")
    path = os.path.join(folder, "repeated", f"batch={batch_id}")
    copies.groupBy(F.col("transNr").alias("number"), F.col("code").alias("line_code")).agg(
        arrived.alias("arrived"), before.alias("before"), F.bool_or(F.col("seen") == "clean").alias("was_clean")
    ).filter((F.col("arrived") > 0) & (F.col("arrived") + F.col("before") > 1)).select(
        "number", "line_code", (F.col("was_clean") & (F.col("before") == 1)).alias("moved")
    ).write.mode("overwrite").parquet(path)

    repeated = sent_if_few(_repeated(spark, path))
    counted = coded.join(repeated, _same_line(), "left")
    flagged = quality.flag_lines(counted, vat_codes, F.when(F.col("line_code").isNotNull(), 2).otherwise(1), rules)
    table = os.path.join(folder, "lines", f"batch={batch_id}")
    with open_folders(spark):
        quality.write_routed(flagged.select(*LINE_COLUMNS, "code", "problems", "period"), table, "period")
    written = _routed(spark, folder).filter((F.col("batch") == batch_id) & (F.col("route") == "quarantine")).drop("batch")
    moved = written.join(repeated.filter("moved"), _same_line(), "left_semi").dropDuplicates(LINE_KEY)
    moved.write.mode("append").partitionBy("route", "period").parquet(table)


def start_line_validation(
    spark: SparkSession, source: str, vat_codes: DataFrame, folder: str, checkpoint: str,
    files_per_batch: int | None = None, until_idle: bool = False, rules: LedgerRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Validate lines as they arrive. After each micro-batch :func:`clean_lines` and
    :func:`quarantined_lines` give the tables of all lines received so far. The stream keeps no
    state besides these tables."""
    query = (
        line_stream(spark, source, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: validate_batch(batch, batch_id, vat_codes, folder, rules))
        .start()
    )
    return _run(query, until_idle)


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without problems, of which no copy has arrived."""
    repeated = _repeated(spark, os.path.join(folder, "repeated")).filter("moved")
    return _routed(spark, folder).filter(F.col("route") == "clean").join(repeated, _same_line(), "left_anti").select(*LINE_COLUMNS)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with problems, one row per copy; 'repeated' once a copy has arrived, whichever came first."""
    repeated = _repeated(spark, os.path.join(folder, "repeated")).select("number", "line_code").distinct()
    found = _routed(spark, folder).filter(F.col("route") == "quarantine").join(repeated, _same_line(), "left")
    again = F.when(F.col("line_code").isNotNull(), F.array(F.lit("repeated"))).otherwise(F.array().cast("array<string>"))
    return quality.quarantine(found.withColumn("problems", F.array_sort(F.array_union("problems", again))))


# DuckDB statement of the running period totals once the whole table has arrived.
PERIOD_TOTALS_SQL = """
SELECT periodNumber, count(*) AS line_count,
       CAST(coalesce(sum(CASE WHEN amntTp = 'D' THEN amnt END), 0) AS DECIMAL(38,2)) AS debit_total,
       CAST(coalesce(sum(CASE WHEN amntTp = 'C' THEN amnt END), 0) AS DECIMAL(38,2)) AS credit_total
FROM journal_lines GROUP BY periodNumber
"""
