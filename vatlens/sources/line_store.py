"""Persistent stores of ledger lines: a line table merged by line number, and a
folder partitioned by accounting period.

The merged table is versioned: every merge writes a complete new version next
to the old ones and then publishes it by atomically replacing a small pointer
file. A merge stopped part way leaves an unpublished version that no reader
sees; applying the same delivery again produces the same table, so deliveries
can be re-applied safely after a restart.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatlens.functions.rows import sent_if_few
from vatlens.schemas import JOURNAL_LINES, LINE_COLUMNS
from vatlens.session import discard, materialized, open_folders, stored
from vatlens.sources import versions

KEY = "transNr"


def current_lines(spark: SparkSession, table: str) -> DataFrame:
    """The published version of a merged line table (empty before the first merge)."""
    version = versions.current_version(spark, table)
    if version is None:
        return spark.createDataFrame([], JOURNAL_LINES)
    return spark.read.schema(JOURNAL_LINES).parquet(version)


def one_row_per_key(delivery: DataFrame) -> DataFrame:
    """One row per line number; identical copies land once, and differing rows with
    the same number resolve to the greatest row, deterministically."""
    latest = delivery.groupBy(KEY).agg(F.max(F.struct(*[c for c in LINE_COLUMNS if c != KEY])).alias("row"))
    return latest.select(*[F.col(KEY) if c == KEY else F.col(f"row.{c}").alias(c) for c in LINE_COLUMNS])


def merge_lines(spark: SparkSession, table: str, delivery: DataFrame) -> str:
    """Insert the delivery's new line numbers and replace the rows of known ones.

    Line numbers alone are compared first. Whole lines are shuffled only where a number comes more than
    once in the delivery, or where both many lines of the table are replaced and many are kept.
    Returns the folder of the new version."""
    rows, current = delivery.select(*LINE_COLUMNS), current_lines(spark, table)
    arrived, held = F.count_if("arrived"), F.count_if(~F.col("arrived"))
    # A missing number never replaces another.
    numbers = rows.select(F.col(KEY).alias("number"), F.lit(True).alias("arrived")).unionByName(
        current.select(F.col(KEY).alias("number"), F.lit(False).alias("arrived"))
    ).groupBy("number").agg((arrived > 1).alias("repeated"), (held > 0).alias("held"), (
        (held > 0) & ((arrived == 0) | F.col("number").isNull())).alias("kept"))
    met, path = stored(numbers.filter("repeated OR held"), "line-numbers")
    same = F.col(KEY).eqNullSafe(F.col("number"))

    def having(condition: str) -> DataFrame:
        return sent_if_few(materialized(met.filter(condition).select("number"), "line-numbers"))

    repeated = having("repeated")
    incoming = rows.join(repeated, same, "left_anti").unionByName(one_row_per_key(rows.join(repeated, same, "left_semi")))
    few_kept = met.filter("held").agg(F.count_if("kept") < F.count_if(~F.col("kept"))).first()[0]
    kept = current.join(having("kept"), same, "left_semi") if few_kept else current.join(having("held AND NOT kept"), same, "left_anti")
    version = versions.new_version(spark, table)
    kept.unionByName(incoming).write.mode("overwrite").parquet(version)
    versions.publish_version(spark, table, version)
    discard(spark, path)
    return version


def write_by_period(lines: DataFrame, folder: str) -> str:
    """All lines as Parquet in ``folder``, one partition per accounting period,
    replacing whatever the folder held."""
    with open_folders(lines.sparkSession):
        lines.write.mode("overwrite").partitionBy("periodNumber").parquet(folder)
    return folder


def refresh_periods(lines: DataFrame, folder: str, periods: Iterable[int] = ()) -> str:
    """Rewrite only the periods present in ``lines`` and those named in ``periods``; every other
    period's partition stays as it was (dynamic partition overwrite). A named period without
    lines ends up empty."""
    emptied = set(periods)
    if emptied:
        emptied -= {r[0] for r in lines.select("periodNumber").distinct().collect()}
    for period in sorted(emptied):
        lines.drop("periodNumber").limit(0).write.mode("overwrite").parquet(f"{folder}/periodNumber={period}")
    with open_folders(lines.sparkSession):
        (
            lines.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("periodNumber")
            .parquet(folder)
        )
    return folder


def lines_per_period(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.parquet(folder)
        .groupBy(F.col("periodNumber").cast("int").alias("periodNumber"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
