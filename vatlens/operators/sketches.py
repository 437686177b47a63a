"""Approximate summaries that trade exactness for a single cheap pass on very large
ledgers: distinct counts, percentiles and heavy hitters. All are mergeable
sketches computed with map-side partial aggregation, so no group of rows is
ever gathered in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatlens.operators.postings import base_lines, signed_lines
from vatlens.rules import DEFAULT_RULES, LedgerRules


def approx_distinct_parties_by_period(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct party ids per period (HyperLogLog++)."""
    return lines.groupBy("periodNumber").agg(
        F.approx_count_distinct("custSupID", rsd=relative_error).cast("double").alias("approx_parties")
    )


def approx_amount_percentiles(lines: DataFrame, accuracy: int = 10_000, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Median, 90th and 99th percentile of cost and revenue line amounts per journal type;
    each returned amount's rank is within ``1/accuracy`` of the exact rank."""
    base = base_lines(signed_lines(lines, rules), rules)
    q = F.percentile_approx("amnt", [0.5, 0.9, 0.99], accuracy)
    return base.groupBy("jrnTp").agg(F.count(F.lit(1)).alias("line_count"), q.alias("q")).select(
        "jrnTp", "line_count",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def heavy_hitter_parties(lines: DataFrame, report_share: float = 0.02, support: float = 0.01) -> DataFrame:
    """Party ids holding a large share of all lines.

    One pass of Spark's frequent-items sketch keeps at most ``1/support`` candidates
    and never misses an id above ``support``; only those candidates are then
    counted, with a broadcast semi join, and ids at or above ``report_share`` of all
    lines are reported."""
    total = lines.select(F.count(F.lit(1)).cast("double")).scalar()
    candidates = (
        lines.select("custSupID")
        .freqItems(["custSupID"], support)
        .select(F.explode("custSupID_freqItems").alias("custSupID"))
        .filter(F.col("custSupID").isNotNull())
    )
    counted = (
        lines.join(F.broadcast(candidates), "custSupID", "left_semi")
        .groupBy("custSupID")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
    )
    return (
        counted.withColumn("approx_share", F.col("approx_lines") / total)
        .filter(F.col("approx_share") >= report_share)
        .select("custSupID", "approx_lines", "approx_share")
    )
