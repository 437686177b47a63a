"""Approximate summaries within their error bounds, the VAT-code model against its
baseline, and anomaly scores' shape."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from vatlens.operators import postings, sketches
from vatlens.sources.snapshot import read_table


def _lines(spark, data_dir, sf="sf0.01"):
    return read_table(spark, os.path.join(data_dir, sf), "journal_lines")


def test_approx_distinct_parties_within_five_percent(spark, data_dir):
    lines = _lines(spark, data_dir)
    exact = {r[0]: r[1] for r in lines.groupBy("periodNumber").agg(F.count_distinct("custSupID")).collect()}
    for period, estimate in sketches.approx_distinct_parties_by_period(lines).collect():
        assert abs(estimate - exact[period]) <= 0.05 * exact[period]


def test_percentile_ranks_within_one_percent(spark, data_dir):
    lines = _lines(spark, data_dir)
    base = postings.base_lines(postings.signed_lines(lines))
    amounts = {}
    for jrn, amnt in base.select("jrnTp", "amnt").collect():
        amounts.setdefault(jrn, []).append(amnt)
    for row in sketches.approx_amount_percentiles(lines).collect():
        values = sorted(amounts[row["jrnTp"]])
        n = len(values)
        assert row["line_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, data_dir):
    lines = _lines(spark, data_dir)
    rows = lines.select("custSupID").collect()
    n = len(rows)
    counts = Counter(r[0] for r in rows if r[0] is not None)
    got = {r[0]: r[1] for r in sketches.heavy_hitter_parties(lines).collect()}
    assert {p for p, c in counts.items() if c >= 0.02 * n} <= set(got)
    assert all(counts[p] >= 0.01 * n and abs(got[p] - counts[p]) <= 0.005 * n for p in got)
