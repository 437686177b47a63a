"""Streaming jobs: late-qualifying memo lines, repeated rows across micro-batches,
and a restart from the checkpoint between deliveries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.ledgers import GOLDEN_LINES, lines_df, vat_codes_df
from vatlens.operators import analytics, postings, quality
from vatlens.streaming import ledger_streams as streams


def _deliver(spark, source, name, rows):
    lines_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(source, "_staging", name))
    staging = os.path.join(source, "_staging", name)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staging, part), os.path.join(source, name + ".parquet"))


def _folders(root, name):
    return streams.StreamFolders(os.path.join(root, name, "checkpoint"), os.path.join(root, name, "sink"))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _waves():
    memo_uncoded = [r for r in GOLDEN_LINES if r[0] == "4" and r[7] is None]
    memo_coded = [r for r in GOLDEN_LINES if r[0] == "4" and r[7] is not None]
    rest = [r for r in GOLDEN_LINES if r[0] != "4"]
    # The uncoded memo lines arrive first; the line that makes booking 4 VAT-relevant
    # arrives in a later wave, together with a repeat of an earlier row.
    return [memo_uncoded + rest[:10], rest[10:] + [rest[0]], memo_coded]


def test_streams_match_batch_results_across_a_restart(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    codes = vat_codes_df(spark)
    for i, wave in enumerate(_waves()):
        _deliver(spark, source, f"wave{i}", wave)
        streams.start_period_totals(spark, source, _folders(scratch, "totals"), 1, until_idle=True)
        streams.start_distinct_lines(spark, source, _folders(scratch, "distinct"), 1, until_idle=True)
        streams.start_signed_lines(spark, source, _folders(scratch, "signed"), 1, until_idle=True)
        streams.start_vat_return_summary(spark, _folders(scratch, "signed").sink, codes, _folders(scratch, "summary"),
                                         until_idle=True)
    everything = lines_df(spark, [r for wave in _waves() for r in wave])

    totals = spark.read.parquet(_folders(scratch, "totals").sink)
    assert _bag(totals) == _bag(streams.period_totals(everything))
    assert _bag(spark.read.parquet(_folders(scratch, "distinct").sink)) == _bag(quality.dedup_journal_lines(everything))
    signed = streams.read_signed_lines(spark, _folders(scratch, "signed").sink)
    expected = postings.signed_lines(everything).select(*postings.SIGNED_LINE_COLUMNS)
    assert _bag(signed) == _bag(expected)
    assert signed.filter(F.col("nr") == "4").count() == 4 and signed.filter(F.col("nr") == "5").count() == 0
    summary = spark.read.parquet(_folders(scratch, "summary").sink)
    assert _bag(summary) == _bag(analytics.vat_return_summary(everything, codes))


def _assert_validated(spark, folder, rows, codes):
    validated = quality.validate_lines(lines_df(spark, rows), codes)
    assert _bag(streams.quarantined_lines(spark, folder)) == _bag(quality.quarantine(validated))
    assert _bag(streams.clean_lines(spark, folder)) == _bag(quality.clean(validated))


def test_validated_tables_are_right_after_every_batch(spark, scratch):
    source, folder, codes = os.path.join(scratch, "source"), os.path.join(scratch, "validation"), vat_codes_df(spark)
    os.makedirs(source)
    # Made-up faults: an unknown side, alone at first, and a line without a number.
    odd = ("9", "P", "S1", "901", "40000", "X", "1.00", None, None, None)
    unnumbered = ("9", "P", "S1", None, "40000", "D", "1.00", None, None, None)
    waves = [GOLDEN_LINES[:5] + [odd], GOLDEN_LINES[3:7] + [odd, unnumbered], [GOLDEN_LINES[0]] * 3, [GOLDEN_LINES[0], unnumbered, odd], GOLDEN_LINES[20:]]
    received = []
    for i, wave in enumerate(waves):
        _deliver(spark, source, f"wave{i}", wave)
        streams.start_line_validation(spark, source, codes, folder, os.path.join(scratch, "checkpoint"), 1, until_idle=True)
        received += wave
        _assert_validated(spark, folder, received, codes)
    # A batch that was stopped before it was recorded as done runs again.
    last = len(waves) - 1
    streams.validate_batch(lines_df(spark, waves[last]), last, codes, folder)
    _assert_validated(spark, folder, received, codes)


def test_a_replayed_batch_moves_first_copies_once(spark, scratch):
    codes = vat_codes_df(spark)
    for batch_id, wave in ((0, GOLDEN_LINES[:3]), (1, GOLDEN_LINES[:2]), (1, GOLDEN_LINES[:2])):
        streams.validate_batch(lines_df(spark, wave), batch_id, codes, scratch)
    _assert_validated(spark, scratch, GOLDEN_LINES[:3] + GOLDEN_LINES[:2], codes)


def test_a_batch_is_written_from_one_read_without_being_cached(spark, scratch, monkeypatch):
    plans, write = [], quality.write_routed

    def planned(routed, *where):
        plans.append(routed._jdf.queryExecution().executedPlan().toString())
        return write(routed, *where)

    monkeypatch.setattr(quality, "write_routed", planned)
    for batch_id, wave in enumerate((GOLDEN_LINES[:3], GOLDEN_LINES[:2])):
        streams.validate_batch(lines_df(spark, wave), batch_id, vat_codes_df(spark), scratch)
    assert len(plans) == 2
    for plan in plans:
        assert "InMemoryTableScan" not in plan and "Union" not in plan and "BroadcastHashJoin" in plan


def test_distinct_lines_keep_only_keys_as_state_on_disk(spark, scratch):
    source, folders = os.path.join(scratch, "source"), _folders(scratch, "distinct")
    os.makedirs(source)
    _deliver(spark, source, "wave0", GOLDEN_LINES + GOLDEN_LINES[:2])
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    state = streams.start_distinct_lines(spark, source, folders, until_idle=True).lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == len(GOLDEN_LINES) and any("rocksdb" in name for name in state["customMetrics"])
    keys = spark.read.format("statestore").load(folders.checkpoint).select("key.*")
    assert keys.columns == ["transNr", "code"]
    assert spark.conf.get(setting) == before
