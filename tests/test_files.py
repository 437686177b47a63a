"""File sources and sinks: exact round trips, single files, replacement and edge cases."""

from __future__ import annotations

import json
import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.ledgers import company_df, lines_df, parties_df, vat_codes_df
from vatlens.schemas import JOURNAL_LINES
from vatlens.session import open_folders
from vatlens.sources import files, line_store
from vatlens.sources.snapshot import SnapshotError, load_ledger, read_table


def _visible(folder):
    return sorted(os.listdir(folder))


def test_single_parquet_file_replaces_and_leaves_nothing_else(spark, scratch):
    target = os.path.join(scratch, "out", "lines.parquet")
    files.write_parquet(lines_df(spark).repartition(5), target, single_file=True)
    files.write_parquet(lines_df(spark).limit(3), target, single_file=True)
    assert _visible(os.path.join(scratch, "out")) == ["lines.parquet"]
    assert os.path.isfile(target) and spark.read.parquet(target).count() == 3


def test_single_file_of_no_rows(spark, scratch):
    target = os.path.join(scratch, "empty.parquet")
    files.write_parquet(lines_df(spark).limit(0), target, single_file=True)
    back = spark.read.parquet(target)
    assert back.count() == 0 and back.schema == JOURNAL_LINES


def _snapshot(spark, folder, company_rows=1, lines=None):
    (lines if lines is not None else lines_df(spark)).write.parquet(os.path.join(folder, "journal_lines.parquet"))
    parties_df(spark).write.parquet(os.path.join(folder, "ledger_parties.parquet"))
    company = company_df(spark)
    for _ in range(company_rows - 1):
        company = company.unionByName(company_df(spark))
    (company if company_rows else company.limit(0)).write.parquet(os.path.join(folder, "company_header.parquet"))
    vat_codes_df(spark).write.parquet(os.path.join(folder, "vat_codes.parquet"))
    spark.createDataFrame([("40000", "Kosten", "P", "4", "Kosten")], "accID string, accDesc string, accTp string, "
                          "leadCode string, leadDescription string").write.parquet(
        os.path.join(folder, "ledger_accounts.parquet"))
    spark.createDataFrame([(1, 3, 25, 983.50, 983.50)], "batchId bigint, periodNumber int, linesCount bigint, "
                          "totalDebit double, totalCredit double").select(
        "batchId", "periodNumber", "linesCount", F.col("totalDebit").cast("decimal(28,2)"),
        F.col("totalCredit").cast("decimal(28,2)"), F.lit(None).cast("timestamp_ntz").alias("createdAt")).write.parquet(
        os.path.join(folder, "declared_totals.parquet"))


@pytest.mark.parametrize("rows", [0, 2])
def test_snapshot_needs_exactly_one_company_row(spark, scratch, rows):
    _snapshot(spark, scratch, company_rows=rows)
    with pytest.raises(SnapshotError):
        load_ledger(spark, scratch)


def test_snapshot_needs_every_table(spark, scratch):
    _snapshot(spark, scratch)
    assert load_ledger(spark, scratch).lines.count() == 25
    with pytest.raises(SnapshotError):
        load_ledger(spark, os.path.join(scratch, "nowhere"))


def test_merge_lines_is_idempotent(spark, scratch):
    lines = lines_df(spark)
    table = os.path.join(scratch, "table")
    line_store.merge_lines(spark, table, lines.filter(F.col("nr") < "5"))
    line_store.merge_lines(spark, table, lines.unionByName(lines))
    first = sorted(map(tuple, line_store.current_lines(spark, table).collect()))
    line_store.merge_lines(spark, table, lines)
    assert sorted(map(tuple, line_store.current_lines(spark, table).collect())) == first
    assert len(first) == 25


@pytest.mark.parametrize("first, second", [("nr < '5'", "nr < '7'"), ("nr < '7'", "nr < '3'"), ("nr < '3'", "nr >= '3'")])
def test_merge_lines_replaces_few_or_most_lines(spark, scratch, first, second):
    lines = lines_df(spark)
    unnumbered = lines.limit(1).withColumn("transNr", F.lit(None).cast("string"))
    table = os.path.join(scratch, "table")
    line_store.merge_lines(spark, table, lines.filter(first).unionByName(unnumbered))
    line_store.merge_lines(spark, table, lines.filter(second).withColumn("transDesc", F.lit("new")))
    merged = line_store.current_lines(spark, table)
    new = {r[0] for r in lines.filter(second).select("transNr").collect()}
    old = {r[0] for r in lines.filter(first).select("transNr").collect()} - new
    assert sorted(r[0] for r in merged.filter("transNr IS NOT NULL").select("transNr").collect()) == sorted(old | new)
    assert {r[0] for r in merged.filter("transDesc = 'new'").select("transNr").collect()} == new
    assert merged.filter("transNr IS NULL").count() == 1


def test_merge_lines_compares_rows_only_where_a_number_repeats(spark, scratch, monkeypatch):
    compared = []
    merged = line_store.one_row_per_key
    monkeypatch.setattr(line_store, "one_row_per_key", lambda rows: (compared.append(rows.count()), merged(rows))[1])
    once = lines_df(spark).dropDuplicates(["transNr"])
    for delivery in (once, once.unionByName(once.limit(1))):
        line_store.merge_lines(spark, os.path.join(scratch, "table"), delivery)
    assert compared == [0, 2]


def test_rows_are_not_sorted_to_store_them_in_folders(spark):
    spark.sql("CREATE TABLE kept_in_folders (a BIGINT, part BIGINT) USING parquet PARTITIONED BY (part)")
    insert = "EXPLAIN INSERT INTO kept_in_folders SELECT id, id % 3 FROM range(9)"
    with open_folders(spark):
        assert "Sort [" not in spark.sql(insert).first()[0]
    assert "Sort [" in spark.sql(insert).first()[0]
    spark.sql("DROP TABLE kept_in_folders")


def test_refresh_one_period_keeps_the_others(spark, scratch, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "journal_lines")
    folder = os.path.join(scratch, "by-period")
    line_store.write_by_period(lines, folder)
    before = {r[0]: r[1] for r in line_store.lines_per_period(spark, folder).collect()}
    line_store.refresh_periods(lines.filter(F.col("periodNumber") == 12).limit(5), folder)
    after = {r[0]: r[1] for r in line_store.lines_per_period(spark, folder).collect()}
    assert after[12] == 5 and all(after[p] == before[p] for p in before if p != 12)
    line_store.refresh_periods(lines.filter(F.col("periodNumber") == 12).limit(7), folder, [3, 12])
    emptied = {r[0]: r[1] for r in line_store.lines_per_period(spark, folder).collect()}
    assert emptied == {p: 7 if p == 12 else n for p, n in before.items() if p != 3}


def test_snapshot_columns_match_without_regard_to_case(spark, scratch):
    _snapshot(spark, scratch)
    renamed = os.path.join(scratch, "renamed")
    os.makedirs(renamed)
    for name in os.listdir(scratch):
        if name.endswith(".parquet") and name != "journal_lines.parquet":
            os.rename(os.path.join(scratch, name), os.path.join(renamed, name))
    lines = spark.read.parquet(os.path.join(scratch, "journal_lines.parquet"))
    lines.select(*[F.col(c).alias(c.upper()) for c in lines.columns]).write.parquet(
        os.path.join(renamed, "journal_lines.parquet"))
    loaded = load_ledger(spark, renamed).lines
    assert loaded.columns == JOURNAL_LINES.fieldNames()
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, lines.collect()))


BROKEN = ['[{"a": 1}', '{"a": 1}', '[{"a": 1}] x', '[{"a": 1}] {', '[{"a": 1}]]', '[{"a": 1}]}', '[{"a": 1}], [1]', "[{'a': 1}]", "", " \n"]


def test_json_records_are_typed_and_must_fit(spark, scratch):
    # Made-up record files: values by key, missing keys, white space around the array.
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("m", T.DecimalType(18, 2)), T.StructField("d", T.DateType())])
    good, bad = os.path.join(scratch, "good.json"), os.path.join(scratch, "bad.json")
    with open(good, "w") as f:
        f.write('\n [{"m": 12345678901234.56, "a": 1, "more": []}, {"d": "2025-02-28"}] \n')
    with open(bad, "w") as f:
        f.write('[{"a": 1}, {"a": "one"}]')
    rows = files.read_json_records(spark, [good], schema).orderBy("pos").select("record.*").collect()
    assert [tuple(r) for r in rows] == [(1, Decimal("12345678901234.56"), None), (None, None, date(2025, 2, 28))]
    with pytest.raises(Exception, match="bad.json"):
        files.read_json_records(spark, [good, bad], schema).collect()
