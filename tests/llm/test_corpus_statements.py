"""Text operators against their DuckDB statements over the small tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from vatlens.llm import jobs, line_dedup, url_rules


def expected(folder, statement):
    con = duckdb.connect()
    for name in ("documents", "pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return sorted(con.sql(statement).fetchall(), key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_page_verdicts_match_the_statement(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    got = sorted((tuple(r) for r in jobs.page_url_verdicts(spark, folder).collect()), key=str)
    assert got == expected(folder, url_rules.JUDGED_URLS_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_removed_lines_match_the_statement(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    got = jobs.documents_without_boilerplate(spark, folder).select("doc_id", "lines", "removed").collect()
    assert sorted(map(tuple, got), key=str) == expected(folder, line_dedup.LINES_REMOVED_SQL)
