"""Every stage of the corpus pipeline on small made-up documents, with odd rows and clashing columns."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

CLASHING = ["id", "label", "score", "lines", "removed", "size", "pass", "finish", "matches", "row", "hash", "lang_pred", "target"]
WORDS = {"en": "the and with this house water from over", "de": "der und mit dieses haus wasser von über"}


def sentence(rng, lang, words):
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice("abcdefg") for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: 40 of their own, one shared line, copies, a benchmark passage, odd rows."""
    rng, path = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    item = sentence(rng, "en", 30)
    rows = [(i, sentence(rng, lang, 40) + "\nShared by all", lang, f"s{i % 6}", 1) for i in range(40) for lang in ["en" if i % 2 else "de"]]
    rows += [(50, rows[7][1], "de", "s1", 1), (51, f"{sentence(rng, 'en', 20)} {item} {sentence(rng, 'en', 20)}", "en", "s2", 1)]
    rows += [rows[9], rows[9], (60, None, "en", "s1", None), (61, "", None, None, 0), (62, " 12 !", "en", None, 5), (None, sentence(rng, "de", 30), None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.concat(F.lit(c + " of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for c in CLASHING}).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def ids(rows):
    return sorted((r["doc_id"] for r in rows), key=lambda i: -1 if i is None else i)


def check_other_columns(rows):
    for r in rows:
        assert all(r[c] == f"{c} of {'none' if r['doc_id'] is None else r['doc_id']}" for c in CLASHING)


# What each stage takes away when it gets all documents.
GONE = {
    "identified": {60, 61, 62},
    "without_boilerplate": set(),
    "without_near_duplicates": {50, 61},  # texts without words are one group
    "without_benchmark": {51},
}


@pytest.mark.parametrize("name", GONE)
def test_filtering_stages(spark, folder, docs, name):
    result = getattr(pipeline, name)(spark, docs, folder)
    assert result.columns == docs.columns and result.dtypes == docs.dtypes
    rows = result.collect()
    assert ids(rows) == [i for i in ids(docs.collect()) if i not in GONE[name]]
    check_other_columns(rows)


def test_shared_lines_stay_once(spark, folder, docs):
    rows = pipeline.without_boilerplate(spark, docs, folder).collect()
    assert [r["doc_id"] for r in rows if "Shared" in (r["text"] or "")] == [0]
    assert all(r["n_chars"] == len(r["text"]) for r in rows if r["text"] is not None)


def test_mix_is_ordered_and_repeats_documents(spark, folder, docs):
    result = pipeline.mixed(spark, docs, folder)
    assert result.columns == [*docs.columns, "mix_pass", "mix_time"]
    rows = result.collect()
    check_other_columns(rows)
    times = [r["mix_time"] for r in rows]
    assert times == sorted(times) and {r["mix_pass"] for r in rows} == {1, 2}
    assert {60, 61, 62} <= set(ids(rows))


def test_whole_pipeline_keeps_clean_documents(spark, folder, docs):
    rows = pipeline.run(spark, folder).collect()
    check_other_columns(rows)
    assert not {50, 51, 60, 61, 62} & set(ids(rows))
    assert len({r["doc_id"] for r in rows}) > 25


@pytest.mark.parametrize("name", [stage.__name__ for _, stage in pipeline.STAGES])
def test_empty_tables(spark, folder, docs, name):
    assert getattr(pipeline, name)(spark, docs.limit(0), folder).collect() == []
