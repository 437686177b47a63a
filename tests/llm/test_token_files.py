"""Token files: the code against exhaustive search, and exact round trips."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from vatlens.llm import token_files

END = 2


def cheapest_total(counts, longest):
    """Least total length over all code lengths that Kraft's inequality allows."""
    options = itertools.product(range(1, longest + 1), repeat=len(counts))
    return min(sum(c * n for c, n in zip(counts, ls)) for ls in options if sum(2.0 ** -n for n in ls) <= 1)


@pytest.mark.parametrize("counts", [[5, 5], [1, 1, 1], [1, 2, 4, 8, 16], [9, 1, 1, 1, 1, 1], [1, 1, 2, 3, 5, 8]])
@pytest.mark.parametrize("longest", [3, 4, 5])
def test_code_is_optimal_within_its_limit(counts, longest):
    lengths = token_files.code_lengths(np.array(counts), longest)
    assert lengths.max() <= longest and sum(2.0 ** -lengths) <= 1
    assert (lengths * counts).sum() == cheapest_total(counts, longest)


def test_code_of_one_and_of_too_many_tokens():
    assert token_files.code_lengths(np.array([7])).tolist() == [1]
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(5), 2)


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 5000])
def test_packed_ids_come_back(count):
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, count), 60_000).astype(np.int64)
    tokens, counts = np.unique(np.append(ids, [3, 4]), return_counts=True)
    code = token_files.CanonicalCode(tokens, token_files.code_lengths(counts))
    packed, checkpoints = token_files.pack(ids, *code.encoder())
    assert token_files.unpack(packed, checkpoints, count, *code.decoder()).tolist() == ids.tolist()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: null and repeated ids, null, empty, blank and very long texts."""
    rng = random.Random(5)
    words = ["alpha", "Don't", "naïve", "x\tY", "日本", "  ", "3,14", "<|endoftext|>", "éa", "ΟΔΟΣ"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(40)))) for i in range(50, 0, -1)]
    rows += [(7, "again"), (7, "again"), (None, "no id"), (60, None), (61, ""), (62, " \n "), (63, " ".join(rng.choices(words, k=150_000)))]
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, ids string")


@pytest.mark.parametrize("vocabulary, spaces", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_files_hold_the_tokenizer_ids_in_order(spark, scratch, docs, vocabulary, spaces):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(path := os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    folder = os.path.join(scratch, "tokens")
    token_files.write_tokens(docs, folder, path, END, cut_at_spaces=spaces)
    rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    want = [(r["doc_id"], tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [END]) for r in docs.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert [r["n_tokens"] for r in rows] == [len(ids) for _, ids in got]
    assert [r["start"] for r in rows] == [0, *itertools.accumulate(len(ids) for _, ids in got)][:-1]
    assert [i for i, _ in got] == sorted((i for i, _ in got), key=lambda i: (i is not None, i))


def test_documents_over_several_blocks_and_files_keep_their_places(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 64)
    rows = spark.range(2000, 0, -1).selectExpr("id AS doc_id", "repeat('word ', CAST(id % 9 AS INT)) AS text").repartition(7)
    folder = os.path.join(scratch, "tokens")
    token_files.write_tokens(rows, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END)
    got = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], r["n_tokens"]) for r in got] == [(i, i % 9 + 1) for i in range(1, 2001)]
    assert [r["start"] for r in got] == [0, *itertools.accumulate(i % 9 + 1 for i in range(1, 2000))]


def test_empty_table_gives_empty_files(spark, scratch, docs):
    folder = os.path.join(scratch, "tokens")
    token_files.write_tokens(docs.limit(0), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END)
    assert token_files.read_tokens(spark, folder).collect() == []
