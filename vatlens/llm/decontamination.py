"""Benchmark passages inside documents.

A document's candidate windows are as long as a benchmark item and lie where document and
item share a run of five words; no other window can be similar enough. Each window's SimHash
is looked up in a multi-index of the items' SimHashes, and the items within the radius are
compared with it exactly, by the weights of all their runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatlens.llm.lookup import KeyIndex
from vatlens.llm.words import byte_classes, mixed, shingle_codes, slices, word_codes
from vatlens.session import discard, stored

# Words are runs of letters and digits; everything else in ASCII separates them.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

# Fingerprints have 256 bits. Of two texts with similarity 0.8 about 38 differ, 6 more or less; 71
# bits lie more than five standard deviations off, and unrelated texts differ in about 128.
WORDS = 4
RADIUS = 71
# Two fingerprints within the radius differ in at most an eighth of it in one of eight blocks.
BLOCKS = 8
MATCHES = "array<struct<item_id:bigint,similarity:double,first_word:bigint,words:bigint>>"


def simhash(codes: np.ndarray) -> np.ndarray:
    """Majority of each of 256 bits over the codes, repeats included, as four numbers."""
    salts = np.arange(WORDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = np.unpackbits(mixed(codes[:, None] + salts).view(np.uint8), axis=1, bitorder="little")
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(codes), bitorder="little").view(np.uint64)


def weighted_similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of codes, a code weighing its number of places."""
    a, m = np.unique(one, return_counts=True)
    b, n = np.unique(other, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = np.minimum(m[i], n[j]).sum()
    return float(common / (len(one) + len(other) - common))


class BenchmarkIndex:
    """Items by the runs of words they hold and by the parts of their SimHash."""

    def __init__(self, ids: list[int], texts: list[str], shingle_words: int) -> None:
        self.ids, self.shingle_words = ids, shingle_words
        codes, word_firsts = word_codes(pa.array(texts, pa.large_string()), byte_classes(SEPARATORS))
        runs, self.firsts = shingle_codes(codes, word_firsts, shingle_words)
        self.runs = runs
        order = np.argsort(runs, kind="stable")
        keys, self.begins = np.unique(runs[order], return_index=True)
        self.begins = np.append(self.begins, len(runs))
        self.keys = KeyIndex(keys)
        self.item = np.repeat(np.arange(len(ids)), np.diff(self.firsts))[order]
        self.offset = order - self.firsts[self.item]
        self.prints = np.array([simhash(self.of(i)) for i in range(len(ids))], np.uint64).reshape(-1, WORDS)
        self.blocks = np.ascontiguousarray(self.prints.view(np.uint32).T)

    def of(self, item: int) -> np.ndarray:
        return self.runs[self.firsts[item]:self.firsts[item + 1]]

    def candidates(self, one: np.ndarray) -> np.ndarray:
        """Items with a block near the fingerprint's own: all within the radius, and about one in 35
        of the others."""
        near = np.bitwise_count(self.blocks ^ one.view(np.uint32)[:, None]) <= RADIUS // BLOCKS
        return np.flatnonzero(near.any(axis=0))

    def within_radius(self, one: np.ndarray) -> np.ndarray:
        items = self.candidates(one)
        return items[np.bitwise_count(self.prints[items] ^ one).sum(axis=1) <= RADIUS]

    def windows(self, runs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Distinct candidate windows of the texts: text, first run, number of runs."""
        places = self.keys.find(runs)
        hits = np.flatnonzero(places >= 0)
        sizes = (self.begins[1:] - self.begins[:-1])[places[hits]]
        entry = np.arange(sizes.sum()) + np.repeat(self.begins[places[hits]] - np.cumsum(sizes) + sizes, sizes)
        hits = np.repeat(hits, sizes)
        text = np.searchsorted(firsts, hits, side="right") - 1
        start = hits - self.offset[entry]
        end = np.minimum(start + np.diff(self.firsts)[self.item[entry]], firsts[text + 1])
        start = np.maximum(start, firsts[text])
        return np.unique(np.stack([text, start, end - start], axis=1), axis=0)

    def matches(self, texts: pa.Array, least: float) -> list[list[dict]]:
        """For every text the items found in it, each with its most similar window."""
        codes, word_firsts = word_codes(texts, byte_classes(SEPARATORS))
        runs, firsts = shingle_codes(codes, word_firsts, self.shingle_words)
        lengths = np.diff(word_firsts).tolist()
        found: list[dict[int, tuple]] = [{} for _ in texts]
        for text, start, size in self.windows(runs, firsts).tolist():
            window = runs[start:start + size]
            for item in self.within_radius(simhash(window)).tolist():
                similarity = weighted_similarity(window, self.of(item))
                if similarity >= least and similarity > found[text].get(item, (0.0,))[0]:
                    found[text][item] = (similarity, start - int(firsts[text]), min(size + self.shingle_words - 1, lengths[text]))
        return [
            [{"item_id": self.ids[i], "similarity": s, "first_word": at, "words": words} for i, (s, at, words) in sorted(items.items())]
            for items in found
        ]


def mark_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, least: float = 0.8, text: str = "text",
    item_id: str = "item_id", item_text: str = "text", block_bytes: int = 1 << 24,
) -> DataFrame:
    """``docs`` with ``matches``: the benchmark items that a passage of the whole text is similar
    to, each with the similarity, the passage's first word and its number of words.

    Similarity is the weighted Jaccard of runs of five words, ignoring case and punctuation, and
    at least ``least``. An item of fewer words is one run and matches only a text that consists
    of it. Null and empty texts and items match nothing; a column ``matches`` is replaced.
    The benchmark is sent to the executors in blocks of about ``block_bytes``, one after another. The
    documents are stored between two blocks, so a larger benchmark takes more passes, not more memory."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).filter(F.col("text").isNotNull())
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // block_bytes
    rows = docs.select(*[c for c in docs.columns if c != "matches"]).withColumn("matches", F.lit(None).cast(MATCHES))
    schema = rows.schema
    done = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        if own:
            index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([r[0] for r in own], [r[1] for r in own], shingle_words))
            rows = rows.mapInArrow(_marking(index, text, least), schema)
            if block < blocks - 1:
                rows, path = stored(rows, "marked")
                if done:
                    discard(docs.sparkSession, done)
                index.unpersist()
                done = path
    return rows.withColumn("matches", F.coalesce("matches", F.array().cast(MATCHES)))


def _marking(index, text: str, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            at = part.schema.get_field_index("matches")
            before = part.column(at)
            found = index.value.matches(part.column(text), least)
            if before.null_count < len(before):
                found = [(b or []) + f for b, f in zip(before.to_pylist(), found)]
            yield pa.RecordBatch.from_arrays([*part.columns[:at], pa.array(found, before.type), *part.columns[at + 1:]], part.schema.names)

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, item_id, similarity,
    first_word, words``. Documents without a match have no row; repeated rows repeat theirs."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return mark_benchmark_passages(rows, benchmark).select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
