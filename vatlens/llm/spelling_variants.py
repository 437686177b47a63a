"""Grouping of spelling variants: words one letter apart from a much more frequent word.

Candidates come from an index of grams of variable length. The gram at a place of a word is
read letter by letter until it is rare among all words, so frequent beginnings are told apart
by longer grams. An edit at one place leaves all grams before and behind it as they are, also
in the word it leads to. For every place, the lists of the rarest grams left are merged, until
no more than ``EXPECTED`` words are expected to have them all; only words in the same merged
list are compared."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatlens.llm.lookup import KeyIndex
from vatlens.llm.words import mixed
from vatlens.session import materialized

LONGEST_GRAM = 5
# A gram is frequent when it begins at more than one in so many letters. That bounds the
# dictionary, which every task holds, to this many grams of each length.
FREQUENT_SHARE = 20_000
EXPECTED = 1.0
# Of longer words, grams are taken from this many letters at both ends. An edit leaves one end whole.
WINDOW = 32


def word_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the whole texts, A-Z in lower case.
    A null text has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.regexp_extract_all(lower, F.lit(r"[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Words of one length at a time: their numbers, the length, the places looked at, and a matrix
    of letters at these places, closed by an end mark (0)."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths).tolist():
        places = np.arange(length)
        if length > 2 * WINDOW + LONGEST_GRAM:
            places = np.concatenate([places[:WINDOW + LONGEST_GRAM], places[-WINDOW:]])
        same = np.flatnonzero(lengths == length)
        for part in np.array_split(same, len(same) * len(places) // (1 << 21) + 1):
            letters = np.frombuffer("".join(words[w] for w in part).encode("utf-32-le"), "<u4").reshape(len(part), length)
            yield part, length, places, np.pad(letters[:, places] & 255, ((0, 0), (0, 1))).astype(np.uint64)


def grams(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each gram length, the grams that begin at every place as numbers: a leading one, then
    eight bits a letter. Grams stop at the end mark."""
    places = letters.shape[1] - 1
    codes = np.ones((len(letters), places), np.uint64)
    for size in range(1, LONGEST_GRAM + 1):
        at = np.minimum(np.arange(places) + size - 1, places)
        inside = np.arange(places) + size - 1 <= places
        codes = np.where(inside, codes << np.uint64(8) | letters[:, at], codes)
        yield size, codes


class GramDictionary:
    """The frequent grams with the number of times they occur. All others count as ``rare``."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, rare: float, words: int) -> None:
        self.index, self.counts = KeyIndex(codes), np.append(counts.astype(np.float64), rare)
        self.rare, self.words = rare, words

    def merged_lists(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of words and the codes of the merged lists they belong to, each once."""
        owners, lists = [], []
        for part, length, places, letters in by_length(words):
            codes, counts, sizes = [], [], np.full((len(part), len(places)), LONGEST_GRAM)
            for size, gram in grams(letters):
                found = self.index.find(gram.reshape(-1)).reshape(gram.shape)
                codes.append(gram)
                counts.append(self.counts[found])
                sizes = np.where((found < 0) & (sizes == LONGEST_GRAM), size, sizes)
            codes, counts = np.stack(codes), np.stack(counts)
            spots = [i for i in range(length + 1) if i <= WINDOW + LONGEST_GRAM or i >= length - WINDOW - 1]
            for spot in spots:
                before = (places < spot) & (places < WINDOW)
                cut = np.minimum(sizes, np.maximum(spot - places, 1)) if before.any() else sizes
                size = np.where(before, cut, sizes)[None] - 1
                code, count = np.take_along_axis(codes, size, 0)[0], np.take_along_axis(counts, size, 0)[0]
                offset = np.where(before, 2 * places, 2 * (length - places) + 1).astype(np.uint64)
                marks = mixed(code | offset << np.uint64(8 * LONGEST_GRAM + 1))
                for behind in (spot, spot + 1):  # the other word has a letter more here, or another or none
                    if behind <= length:
                        left = before | ((places >= behind) & (length - places <= WINDOW))
                        owners.append(part)
                        lists.append(self._merge(marks[:, left], count[:, left]))
        if not lists:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        both = np.unique(np.stack([np.concatenate(owners), np.concatenate(lists).view(np.int64)]), axis=1)
        return both[0], both[1]

    def _merge(self, marks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """One code for the rarest grams that together leave few words."""
        order = np.argsort(counts.astype(np.uint64) << np.uint64(32) | marks >> np.uint64(32), axis=1, kind="stable")
        shares = np.log(np.take_along_axis(counts, order, 1) / self.words)
        met = log(self.words) + np.cumsum(shares, axis=1) - shares  # words expected before each gram is added
        return mixed(np.where(met > log(EXPECTED), np.take_along_axis(marks, order, 1), np.uint64(0)).sum(axis=1, dtype=np.uint64))


def gram_dictionary(vocabulary: DataFrame) -> GramDictionary:
    """The frequent grams of a table of distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = [gram[:, :letters.shape[1] - size + 1].reshape(-1) for *_, letters in by_length(batch.column("word").to_pylist())
                   for size, gram in grams(letters)]
            codes, counts = np.unique(np.concatenate(met), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["gram", "count"])

    words, letters = vocabulary.agg(F.count("word"), F.coalesce(F.sum(F.char_length("word")), F.lit(0))).first()
    rare = max(1.0, letters / FREQUENT_SHARE)
    counted = vocabulary.select("word").mapInArrow(run, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))
    frequent = counted.filter(F.col("count") > rare).toArrow()
    return GramDictionary(frequent.column("gram").to_numpy().view(np.uint64), frequent.column("count").to_numpy(), rare, max(1, words))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of distinct words (``word``, ``near``) that one inserted, deleted or replaced letter
    turns into each other, in both orders, with the counts ``n`` and ``near_n``."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(gram_dictionary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, lists = shared.value.merged_lists(batch.column("word").to_pylist())
            rows = batch.take(pa.array(owners))
            yield pa.RecordBatch.from_arrays([pa.array(lists), *rows.columns], ["list", "word", "n"])

    listed = materialized(vocabulary.select("word", "n").mapInArrow(run, "list long, word string, n long"), "word-lists")
    a, b = listed.alias("a"), listed.alias("b")
    one_apart = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = a.join(b, (F.col("a.list") == F.col("b.list")) & (F.col("a.word") < F.col("b.word")) & one_apart)
    pairs = pairs.select(F.col("a.word").alias("word"), F.col("b.word").alias("near"), "a.n", F.col("b.n").alias("near_n")).distinct()
    sides = F.array(F.struct("word", "near", "n", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("near_n").alias("n"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(sides))


def spelling_variants(words: DataFrame, word: str = "word", least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per distinct word of at least ``least_letters`` letters that occurs ``least_count`` times
    or more in ``words``, a table with a row per occurrence.

    ``form`` is the most frequent word one letter apart (of equals, the first in code-point order), if
    it occurs at least ``ratio`` times as often, else null. ``root`` is where the forms lead in the
    end, the word itself if it has none. ``n``, ``n_near`` and ``form_n`` count the word, its near words
    and its form. Null words are left out; other columns and the order of rows don't matter."""
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    counted = words.select(F.col(word).alias("word")).filter(F.char_length("word") >= least_letters)
    vocabulary = materialized(counted.groupBy("word").agg(F.count("word").alias("n")).filter(F.col("n") >= least_count), "words")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    enough = -F.col("best.less") >= ratio * F.col("n")
    formed = materialized(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"),
    ), "word-forms")
    # Each form is ``ratio`` times as frequent, which bounds the chain; every round doubles the reach.
    most = formed.agg(F.max("form_n")).first()[0] or 0
    links = formed.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(1.0, log(max(most, 1), ratio) + 1)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = materialized(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
