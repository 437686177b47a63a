"""Text probability by prediction by partial matching, beside a unigram word model.

The byte model is a trie of contexts: what followed each run of up to five bytes in the
training texts, and how often. A byte is predicted from the longest context known. If it
never followed there, the model escapes to the next shorter context with a probability
estimated from the number of different bytes seen, and leaves those bytes out below.

Both models count every training text and use every count. Counts are summed within each
task before they are shuffled. The trie is never in one place: its nodes are dealt out by the
last bytes of their context, together with the runs to predict, and each different run is
scored once. Executors get the most frequent words and scored runs; all others reach their
documents by a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatlens.llm.lookup import KeyIndex
from vatlens.llm.words import byte_classes, slices, text_bytes, word_codes
from vatlens.session import materialized

ORDER = 5  # bytes of context
END = 0xFF  # no UTF-8 text holds this byte; it stands before and after every text
_TAG = np.uint64(56)  # a run of bytes is kept with its length from this bit on
_SHARED = 3  # nodes up to this length are few, whatever the corpus; all parts of the trie hold them
WORDS, RUNS, OTHER_RUNS = 0, 1, 2
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _with_length(runs: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return runs | np.asarray(length).astype(np.uint64) << _TAG


def _tail(keys: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """The last ``length`` bytes of longer runs."""
    bits = np.uint64(8) * np.asarray(length).astype(np.uint64)
    return _with_length(keys & ((np.uint64(1) << bits) - np.uint64(1)), length)


def _context(keys: np.ndarray) -> np.ndarray:
    """The runs without their last byte; the empty run is 0."""
    return _with_length((keys & np.uint64((1 << 56) - 1)) >> np.uint64(8), (keys >> _TAG) - np.uint64(1))


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the lower-cased texts, and the end of each, the run that ends with it
    and holds up to ``ORDER`` bytes before it; and where each text's runs start."""
    data, starts = text_bytes(texts)
    values = np.insert(_LOWER[data], starts[1:], END)
    starts = starts + np.arange(len(starts))
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint64), np.full(1, END, np.uint64), values])
    keys = np.zeros(len(values), np.uint64)
    for back in range(ORDER, -1, -1):
        keys = keys << np.uint64(8) | padded[ORDER - back:len(padded) - back]
    keys = _with_length(keys, ORDER + 1)
    for done in range(ORDER):  # the first runs of a text begin with the mark before it
        first = starts[:-1] + done
        first = first[first < starts[1:]]
        keys[first] = _tail(keys[first], min(done + 2, ORDER + 1))
    return keys, starts


class ContextTrie:
    """Nodes are runs of bytes with their counts; a run's last byte is a symbol seen after the
    rest of it. With every node, its tail is a node too, and so is all else that followed the
    same context."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.index, self.counts = KeyIndex(keys), np.append(counts, 0).astype(np.float64)
        contexts, context = np.unique(_context(keys), return_inverse=True)
        self.contexts, size = KeyIndex(contexts), len(contexts)
        self.total = np.bincount(context, counts, size)  # of all symbols after the context
        self.kinds = np.bincount(context, minlength=size).astype(np.float64)  # different symbols
        # What is left in the shorter context's own counts once the symbols seen after the longer are left out.
        lengths = keys >> _TAG
        tail = self.index.find(_tail(keys, np.maximum(lengths, 2) - np.uint64(1)))
        seen = np.bincount(context, np.where(lengths > 1, self.counts[tail], 0), size)
        up = self.contexts.find(_tail(contexts, np.maximum(contexts >> _TAG, 1) - np.uint64(1)))
        self.rest = np.maximum(self.total[up] - seen, 0)
        self.rest_kinds = np.maximum(self.kinds[up] - self.kinds, 0)
        self.symbols = int((lengths == 1).sum())

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each run's last byte after the rest of it."""
        out, lengths = np.zeros(len(keys)), (keys >> _TAG).astype(np.int64)
        above = np.full(len(keys), -1)  # the longer context escaped from
        open_ = np.ones(len(keys), bool)
        for order in range(ORDER, -1, -1):
            at = np.flatnonzero(open_ & (lengths > order))
            whole = _tail(keys[at], order + 1)
            context = self.contexts.find(_context(whole))
            known = context >= 0
            at, whole, context = at[known], whole[known], context[known]
            escaped = above[at] >= 0
            total, kinds = self.total[context], self.kinds[context]
            total[escaped], kinds[escaped] = self.rest[above[at[escaped]]], self.rest_kinds[above[at[escaped]]]
            node = self.index.find(whole)
            # Every different symbol gives half a count to the escape.
            share = np.where(node >= 0, self.counts[node] - 0.5, 0.5 * kinds)
            out[at] += np.where(total > 0, np.log10(np.maximum(share, 0.5) / np.maximum(total, 1)), 0)
            open_[at[node >= 0]] = False
            above[at] = context
        out[open_] -= np.log10(max(1, 256 - self.symbols))
        return out


class _Tally:
    """Counts of keys, summed whenever enough have come together."""

    def __init__(self, most: int = 1 << 20) -> None:
        self.keys, self.counts, self.held, self.most = [], [], 0, most

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.held += len(keys)
        if self.held > 2 * self.most:
            keys, counts = self.summed()
            if len(keys) > self.most:
                yield keys, counts
            else:
                self.keys, self.counts, self.held = [keys], [counts], len(keys)

    def summed(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.held:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.keys, self.counts, self.held = [], [], 0
        return keys[starts], np.add.reduceat(counts[order], starts)


def count_corpus(texts: DataFrame) -> DataFrame:
    """``kind, key, n``: how often each word and each run of bytes occurs in the column ``text``
    where ``learned`` holds, and each run of bytes in the other texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {WORDS: _Tally(), RUNS: _Tally(), OTHER_RUNS: _Tally()}

        def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
                ["kind", "key", "n"])

        for part in slices(batches, "text", 1 << 20):
            learned = part.column("learned").to_numpy(zero_copy_only=False)
            (words, firsts), (runs, starts) = word_codes(part.column("text"), byte_classes()), byte_runs(part.column("text"))
            known = np.repeat(learned, np.diff(starts))
            found = {WORDS: words[np.repeat(learned, np.diff(firsts))], RUNS: runs[known], OTHER_RUNS: runs[~known]}
            for kind, keys in found.items():
                for full in tallies[kind].add(keys):
                    yield rows(kind, *full)
        for kind, tally in tallies.items():
            yield rows(kind, *tally.summed())

    return texts.mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> tuple[DataFrame, Column]:
    """The rows with the largest ``n``, at most ``most`` of them, and the condition that tells
    them from the rest. Rows of one size class, a quarter of a power of two, stay together."""
    size = F.floor(F.log2("n") * 4).cast("int")
    classes = sorted((tuple(r) for r in counts.groupBy(size).count().collect()), reverse=True)
    least, held = 1 << 30, 0
    for number, rows in classes:
        held += rows
        if held > most:
            break
        least = number
    return counts.filter(size >= least), size >= least


def _pairs(table: DataFrame, value: str = "n") -> tuple[np.ndarray, np.ndarray]:
    pairs = table.select("key", value).toArrow()
    return pairs.column("key").to_numpy().view(np.uint64), pairs.column(value).to_numpy()


def trie_nodes(counts: DataFrame) -> DataFrame:
    """``key, n, asked``: every run of bytes in the training texts and all its tails with their
    counts there, and how often any text asks for the run's probability."""
    whole, learned = F.shiftright("key", 56).cast("int"), F.col("kind") == RUNS
    tails = counts.filter(F.col("kind") != WORDS).select(
        "key", "n", learned.alias("learned"), whole.alias("whole"),
        F.explode(F.sequence(F.when(learned, 1).otherwise(whole), whole)).alias("length"),
    )
    return tails.select(
        F.expr("(key & (shiftleft(1L, 8 * length) - 1)) | shiftleft(CAST(length AS BIGINT), 56)").alias("key"),
        F.when(F.col("learned"), F.col("n")).otherwise(0).alias("n"),
        F.when(F.col("length") == F.col("whole"), F.col("n")).otherwise(0).alias("asked"),
    ).groupBy("key").agg(F.sum("n").alias("n"), F.sum("asked").alias("asked"))


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str, least: int) -> Iterator[pa.Table]:
    """Rows sorted by ``column`` in tables of about ``least`` rows; equal values stay together."""
    held, rows, wanted = [], 0, least
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= wanted:
            table = pa.Table.from_batches(held)
            values = table.column(column).to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), rows - cut
            wanted = max(least, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held)


def score_runs(nodes: DataFrame, part_rows: int = 1 << 18) -> DataFrame:
    """``key, n, score``: each run that a text asks for, how often, and the logarithm of its
    probability under the whole trie.

    A prediction needs only nodes whose contexts end alike, so these are brought together
    and scored about ``part_rows`` at a time."""
    short = F.shiftright("key", 56) <= _SHARED
    shared = nodes.sparkSession.sparkContext.broadcast(_pairs(nodes.filter(short & (F.col("n") > 0))))
    ending = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * _SHARED) - 1)).alias("ending")
    dealt = nodes.filter(~short | (F.col("asked") > 0)).select(ending, "key", "n", "asked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_groups(batches, "ending", part_rows):
            keys, counts, asked = part.column("key").to_numpy().view(np.uint64), part.column("n").to_numpy(), part.column("asked").to_numpy()
            own = (counts > 0) & (keys >> _TAG > _SHARED)
            trie = ContextTrie(np.concatenate([shared.value[0], keys[own]]), np.concatenate([shared.value[1], counts[own]]))
            wanted = keys[asked > 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(wanted.view(np.int64)), pa.array(asked[asked > 0]), pa.array(trie.log10(wanted))], ["key", "n", "score"])

    return dealt.repartition("ending").sortWithinPartitions("ending").mapInArrow(run, "key long, n long, score double")


def score_texts(
    docs: DataFrame, learn_from: Column, text: str = "text", frequent_runs: int = 1_000_000, frequent_words: int = 500_000
) -> DataFrame:
    """``docs`` without its text, plus ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under the add-one unigram model)
    and ``score`` (under the byte model). The models learn from all rows where ``learn_from`` holds.

    A-Z count as lower case. A null text is empty and has only its end. Without training texts
    nothing is known and every byte is equally likely. Repeated rows count as often as they stand
    there and each get their scores; columns with the names of results are replaced."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learned"))
    counts = materialized(count_corpus(texts), "counts")
    words = counts.filter(F.col("kind") == WORDS)
    ends = docs.filter(learn_from).count()
    seen, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    seen, distinct = seen + ends, distinct + (ends > 0)

    runs = materialized(score_runs(materialized(trie_nodes(counts), "nodes")), "runs")
    head, frequent_run = most_frequent(runs, frequent_runs)
    run_keys, run_scores = _pairs(head, "score")
    common_runs = spark.sparkContext.broadcast((KeyIndex(run_keys), np.append(run_scores, 0.0)))
    head, frequent = most_frequent(words, frequent_words)
    common_words, common_counts = _pairs(head)
    common = spark.sparkContext.broadcast((KeyIndex(common_words), np.append(np.log10(common_counts + 1.0), 0.0)))

    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c not in (text, *added)]
    rows = docs.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("at"), F.col(text).alias("text"))
    schema = rows.select(
        "row", "at", F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("known"),
        F.lit(0.0).alias("weight"), F.lit(0.0).alias("score"), F.array().cast("array<long>").alias("rare"),
        F.array().cast("array<long>").alias("rare_runs"),
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sums(known: tuple[KeyIndex, np.ndarray], keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
            """For each text, how many of its keys are known and their sum, and its other keys."""
            index, values = known
            places = index.find(keys)
            met = np.concatenate([[0], np.cumsum(places >= 0)])[starts]
            total = np.concatenate([[0.0], np.cumsum(values[places])])[starts]
            others = pa.ListArray.from_arrays(pa.array((starts - met).astype(np.int32)), pa.array(keys[places < 0].view(np.int64)))
            return np.diff(met), np.diff(total), others

        for part in slices(batches, "text", 1 << 20):
            codes, firsts = word_codes(part.column("text"), byte_classes())
            known, weight, rare = sums(common.value, codes, firsts)
            _, score, rare_runs = sums(common_runs.value, *byte_runs(part.column("text")))
            yield pa.RecordBatch.from_arrays([
                part.column("row"), part.column("at"), pa.array(np.diff(firsts) + 1), pa.array(known),
                pa.array(weight), pa.array(score), rare, rare_runs], schema.names)

    scored = materialized(rows.mapInArrow(run, schema), "scored")
    rare_words = scored.select("at", F.explode("rare").alias("key")).join(words.filter(~frequent).select("key", "n"), "key")
    rare_runs = scored.select("at", F.explode("rare_runs").alias("key")).join(runs.filter(~frequent_run).select("key", "score"), "key")
    rare = (
        rare_words.select("at", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("weight"), F.lit(0.0).alias("score"))
        .unionAll(rare_runs.select("at", F.lit(0), F.lit(0.0), "score"))
        .groupBy(F.col("at").alias("of"))
        .agg(F.sum("known").alias("rare_known"), F.sum("weight").alias("rare_weight"), F.sum("score").alias("rare_score"))
    )
    return scored.join(rare, F.col("at") == F.col("of"), "left").select(
        "row.*", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(seen).cast("long").alias("train_tokens"),
        (F.col("weight") + F.coalesce("rare_weight", F.lit(0.0)) + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(seen + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
