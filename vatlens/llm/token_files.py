"""Token ids of texts in compact binary files that many readers can decode at once.

Ids are written with a canonical Huffman code whose longest code has ``LONGEST`` bits, built
from the counts of all ids. Documents lie in ascending order of their id, in independent
blocks. A block notes the bit at which every ``STRIDE``-th token starts, so that all these
stretches are decoded side by side by table look-ups.

A folder of token files holds two Parquet tables: ``code`` (the code's length for each token
that occurs) and ``blocks``."""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatlens.llm.words import slices
from vatlens.session import discard, stored

LONGEST = 20
STRIDE = 256
BLOCK_TOKENS = 1 << 18


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of an optimal prefix code with no code above ``longest`` bits, for positive counts.

    Packages of two are merged with the single symbols once per bit; a symbol's code is as long
    as the number of rounds in which it is among the cheapest items needed."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols don't fit a code of {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.int64)
    items, is_single = single, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        rank = np.argsort(both, kind="stable")
        items = both[rank]
        is_single.append(rank < n)
    lengths, needed = np.zeros(n, np.int64), 2 * n - 2
    for singles in reversed(is_single):
        taken = int(singles[:needed].sum())
        lengths[order[:taken]] += 1
        needed = 2 * (needed - taken)
    return lengths


class CanonicalCode:
    """Codes in order of length, then token, as left-aligned numbers of ``LONGEST`` bits."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((tokens, lengths))
        self.tokens, self.lengths = tokens[order].astype(np.int64), lengths[order].astype(np.int64)
        self.spans = 1 << (LONGEST - self.lengths)
        self.starts = np.cumsum(self.spans) - self.spans

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and its length by token."""
        size = int(self.tokens.max(initial=-1)) + 1
        codes, lengths = np.zeros(size, np.int64), np.zeros(size, np.int64)
        codes[self.tokens], lengths[self.tokens] = self.starts, self.lengths
        return codes, lengths

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Token and the length of its code by the next ``LONGEST`` bits."""
        rest = (1 << LONGEST) - int(self.spans.sum())
        return (np.pad(np.repeat(self.tokens, self.spans), (0, rest)).astype(np.uint32),
                np.pad(np.repeat(self.lengths, self.spans), (0, rest), constant_values=1).astype(np.int64))


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """The ids' codes in one bit string, and the bit at which every ``STRIDE``-th id starts."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    at = ends - sizes
    window = codes[ids] << (32 - LONGEST - (at & 7))  # the four bytes from the code's first one on
    size = int(ends[-1] + 7) // 8 if len(ids) else 0
    packed = np.zeros(size + 4)
    for k in range(4):  # codes share no bit, so adding them up joins them
        packed += np.bincount((at >> 3) + k, (window >> (24 - 8 * k)) & 255, size + 4)
    return packed[:size].astype(np.uint8).tobytes(), at[::STRIDE].astype("<u8").tobytes()


def unpack(packed: bytes, checkpoints: bytes, count: int, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a bit string, all stretches between checkpoints at once."""
    data = np.concatenate([np.frombuffer(packed, np.uint8), np.zeros(STRIDE * LONGEST // 8 + 8, np.uint8)]).astype(np.uint32)
    words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
    ids = np.empty((min(STRIDE, count), len(at)), np.uint32)
    for row in ids:
        code = (words[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - LONGEST)
        row[:] = tokens[code]
        at = at + lengths[code]
    return ids.T.reshape(-1)[:count]


class WordEncoder:
    """Encodes words one by one and remembers their ids, as little-endian numbers. A word that ends in
    one of ``marks`` behind a letter or digit is encoded without it."""

    def __init__(self, vocabulary: str, width: str, marks: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = {"<u2": "H", "<u4": "I"}[width]
        self.known: dict[str, bytes] = {}
        self.marks = {m: array(self.kind, self.tokenizer.encode(m, add_special_tokens=False).ids).tobytes() for m in marks}

    def encode(self, texts: list[list[str]], known_limit: int) -> list[bytes]:
        """The ids of each text, given as a list of words."""
        if len(self.known) > known_limit:
            self.known.clear()
        new = set().union(*texts).difference(self.known)
        ended = [w for w in new if w[-1:] in self.marks and w[-2:-1].isalnum()]
        plain = list(new.difference(ended).union(w[:-1] for w in ended).difference(self.known))
        self.known.update(zip(plain, self._joined(plain) if self.marks else self._each(plain)))
        self.known.update([(w, self.known[w[:-1]] + self.marks[w[-1]]) for w in ended])
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]

    def _each(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array(self.kind, f.ids).tobytes() for f in found]

    def _joined(self, words: list[str], together: int = 64) -> list[bytes]:
        """The ids of words that spaces keep apart: several are encoded as one text, which is faster,
        and told apart by the places their tokens come from."""
        groups = [words[at:at + together] for at in range(0, len(words), together)]
        out = []
        for group, found in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            ids, at = array(self.kind, found.ids).tobytes(), 0
            size = array(self.kind).itemsize
            starts = [start for start, _ in found.offsets]
            for end in accumulate(len(word) + 1 for word in group):
                upto = bisect_left(starts, end)
                out.append(ids[at * size:upto * size])
                at = upto
        return out


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str, width: str, marks: str) -> WordEncoder:
    """The encoder of this worker, which keeps it, with the words it knows, from task to task."""
    return WordEncoder(vocabulary, width, marks)


def encoded(docs: DataFrame, vocabulary_path: str, end_id: int | None = None, text: str = "text", doc_id: str = "doc_id",
            cut_at_spaces: bool = True, known_limit: int = 800_000) -> DataFrame:
    """``id``, ``turn`` (a number for each row) and ``ids``: the text's token ids as little-endian
    numbers of two bytes, or four for vocabularies above 65,536 tokens. No special tokens are
    added but ``end_id``, which closes every text; a null text is an empty one.

    With ``cut_at_spaces`` every word is encoded once a worker and remembered (up to
    ``known_limit`` words and one batch's more). That is right for vocabularies that drop white
    space and cut punctuation from words; set it to False for all others."""
    from tokenizers import Tokenizer

    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    size = Tokenizer.from_str(vocabulary.value).get_vocab_size()
    width = "<u2" if max(size, (end_id or 0) + 1) <= 1 << 16 else "<u4"
    end = b"" if end_id is None else np.array([end_id], width).tobytes()
    rows = docs.select(F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("turn"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary.value, width, ",.;:!?" if cut_at_spaces else "")
        for part in slices(batches, "text"):
            texts = [(t or "").replace("\n", " ").split(" ") if cut_at_spaces else [t or ""] for t in part.column("text").to_pylist()]
            ids = pa.array([i + end for i in encoder.encode(texts, known_limit if cut_at_spaces else 0)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("turn"), ids], ["id", "turn", "ids"])

    return rows.mapInArrow(run, rows.select("id", "turn", F.lit(b"").alias("ids")).schema).withMetadata("ids", {"width": width})


def token_counts(tokens: DataFrame, width: str) -> pa.Table:
    """``token`` and ``count`` for every id that occurs: one row each, however many texts there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for part in slices(batches, "ids"):
            more = np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), width), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(counts[met], pa.int64())], ["token", "count"])

    counted = tokens.select("ids").mapInArrow(run, "token long, count long")
    return counted.groupBy("token").agg(F.sum("count").alias("count")).orderBy("token").toArrow()


def write_tokens(docs: DataFrame, path: str, vocabulary_path: str, end_id: int | None = None, text: str = "text",
                 doc_id: str = "doc_id", cut_at_spaces: bool = True) -> None:
    """Encode whole texts and write them to token files in the new folder ``path``, in ascending
    order of ``doc_id`` (nulls first). Documents with equal ids are all kept, ordered by a hash of
    their tokens. Other columns aren't stored. An empty table gives files without rows.

    Rows are dealt to the writing tasks by ranges of id, hash and row number, so neither a
    frequent id nor a frequent text ends up in one task."""
    tokens = encoded(docs, vocabulary_path, end_id, text, doc_id, cut_at_spaces)
    width = tokens.schema["ids"].metadata["width"]
    tokens, staged = stored(tokens, "token-ids")
    spark = docs.sparkSession
    counts = token_counts(tokens, width)
    met = counts.column("token").to_numpy()
    lengths = code_lengths(counts.column("count").to_numpy())
    shared = spark.sparkContext.broadcast(CanonicalCode(met, lengths))
    spark.createDataFrame(pa.table({"token": met, "length": pa.array(lengths, pa.int32())})).coalesce(1).write.parquet(f"{path}/code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = shared.value.encoder()
        part, before = TaskContext.get().partitionId(), 0
        docs_in, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            packed, checkpoints = pack(ids, *encoder)
            columns = [
                pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), pa.concat_arrays(docs_in)),
                pa.array([[len(h) for h in held]], pa.list_(pa.int64())), pa.array([checkpoints]), pa.array([packed]),
            ]
            return pa.RecordBatch.from_arrays(columns, ["part", "before", "ids", "sizes", "checkpoints", "tokens"])

        for batch in batches:
            column = batch.column("ids")
            for row in range(len(batch)):
                held.append(np.frombuffer(column[row].as_buffer(), width))
                docs_in.append(batch.column("id").slice(row, 1))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    before += size
                    docs_in, held, size = [], [], 0
        if held:
            yield block()

    keys = [F.col("id").asc_nulls_first(), F.xxhash64("ids"), F.col("turn")]
    id_type = tokens.schema["id"].dataType.simpleString()
    tokens.repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", "ids").mapInArrow(
        run, f"part int, before long, ids array<{id_type}>, sizes array<long>, checkpoints binary, tokens binary"
    ).write.parquet(f"{path}/blocks")
    discard(spark, staged)


def read_tokens(spark: SparkSession, path: str, doc_id: str = "doc_id") -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids``, the token ids as little-endian numbers of four bytes."""
    code = spark.read.parquet(f"{path}/code").toArrow()
    blocks = spark.read.parquet(f"{path}/blocks")
    # One number for each task that wrote; the parts follow each other in the order of the ids.
    sizes = dict(blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).collect())
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part], total = total, total + sizes[part]
    shared = spark.sparkContext.broadcast((starts, CanonicalCode(*(code.column(c).to_numpy() for c in ("token", "length")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, canonical = shared.value
        decoder = canonical.decoder()
        for batch in batches:
            for row in range(len(batch)):
                part, before, docs, sizes, checkpoints, packed = (c[row] for c in batch.columns)
                ends = np.cumsum(sizes.values.to_numpy())
                begins = ends - sizes.values.to_numpy()
                ids = unpack(packed.as_py(), checkpoints.as_py(), int(ends[-1]), *decoder).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    docs.values, pa.array(begins + starts[part.as_py()] + before.as_py()), pa.array(ends - begins),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                ], [doc_id, "start", "n_tokens", "ids"])

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"`{doc_id}` {id_type}, start long, n_tokens long, ids binary")
