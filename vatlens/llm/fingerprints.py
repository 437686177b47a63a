"""Document fingerprints by one-permutation MinHash.

Every shingle of a text is hashed once; the hash's leading bits choose a bin and each bin
keeps its smallest hash. An empty bin borrows from a bin picked by a hash of its own number
and the attempt, until it finds one that is filled. Only the low bits of each bin are stored;
the chance that these agree by accident is taken out of the likeness."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatlens.llm.words import byte_classes, mixed, shingle_codes, slices, word_codes

BINS = 256
LOW_BITS = 4
_EMPTY = np.iinfo(np.uint64).max


def bin_minima(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """One row per text with the smallest hash of each bin, empty bins filled. All bins of a
    text without words hold the largest number."""
    codes, firsts = shingle_codes(*word_codes(texts, byte_classes()), shingle_words)
    minima = np.full(len(texts) * BINS, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts)).astype(np.uint64)
    np.minimum.at(minima, (owner * np.uint64(BINS) + (codes >> np.uint64(56))).astype(np.int64), codes)
    minima = minima.reshape(len(texts), BINS)
    filled = minima != _EMPTY
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    donors, attempt = minima.copy(), 0
    while len(rows):
        attempt += 1
        pick = (mixed((bins + attempt * BINS).astype(np.uint64)) & np.uint64(BINS - 1)).astype(np.int64)
        found = filled[rows, pick]
        minima[rows[found], bins[found]] = donors[rows[found], pick[found]]
        rows, bins = rows[~found], bins[~found]
    return minima


def packed(minima: np.ndarray) -> np.ndarray:
    """The low bits of every bin, two bins in a byte."""
    low = (minima & np.uint64((1 << LOW_BITS) - 1)).astype(np.uint8)
    return low[:, ::2] << LOW_BITS | low[:, 1::2]


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles (Jaccard) of fingerprints held row by row."""
    differing = one ^ other
    equal = ((differing >> LOW_BITS == 0).sum(axis=1) + (differing & (1 << LOW_BITS) - 1 == 0).sum(axis=1)) / BINS
    chance = 2.0**-LOW_BITS
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def with_edit(text: str, following: str) -> str:
    """``text`` with its second half (rounded down) replaced by as many characters from the
    start of ``following``, or by all of a shorter one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _range_number(value: Column, limits: list[int], below: int = 0) -> Column:
    """How many of the sorted limits lie below the value, plus ``below``, by halving the list."""
    if not limits:
        return F.lit(below)
    half = len(limits) // 2
    return F.when(value <= limits[half], _range_number(value, limits[:half], below)).otherwise(
        _range_number(value, limits[half + 1:], below + half + 1)
    )


def _in_id_order(docs: DataFrame) -> DataFrame:
    """Rows dealt to ranges of ids, one range per partition and sorted in it, each range
    followed by the first row of the next one (``follows``), the last by the very first.

    The range limits are approximate percentiles: a list as long as the number of
    partitions, whatever the number of rows."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    limits = docs.select(F.percentile_approx(order, [k / parts for k in range(1, parts)] or [0.5], 20 * parts)).first()[0] or []
    limits = sorted(set(limits))
    ranged = docs.withColumn("order", order).withColumn("part", _range_number(F.col("order"), limits))
    heads = sorted(tuple(r) for r in ranged.groupBy("part").agg(F.min("order")).collect())
    before = F.create_map(*[F.lit(x) for (_, head), (last, _) in zip(heads, heads[-1:] + heads[:-1]) for x in (head, last)]) if heads else F.create_map(F.lit(0), F.lit(0))
    copies = F.array(F.struct(F.col("part"), F.lit(False).alias("follows")), F.struct(F.try_element_at(before, F.col("order")).alias("part"), F.lit(True).alias("follows")))
    return (
        ranged.withColumn("copy", F.explode(F.filter(copies, lambda c: c["part"].isNotNull())))
        .select("doc_id", "text", "order", "copy.part", "copy.follows")
        .repartitionById(len(limits) + 1, F.col("part"))
        .sortWithinPartitions("follows", "order", "text")
    )


def edited_fingerprints(docs: DataFrame, shingle_words: int = 5, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each document's fingerprint beside that of an edited text, whose second half comes
    from the next document in ascending id order (after the last, the first).

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``: the likeness of the document to its edited text and to the next document.
    Shingles are runs of five words, a shorter text's whole sequence. A null text is empty;
    texts without words have equal fingerprints. Null ids come first, equal ids in order of
    their text; every repeated row comes back. A single document is its own successor."""
    rows = _in_id_order(docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")))
    schema = rows.select(
        "doc_id", F.lit(0).cast("long").alias("n_chars"), F.lit("").alias("edited_sha256"), F.lit("").alias("fingerprint"),
        F.lit("").alias("edited_fingerprint"), F.lit(0.0).alias("near_edited"), F.lit(0.0).alias("near_next"),
    ).schema

    def compared(ids: list, texts: list[str]) -> pa.RecordBatch:
        edited = list(map(with_edit, texts, texts[1:]))
        own = packed(bin_minima(pa.array(texts, pa.large_string()), shingle_words))
        new = packed(bin_minima(pa.array(edited, pa.large_string()), shingle_words))
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([r.tobytes().hex() for r in own[:-1]]), pa.array([r.tobytes().hex() for r in new]),
            pa.array(likeness(own[:-1], new)), pa.array(likeness(own[:-1], own[1:])),
        ], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, ended = [], [], False
        for part in slices(batches, "text", 1 << 21):
            follows = part.column("follows").to_pylist()
            own = len(follows) if not follows or not follows[-1] else follows.index(True)
            if ended:
                continue
            ended = own < len(follows)
            part = part.slice(0, own + ended)
            ids += part.column("doc_id").to_pylist()
            texts += part.column("text").to_pylist()
            if len(texts) > 1:
                yield compared(ids[:-1], texts)
                ids, texts = ids[-1:], texts[-1:]

    return rows.mapInArrow(run, schema)
