"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Fingerprints are compared in bit-sliced blocks. A block stores bit planes: plane ``k`` holds
bit ``k`` of all its fingerprints, 64 of them in one machine word. One fingerprint's distance
to a whole block is then counted by carry-save adders over the planes, and the count stops
once every fingerprint of the block lies beyond the radius."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatlens.llm.words import slices
from vatlens.operators.graphs import linked_components
from vatlens.session import materialized

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority of each bit over the XXH64 hashes of the text's shingles, repeats included;
    0 for a text without words. A-Z count as lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(r, HASH_SEED) for r in runs), np.uint64, len(words) - shingle_words + 1)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def simhashes(docs: DataFrame, shingle_words: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, fingerprint`` (as a signed 64-bit number) of every row."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return rows.mapInArrow(run, rows.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row ``k`` holds bit ``k`` of every fingerprint, packed into 64-bit words."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    packed = np.zeros((BITS, 8 * -(-len(prints) // 64)), np.uint8)
    packed[:, :-(-len(prints) // 8)] = np.packbits(bits, axis=1, bitorder="little")
    return packed.view(np.uint64)


def within_radius(differences: Iterable[np.ndarray], radius: int) -> np.ndarray:
    """Marks, one bit each, the lanes that differ in at most ``radius`` of the planes.
    ``differences`` gives each plane's differing lanes."""
    counters, beyond = None, None
    for k, carry in enumerate(differences):
        if counters is None:
            beyond = np.zeros_like(carry)
            counters = [np.zeros_like(carry) for _ in range((radius + 1).bit_length())]
        over = ~beyond
        for place, counter in enumerate(counters):
            carry, counter[:] = counter & carry, counter ^ carry
            over &= counter if (radius + 1) >> place & 1 else ~counter
        beyond |= over
        if k % 8 == 7 and not (~beyond).any():
            break
    return ~beyond


def _marked(lanes: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(lanes.view(np.uint8), bitorder="little")[:count])


class Forest:
    """Keeps the pairs that join two groups not joined before."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}
        self.links: list[tuple[int, int]] = []

    def find(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    def join(self, pairs: Iterable[tuple[int, int]]) -> None:
        for a, b in pairs:
            x, y = self.find(a), self.find(b)
            if x != y:
                self.parent[max(x, y)] = min(x, y)
                self.links.append((a, b))


def links_within(prints: np.ndarray, sizes: np.ndarray, radius: int, forest: Forest) -> None:
    """Join the close fingerprints of each of many small groups that stand one after another:
    row ``i`` is compared with row ``i + step`` in all groups at once."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    for step in range(1, int(sizes.max(initial=0))):
        rows = np.flatnonzero(np.arange(len(prints)) + step < ends)
        close = rows[_marked(within_radius(bit_planes(prints[rows] ^ prints[rows + step]), radius), len(rows))]
        forest.join(zip(prints[close].tolist(), prints[close + step].tolist()))


def links_between(left: np.ndarray, right: np.ndarray, radius: int, forest: Forest) -> None:
    """Join the fingerprints of one block with close ones of another, or of the same block."""
    planes, full = bit_planes(right), ~np.uint64(0)
    for one in left.tolist():
        lanes = within_radius((planes[k] ^ full if one >> k & 1 else planes[k].copy() for k in range(BITS)), radius)
        forest.join((one, other) for other in right[_marked(lanes, len(right))].tolist())


def _keys(radius: int, parts: int) -> list[int]:
    """Masks of all ways to choose ``parts - radius`` of ``parts`` bit ranges: fingerprints
    within the radius agree on at least one of them."""
    edges = [BITS * k // parts for k in range(parts + 1)]
    ranges = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(parts)]
    return [sum(chosen) for chosen in combinations(ranges, parts - radius)]


def close_fingerprints(prints: DataFrame, radius: int, block: int = 4096, parts: int | None = None) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints such that two of them are connected
    exactly when a chain of steps of at most ``radius`` differing bits leads from one to the other.

    Candidates agree on all but ``radius`` of ``parts`` bit ranges. A candidate group larger
    than ``block`` is dealt to blocks, and each pair of blocks is compared by itself, so a
    group of any size is spread over many tasks."""
    masks = [m - (1 << 64) if m >> 63 else m for m in _keys(radius, parts or radius + 3)]
    keyed = prints.select(
        "fingerprint", F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for n, m in enumerate(masks)])).alias("key")
    ).select("fingerprint", "key.n", "key.value")
    groups = keyed.groupBy("n", "value").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > 1)
    deal = F.ceil(F.col("size") / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    dealt = (
        keyed.join(groups.select("n", "value", deal.alias("blocks")), ["n", "value"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("n", "value", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "fingerprint")
    )

    order = ["n", "value", "x", "y"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, own, values in whole_groups(batches, order, ["own", "fingerprint"]):
            forest = Forest()
            starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
            sizes = np.diff(np.append(starts, len(own)))
            prints = values.view(np.uint64)
            small = sizes <= BITS
            links_within(prints[np.repeat(small, sizes)], sizes[small], radius, forest)
            for at, size in zip(starts[~small], sizes[~small]):
                rows = slice(at, at + size)
                links_between(prints[rows][own[rows] == keys[2, at]], prints[rows][own[rows] == keys[3, at]], radius, forest)
            links = np.array(forest.links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], values: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Sorted batches cut between groups: the key columns as rows of one array, then each
    value column. A group's rows always come together."""
    held = np.zeros((len(keys) + len(values), 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([batch.column(c).to_numpy().astype(np.int64) for c in (*keys, *values)])], axis=1)
        last = held[:len(keys), -1:]
        cut = held.shape[1] - int((held[:len(keys)] == last).all(axis=0).sum())
        if cut:
            yield (held[:len(keys), :cut], *held[len(keys):, :cut])
            held = held[:, cut:]
    if held.shape[1]:
        yield (held[:len(keys)], *held[len(keys):])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row: its SimHash as 16 hex digits and
    the smallest id it is linked to, itself included.

    Documents link when their fingerprints differ in at most ``radius`` bits. Texts without
    words, null ones too, have fingerprint zero and link like any other. Repeated rows each
    come back; a null id is no component's smallest unless no other id is there. Equal
    fingerprints are compared once, however many documents share them."""
    prints = materialized(simhashes(docs, shingle_words, text, doc_id), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    found = linked_components(close_fingerprints(distinct, radius))
    member = distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "smallest"
    )
    smallest = member.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_print = member.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
