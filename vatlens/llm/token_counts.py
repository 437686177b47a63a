"""Token counts of whole texts under a byte-level byte-pair vocabulary.

Texts are cut into pre-tokens as the vocabulary's tokenizer cuts them. The pre-tokens
of a batch that were not met before are held together as one ragged array of symbols;
in each step every sequence merges all places of its lowest-ranked pair at once, until
no sequence has a known pair. The number of symbols left is the number of tokens."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatlens.llm.lookup import KeyIndex
from vatlens.llm.words import slices

# The split pattern of byte-level byte-pair vocabularies.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary file:
    the byte's own where it is visible, else the next unused one from code point 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class MergeTable:
    """The merges of a vocabulary file as sorted arrays: pair, rank and merged symbol."""

    def __init__(self, vocabulary: dict) -> None:
        ids = vocabulary["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in vocabulary["model"]["merges"]]
        self.base = max(ids.values()) + 1
        self.bytes = np.array([ids[c] for c in _byte_characters()], np.int64)
        self.index = KeyIndex(np.array([ids[a] * self.base + ids[b] for a, b in merges], np.uint64))
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.specials = [t["content"] for t in vocabulary.get("added_tokens", [])]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, the number of merges where there is none."""
        ranks = self.index.find((left * self.base + right).astype(np.uint64))
        return np.where(ranks < 0, len(self.merged), ranks)


def count_symbols(words: list[bytes], table: MergeTable) -> np.ndarray:
    """Number of tokens of each non-empty byte string."""
    none = len(table.merged)
    lengths = np.array([len(w) for w in words], np.int64)
    symbols = table.bytes[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.arange(len(words))
    counts = lengths.copy()
    ranks = np.full(len(symbols), none, np.int64)  # of a symbol with the next one of its sequence
    ranks[:-1] = table.rank(symbols[:-1], symbols[1:])
    ranks[np.cumsum(lengths) - 1] = none
    while len(owner):
        starts = np.cumsum(lengths) - lengths
        lowest = np.minimum.reduceat(ranks, starts)
        counts[owner] = lengths
        going = lowest != none
        stay = np.repeat(going, lengths)
        symbols, ranks = symbols[stay], ranks[stay]
        owner, lengths, lowest = owner[going], lengths[going], lowest[going]
        if not len(owner):
            break
        places = np.flatnonzero(ranks == np.repeat(lowest, lengths))
        # Of overlapping places of one pair, as in "aaa", every other one merges, from the left.
        first = np.flatnonzero(np.concatenate([[True], np.diff(places) != 1]))
        within = np.arange(len(places)) - np.repeat(first, np.diff(np.append(first, len(places))))
        places = places[within % 2 == 0]
        symbols[places] = table.merged[ranks[places]]
        last = ranks[places + 1] == none
        ends = np.zeros(len(places), bool)
        ends[last] = np.isin(places[last] + 1, np.cumsum(lengths) - 1)
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        lengths = lengths - np.add.reduceat(~keep, np.cumsum(lengths) - lengths, dtype=np.int64)
        moved = places - np.arange(len(places))
        symbols, ranks = symbols[keep], ranks[keep]
        ranks[moved] = none
        right = moved[~ends]
        ranks[right] = table.rank(symbols[right], symbols[right + 1])
        left = moved[~np.isin(moved, np.cumsum(lengths) - lengths)] - 1
        ranks[left] = table.rank(symbols[left], symbols[left + 1])
    return counts


class TokenCounter:
    """Counts tokens of texts, remembering the counts of words met before.

    A single space between two other characters that aren't white space always begins a
    pre-token, so a text is first cut there; each word, with its space, has a fixed count."""

    def __init__(self, vocabulary: dict, known_limit: int) -> None:
        self.table = MergeTable(vocabulary)
        self.limit = known_limit
        self.find = regex.compile(PRE_TOKEN).findall
        self.cut = regex.compile(r"(?<=\S) (?=\S)").split
        specials = sorted(self.table.specials, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        self.known: dict[str, int] = {}

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        tokens = [[w] if w[1:].isalpha() and (w[0] == " " or w[0].isalpha()) else self.find(w) for w in new]
        distinct = dict.fromkeys(chain.from_iterable(tokens))
        if distinct:
            distinct = dict(zip(distinct, count_symbols([t.encode() for t in distinct], self.table).tolist()))
        self.known.update((w, sum(map(distinct.__getitem__, t))) for w, t in zip(new, tokens))

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.known) > self.limit:
            self.known.clear()
        parts = [self.special.split(t) if t else [] for t in texts]
        words = [[p.replace(" ", "\0 ").split("\0") if "\0" not in p else self._pieces(p) for p in ps] for ps in parts]
        met = set(chain.from_iterable(chain.from_iterable(words)))
        # White space beside a space belongs to one run with it, which only a closer look can cut.
        odd = {w for w in met if w == " " or w[:2].isspace() and len(w) > 1 or w[-1:].isspace()}
        if odd:
            words = [[w if odd.isdisjoint(w) else self._pieces(p) for w, p in zip(ws, ps)] for ws, ps in zip(words, parts)]
            met = set(chain.from_iterable(chain.from_iterable(words)))
        self._learn(met)
        known = self.known.__getitem__
        return [sum(sum(map(known, w)) for w in ws) + max(0, len(ws) - 1) for ws in words]

    def _pieces(self, text: str) -> list[str]:
        first, *rest = self.cut(text)
        return [first, *(" " + w for w in rest)]


def token_counts(docs: DataFrame, vocabulary_path: str, text: str = "text", known_limit: int = 1_000_000) -> DataFrame:
    """``docs`` without its text column, plus ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary_path`` names the tokenizer's JSON file, read once by the driver. Special
    tokens written out in a text count as one token each; none are added. A null text
    counts as empty, 0 bytes and 0 tokens; repeated rows are counted alike. Each worker
    remembers the counts of up to ``known_limit`` words and one batch's more."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    rows = docs.select(*kept, F.col(text).alias("__text"), F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"))
    schema = rows.drop("__text").withColumn("n_tokens", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(json.loads(vocabulary.value), known_limit)
        for part in slices(batches, "__text"):
            tokens = pa.array(counter.count(part.column("__text").to_pylist()), pa.int64())
            rest = part.drop_columns(["__text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, tokens], names=[*rest.schema.names, "n_tokens"])

    return rows.mapInArrow(run, schema)
