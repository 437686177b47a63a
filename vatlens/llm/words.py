"""Words of whole texts as 64-bit codes, computed for many texts at once.

Texts stay in their Arrow buffer: a table of 256 entries gives every UTF-8 byte a
class, 0 for a separator, and a word's code is a polynomial of its bytes' classes.
Equal words have equal codes; different words share one with a chance of about 2^-64."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SEED = np.uint64(0xD6E8FEB86659FD93)


def byte_classes(separators: bytes = WHITE_SPACE, fold_case: bool = True) -> np.ndarray:
    """Class of every byte value: 0 for ``separators``, else the byte plus one, with
    A-Z counted as a-z when ``fold_case``."""
    classes = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        classes[ord("A"):ord("Z") + 1] = classes[ord("a"):ord("z") + 1]
    classes[list(separators)] = 0
    return classes


def mixed(codes: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit codes after which every bit depends on all bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


class _Powers:
    """Powers of the polynomial's base and of its inverse, modulo 2^64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, 2 * _BLOCK)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                for base in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return self.up, self.down


_powers = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts, with the end last.
    A null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data else np.zeros(0, np.uint8)
    return values, starts - starts[0]


def word_codes(texts: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One code per word, text after text, and the index of each text's first word,
    with the number of words last."""
    data, ends = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = (classes != 0)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    codes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(starts, low + _BLOCK)) - 1)
        high = starts[upto] if upto < len(starts) else len(data)
        up, down = _powers.upto(high - low)
        part = starts[at:upto] - low
        codes[at:upto] = np.add.reduceat(classes[data[low:high]] * up[:high - low], part) * down[part]
        at = upto
    return mixed(codes), np.searchsorted(starts, ends)


def shingle_codes(codes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One code per run of ``size`` words within a text, repeats included, and the index of
    each text's first run. A shorter text with words has one run, its whole sequence."""
    counts = np.diff(firsts)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(firsts[:-1] - begins[:-1], runs)
    padded = np.concatenate([codes, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = (out + padded[at + k]) * np.uint64(_BASE)
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        code = _SEED
        for word in codes[firsts[text]:firsts[text + 1]].tolist():
            code = np.uint64((int(code) + word) * _BASE & 0xFFFFFFFFFFFFFFFF)
        out[begins[text]] = code
    return mixed(out), begins


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each part holds at most ``most_bytes`` of the text column,
    or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            done = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, done + most_bytes, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
