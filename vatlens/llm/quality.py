"""Text quality by logistic regression over hashed word n-grams.

A text's features are its words, its word shapes (which letters are capitals, which
punctuation stands where), pairs of neighbours of either kind, and words that repeat the one
before. The weights are trained with follow-the-regularised-leader updates, one document
after another; a score is a sparse dot product with the features' frequencies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatlens.llm.words import byte_classes, mixed, slices, word_codes

BITS = 18
# Frequencies are small numbers; this brings them to the scale that the updates expect.
SCALE = 8.0


def _shapes() -> np.ndarray:
    """Class of each byte: small letters and non-ASCII alike, capitals alike, digits alike,
    punctuation by itself."""
    classes = byte_classes(fold_case=False)
    classes[97:123], classes[65:91], classes[48:58], classes[128:] = 98, 66, 49, 98
    return classes


def feature_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature numbers, five for every word, and the index of each text's first word."""
    words, firsts = word_codes(texts, byte_classes(fold_case=False))
    shapes, _ = word_codes(texts, _shapes())
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[:len(words)]
    shape_before = np.concatenate([np.zeros(1, np.uint64), shapes[:-1]])[:len(words)]
    begins = firsts[:-1][np.diff(firsts) > 0]
    before[begins], shape_before[begins] = 0, 0
    grams = np.stack([
        words, shapes + np.uint64(1), words + before * np.uint64(3), shapes + shape_before * np.uint64(5),
        (before == words).astype(np.uint64),
    ], axis=1)
    return (mixed(grams) >> np.uint64(64 - BITS)).astype(np.int32), firsts


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 6, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after ``passes`` rounds of per-coordinate updates over (places, values, label);
    the last weight is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(examples)):
            at, values, label = examples[k]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, documents: int = 4000, text: str = "text", doc_id: str = "doc_id", label: str = "quality") -> np.ndarray:
    """Weights learned from up to ``documents`` labelled whole documents, picked by a hash of
    their ids among the labels where ``learn_from`` (over ``doc_id``) holds. Null labels and
    texts teach nothing; an id with several labels teaches each, and one with several texts the
    first in byte order."""
    chosen = (
        labels.filter(learn_from & F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
        .distinct().orderBy(F.xxhash64("id"), "id", "label").limit(documents)
    )
    texts = docs.filter(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 21):
            grams, firsts = feature_places(part.column("text"))
            found = [np.unique(grams[a:b], return_counts=True) for a, b in zip(firsts, firsts[1:])]
            yield pa.RecordBatch.from_arrays([
                part.column("id"), part.column("label"),
                pa.array([p.astype(np.int32).tobytes() for p, _ in found], pa.binary()),
                pa.array([(c * (SCALE / max(1, c.sum()))).astype(np.float32).tobytes() for _, c in found], pa.binary()),
            ], ["id", "label", "places", "counts"])

    sample = rows.mapInArrow(run, rows.select("id", "label", F.lit(b"").alias("places"), F.lit(b"").alias("counts")).schema).toArrow()
    sample = sample.sort_by([("id", "ascending"), ("label", "ascending"), ("places", "ascending")]).to_pydict()
    return train_ftrl([
        (np.append(np.frombuffer(p, np.int32), 1 << BITS), np.append(np.frombuffer(c, np.float32), 1.0), y)
        for p, c, y in zip(sample["places"], sample["counts"], sample["label"])
    ])


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of a good text, and ``predicted``, 1 from 0.5 on,
    judged by the whole text alone. A null or empty text gets the score of a text without
    features. Columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select(*[c for c in docs.columns if c not in ("score", "predicted")])
    schema = rows.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 1 << 21):
            places, firsts = feature_places(part.column(text))
            total = np.concatenate([[0.0], np.cumsum(shared.value[places].sum(axis=1))])
            sizes = np.maximum(np.diff(firsts), 1) * places.shape[1]
            score = 1 / (1 + np.exp(-(np.diff(total[firsts]) * SCALE / sizes + shared.value[-1])))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))], schema.names)

    return rows.mapInArrow(run, schema)
