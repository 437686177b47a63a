"""Language identification in two steps: the family first, then the language within it.

Both steps use linear support vector machines, one for every pair of classes, over the
frequencies of hashed byte trigrams of the lower-cased text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vatlens.llm.words import slices, text_bytes

FEATURES = 4096
UNKNOWN = "und"

# Families of closely related languages, by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "uralic": ["et", "fi", "hu"],
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}


def _letters() -> np.ndarray:
    """Class of each byte: letters by themselves in lower case, everything else in ASCII a space."""
    classes = np.full(256, 32, np.uint32)
    classes[97:123] = np.arange(97, 123)
    classes[65:91] = np.arange(97, 123)
    classes[128:] = np.arange(128, 256)
    return classes


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """A unit vector per text, zero where the text has no letters. Two spaces behind every text
    keep its last trigrams free of the next text."""
    data, starts = text_bytes(texts)
    number = np.arange(len(starts) - 1)
    spaced = np.full(len(data) + 2 * len(number), 32, np.uint32)
    spaced[np.arange(len(data)) + np.repeat(2 * number, np.diff(starts))] = _letters()[data]
    grams = spaced[:-2] | spaced[1:-1] << 8 | spaced[2:] << 16
    places = (grams * np.uint32(2654435761)) >> np.uint32(20)
    for n, a, b, text in zip(number, starts, starts[1:], texts):
        counts = np.sqrt(np.bincount(places[a + 2 * n:b + 2 * n], minlength=FEATURES).astype(np.float32))
        known = (data[a:b] & 0xDF > 64) & (data[a:b] & 0xDF < 91) & (data[a:b] < 128)
        if not known.any() and not any(c.isalpha() for c in text.as_py() or ""):
            counts[:] = 0
        yield counts / max(float(np.sqrt(counts @ counts)), 1.0)


def train_svm(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last is the
    bias. Both classes weigh the same. Accelerated gradient steps on unit rows."""
    rows, signs = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)]), signs.astype(rows.dtype)
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(rows.dtype)
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - signs * (rows @ ahead))
        moved = ahead + (rows.T @ (share * signs * slack) * 2 - penalty * ahead) / (4 + penalty)
        weights, ahead = moved, moved + rows.dtype.type(step / (step + 3)) * (moved - weights)
    return weights


class OneVersusOne:
    """A machine for every pair of classes. The class that wins most pairs is predicted, of
    equal ones that with the larger sum of margins; its confidence is that of its closest pair."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray) -> None:
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        of = np.searchsorted(self.classes, labels)
        chosen = [(of == a) | (of == b) for a, b in self.pairs]
        self.weights = np.array(
            [train_svm(rows[c], np.where(of[c] == a, 1.0, -1.0)) for c, (a, _) in zip(chosen, self.pairs)]
        ).reshape(len(self.pairs), rows.shape[1] + 1)

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        if not self.pairs:
            return self.classes[0], 1.0
        margins = np.zeros((len(self.classes),) * 2)
        for (a, b), margin in zip(self.pairs, self.weights[:, :-1] @ row + self.weights[:, -1]):
            margins[a, b], margins[b, a] = margin, -margin
        best = max(range(len(self.classes)), key=lambda c: ((margins[c] > 0).sum(), margins[c].sum()))
        closest = np.delete(margins[best], best).min()
        return self.classes[best], float(1 / (1 + np.exp(-4 * np.clip(closest, -8, 8))))


class LanguageModel:
    """The family machines and, for every family, the machines of its languages."""

    def __init__(self, rows: np.ndarray, labels: list[str]) -> None:
        codes = np.array(labels, dtype=object)
        families = np.array([_FAMILY.get(code, code) for code in labels], dtype=object)
        self.family = OneVersusOne(rows, families) if labels else None
        self.within = {f: OneVersusOne(rows[families == f], codes[families == f]) for f in set(families.tolist())}

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        if self.family is None or not row.any():
            return UNKNOWN, 0.0
        family, sure = self.family.predict(row)
        language, surer = self.within[family].predict(row)
        return language, sure * surer


def train(docs: DataFrame, learn_from: Column, per_language: int = 250, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> LanguageModel:
    """A model of the languages in ``lang``, learned from up to ``per_language`` whole documents
    of each, picked by a hash of their ids among rows where ``learn_from`` holds. Null texts and
    languages teach nothing; of rows that share id and language, the first text in byte order does."""
    labelled = docs.filter(learn_from & F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(lang).alias("label"), F.col(text).alias("text")
    )
    turn = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    ids = labelled.select("id", "label").distinct()
    chosen = ids.withColumn("turn", turn).filter(F.col("turn") <= per_language).select("id", "label")
    rows = labelled.join(F.broadcast(chosen), ["id", "label"]).groupBy("id", "label").agg(F.min("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 21):
            vectors = [v.astype(np.float32).tobytes() for v in features(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(vectors, pa.binary())], ["id", "label", "vector"])

    sample = rows.mapInArrow(run, rows.select("id", "label", F.lit(b"").alias("vector")).schema).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("id", "ascending"), ("vector", "ascending")])
    vectors = np.frombuffer(b"".join(sample.column("vector").to_pylist()), np.float32).reshape(-1, FEATURES)
    told = vectors.any(axis=1)
    return LanguageModel(vectors[told], [label for label, t in zip(sample.column("label").to_pylist(), told) if t])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged by the whole text alone.
    A null text or one without letters is ``und`` with score 0, as is every text when the model
    had nothing to learn from. Columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score")])
    schema = rows.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 1 << 21):
            found = [shared.value.predict(v) for v in features(part.column(text))]
            names = pa.array([f[0] for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, names, pa.array([f[1] for f in found], pa.float64())], schema.names)

    return rows.mapInArrow(run, schema)
