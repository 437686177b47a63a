"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vatlens.llm import spelling_variants
from vatlens.llm.spelling_variants import spelling_variants as variants
from vatlens.llm.spelling_variants import word_runs


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def compared(words, least_letters=6, least_count=5, ratio=5):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts)


def edited(rng, word, letters):
    at = rng.randrange(len(word) + 1)
    return word[:at] + rng.choice([rng.choice(letters), ""]) + word[at + rng.randrange(2):]


@pytest.fixture(scope="module")
def words():
    """Made-up words, alike and of many lengths, some with repeated letters, with chains of variants."""
    rng, letters = random.Random(11), "abeéÿ"
    stems = ["".join(rng.choices(letters, k=rng.choice([5, 6, 7, 9, 33, 68, 69, 70, 75, 150]))) for _ in range(40)] + ["a" * 8, "ab" * 40]
    family = [*stems]
    for _ in range(400):
        family.append(edited(rng, rng.choice(family), letters))
    return [w for w in family for _ in range(rng.choice([1, 5, 5, 7, 30, 160]))]


@pytest.mark.parametrize("share, expected", [(20_000, 1.0), (50, 1.0), (10, 1e-9)])
def test_all_near_words_are_found(spark, words, monkeypatch, share, expected):
    monkeypatch.setattr(spelling_variants, "FREQUENT_SHARE", share)
    monkeypatch.setattr(spelling_variants, "EXPECTED", expected)
    rows = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")
    assert sorted(map(tuple, variants(rows).collect())) == compared(words)


def test_rows_without_words_and_chains(spark):
    assert variants(spark.createDataFrame([], "word string")).collect() == []
    chain = ["colour"] * 125 + ["colours"] * 25 + ["colourss"] * 5
    found = {r["word"]: (r["form"], r["root"]) for r in variants(spark.createDataFrame([(w,) for w in chain], "word string")).collect()}
    assert found == {"colour": (None, "colour"), "colours": ("colour", "colour"), "colourss": ("colours", "colour")}


def test_word_runs(spark):
    rows = spark.createDataFrame([(1, "Das ÜBEL, don't x2y"), (2, None), (3, ""), (4, "a " * 90_000)], "doc_id int, text string")
    runs = word_runs(rows.withColumn("word", F.lit("clash")))
    assert [r["word"] for r in runs.filter("doc_id < 4").collect()] == ["das", "Übel", "don", "t", "x", "y"]
    assert runs.filter("doc_id = 4").count() == 90_000
