"""Text operators on small made-up rows, against plain Python and each library's own results."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from vatlens.llm import (
    decontamination, fingerprints, language_id, language_model, line_dedup, near_duplicates, quality, source_mix,
    token_counts, url_rules,
)
from vatlens.llm.words import byte_classes, shingle_codes, word_codes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, words):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with null, empty, blank, repeated and very long texts."""
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randrange(1, 90)), "en", f"s{i % 7}", 1) for i in range(60)]
    rows += [(100, None, None, None, None), (101, "", "en", "s1", 0), (102, "  \n\t ", None, None, 5), (103, "A b", "en", "s2", 3)]
    rows += [rows[5], rows[5], (None, "no id here", "en", "s1", 10), (104, rows[7][1], "en", "s3", 1), (105, sentence(rng, 40_000), "en", "s1", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_word_and_shingle_codes_follow_equality():
    texts = pa.array(["The cat sat", None, "", "the CAT  sat\n on", "x"])
    codes, firsts = word_codes(texts, byte_classes())
    assert firsts.tolist() == [0, 3, 3, 3, 7, 8]
    assert codes[:3].tolist() == codes[3:6].tolist() and len(set(codes.tolist())) == 5
    runs, begins = shingle_codes(codes, firsts, 3)
    assert begins.tolist() == [0, 1, 1, 1, 3, 4] and runs[0] == runs[1]


def test_token_counts_equal_the_tokenizer(docs):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(path := os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["aaaaaaa", "a  b \n c", "<|endoftext|>x<|endoftext|>", "日本 👩‍👧 don't", " a", "a ", "ab" * 400]
    extra = docs.sparkSession.createDataFrame([(900 + i, t, None, None, i) for i, t in enumerate(odd)], SCHEMA)
    for row in rows_of(token_counts.token_counts(docs.union(extra).withColumn("copy", F.col("text")), path)):
        text = row["copy"] or ""
        assert row["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode())


def test_url_rules_pick_the_longest(spark):
    urls = ["http://A.Example.net/en/1?x", "https://example.net/de", "http://b.example.com/de/", "http://notexample.com/de/", None, "no url", "http://x.net", "http://x.net:80/", "http://org/fr/#a"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + urls[:1])], "page_id int, url string, host string")
    rules = url_rules.rules_table(spark, [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")])
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows_of(url_rules.judge_urls(pages, rules, ranges=3))}
    assert got[0] == got[9] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert [got[i][2] for i in range(1, 9)] == ["net/", "example.com/de/", None, None, None, None, None, "org/fr/"]
    assert got[4][:2] == got[5][:2] == ("", "")
    assert all(r["verdict"] == "allow" for r in rows_of(url_rules.judge_urls(pages, rules.limit(0))))


def test_boilerplate_keeps_first_occurrence(spark):
    rows = [(i, f"own line {i}\nAll rights reserved. \n\nshared {i // 3}", None, f"s{i}" if i else None, 0) for i in range(9)]
    rows += [(20, None, None, "s1", 0), (21, "All rights reserved.", None, "s1", 0), rows[8]]
    got = rows_of(line_dedup.without_boilerplate(spark.createDataFrame(rows, SCHEMA).withColumn("lines", F.lit("clash")), min_sites=5))
    texts = {r["doc_id"]: (r["text"], r["removed"], r["lines"]) for r in got}
    assert len(got) == 12 and texts[0][0] == rows[0][1] and texts[20] == (None, 0, 0) and texts[21] == ("", 1, 1)
    assert texts[4] == ("own line 4\n\nshared 1", 1, 3)


def test_mix_comes_near_targets_and_reruns_agree(docs):
    first, again = (sorted(rows_of(source_mix.mix_sources(docs)), key=str) for _ in range(2))
    assert first == again and len(first) == docs.count()
    sources = {r["source"]: r for r in first}
    for name, row in sources.items():
        own = [r for r in first if r["source"] == name]
        assert row["source_size"] == sum(len(re.findall(source_mix.WORD, r["text"] or "")) for r in own)
        assert row["target"] <= 2 * row["source_size"] and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
        assert abs(sum(r["taken"] for r in own) - row["target"]) <= max(r["size"] for r in own) / 2 + 1
    total = sum(r["source_size"] for r in sources.values())
    assert sum(r["target"] for r in sources.values()) == pytest.approx(1.5 * total)


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(docs):
    got = rows_of(near_duplicates.near_duplicate_groups(docs))
    texts = {r["doc_id"]: r["text"] for r in rows_of(docs)}
    assert len(got) == docs.count()
    assert all(int(r["fingerprint"], 16) == brute_fingerprint(texts[r["doc_id"]]) for r in got)
    group = {r["doc_id"]: r["component_id"] for r in got}
    assert group[104] == group[7] == 7 and group[102] == group[101] == group[100] == 100


@pytest.mark.parametrize("block", [4096, 40])
def test_dense_groups_of_fingerprints_are_linked(spark, block):
    rng = np.random.default_rng(5)
    centre = int(rng.integers(1 << 62))
    flips = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (300, 2))} | {int(x) for x in rng.integers(1 << 62, size=200)}
    prints = spark.createDataFrame([(p,) for p in flips], "fingerprint long")
    links = [tuple(r) for r in near_duplicates.close_fingerprints(prints, 2, block=block).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    parent = {p: p for p in flips}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[find(a)] = find(b)
    assert all(find(a) == find(b) for a in flips for b in flips if (a ^ b).bit_count() <= 2)


def test_benchmark_passages_are_found_exactly_and_edited(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (12, 30, 60)] + [None, "", "too short"]
    edited = items[2].split()
    edited[30] = "changed"
    texts = [f"{sentence(rng, 50)} {items[1].upper()}, {sentence(rng, 50)}", f"{sentence(rng, 9)} {' '.join(edited)} {sentence(rng, 3)}", items[0], "Too short!", sentence(rng, 200), None, "this is too short for it"]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in rows_of(decontamination.benchmark_passages(docs, benchmark))}
    assert set(got) == {(0, 1), (1, 2), (2, 0), (3, 5)}
    assert (got[0, 1]["similarity"], got[0, 1]["first_word"], got[0, 1]["words"]) == (1.0, 50, 30)
    assert got[1, 2]["similarity"] == pytest.approx(51 / 61)
    small_blocks = decontamination.mark_benchmark_passages(docs, benchmark, block_bytes=200)
    assert {(r["doc_id"], m["item_id"]) for r in rows_of(small_blocks) for m in r["matches"]} == set(got)
    assert decontamination.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_benchmark_index_selects_few_items_and_misses_no_window(spark):
    """Against a comparison of every item with every window of its length in made-up texts."""
    rng = random.Random(12)
    items = [sentence(rng, rng.choice([8, 15, 30, 80])) for _ in range(300)]
    index = decontamination.BenchmarkIndex(list(range(len(items))), items, 5)
    strangers = [decontamination.simhash(np.array([rng.getrandbits(64) for _ in range(40)], np.uint64)) for _ in range(200)]
    assert np.mean([len(index.candidates(s)) for s in strangers]) < 0.1 * len(items)
    texts = []
    for item in rng.sample(items, 120):
        words = item.split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join([sentence(rng, rng.randrange(1, 30)), *words, sentence(rng, rng.randrange(1, 30))]))
    expected = set()
    for n, text in enumerate(texts):
        runs = [tuple(w) for w in zip(*(text.split()[k:] for k in range(5)))]
        for i, item in enumerate(items):
            own = [tuple(w) for w in zip(*(item.split()[k:] for k in range(5)))]
            if set(own) & set(runs):
                for at in range(len(runs) - len(own) + 1):
                    common = sum((Counter(own) & Counter(runs[at:at + len(own)])).values())
                    if common >= 0.8 * (2 * len(own) - common):
                        expected.add((n, i))
    found = {(n, m["item_id"]) for n, ms in enumerate(index.matches(pa.array(texts), 0.8)) for m in ms}
    assert len(expected) > 40 and expected <= found


def test_fingerprints_estimate_likeness(docs):
    got = rows_of(fingerprints.edited_fingerprints(docs))
    assert len(got) == docs.count()
    order = sorted(rows_of(docs), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""))
    after = {r["doc_id"]: n["text"] or "" for r, n in zip(order, order[1:] + order[:1])}
    by_id = {r["doc_id"]: r for r in got}
    for row in order:
        text, half = row["text"] or "", len(row["text"] or "") // 2
        if row["doc_id"] != 5:
            edited = text[:len(text) - half] + after[row["doc_id"]][:half]
            assert by_id[row["doc_id"]]["edited_sha256"] == __import__("hashlib").sha256(edited.encode()).hexdigest()
    assert by_id[104]["fingerprint"] == by_id[7]["fingerprint"]
    assert by_id[105]["near_edited"] == pytest.approx(1 / 3, abs=0.4)


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(4)
    words = {"en": "the and with this house water", "de": "der und mit dieses haus wasser", "fr": "le et avec cette maison eau", "es": "el y con esta casa agua"}
    rows = [(i, " ".join(rng.choice(words[l].split()) for _ in range(12)), l, None, 0) for i, l in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "en", None, 0), (901, "12 !? 3", "en", None, 0)], SCHEMA)
    model = language_id.train(docs, F.col("doc_id") % 3 != 0)
    got = rows_of(language_id.identify(docs, model))
    assert all(r["lang_pred"] == ("und" if r["doc_id"] >= 900 else r["lang"]) and 0 <= r["score"] <= 1 for r in got)
    nothing = language_id.train(docs.limit(0), F.lit(True))
    assert {r["lang_pred"] for r in rows_of(language_id.identify(docs, nothing))} == {"und"}


def test_language_features_depend_on_the_text_alone():
    texts = ["ab", "", None, "the END", "x", "été", "a b c", "12"]
    together = list(language_id.features(pa.array(texts)))
    for text, vector in zip(texts, together):
        assert (next(language_id.features(pa.array([text], pa.string()))) == vector).all()
    for a, b in zip(together[::-1], language_id.features(pa.array(texts[::-1]))):
        assert (a == b).all()


def test_languages_and_scores_hold_after_repartitioning(spark):
    rng = random.Random(9)
    rows = [(i, "".join(rng.choices("abcdeé ", k=rng.randrange(9))), rng.choice(["en", "fr", "de"]), None, 0) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:20] + [(3, "other text", rows[3][2], None, 0)], SCHEMA)
    found = []
    for parts in (1, 7):
        dealt = docs.repartition(parts)
        model = language_id.train(dealt.withColumn("id", F.lit("clash")).withColumn("label", F.lit(1)), F.lit(True), per_language=40)
        found.append(sorted((r["doc_id"], r["text"], r["lang_pred"], r["score"]) for r in rows_of(language_id.identify(dealt, model))))
    assert found[0] == found[1]


def test_quality_is_learned(spark):
    rng = random.Random(6)
    good = [sentence(rng, 40).capitalize() + "." for _ in range(80)]
    rows = [(i, t if i % 4 else t.upper().replace(" ", "!! "), None, None, 0) for i, t in enumerate(good)]
    docs = spark.createDataFrame(rows + [(500, None, None, None, 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(80)] + [(500, 1), (3, None)], "doc_id long, quality int")
    clashing = docs.withColumn("id", F.lit("clash")).withColumn("label", F.lit("clash"))
    got = rows_of(quality.score_quality(docs, quality.train(clashing, labels, F.col("doc_id") % 3 != 1)))
    assert all(r["predicted"] == int(r["doc_id"] % 4 > 0) for r in got if r["doc_id"] < 80)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_byte_model_is_a_distribution_and_word_model_is_exact(docs):
    keys, _ = language_model.byte_runs(pa.array([r["text"] for r in rows_of(docs.limit(40))]))
    nodes = [np.unique(language_model._tail(keys[(keys >> np.uint64(56)) >= n], n), return_counts=True) for n in range(1, 7)]
    trie = language_model.ContextTrie(np.concatenate([k for k, _ in nodes]), np.concatenate([n for _, n in nodes]))
    for context in (b"\xff", b"alpha", b" beta", b"qqqqq"):
        runs = [int.from_bytes((context + bytes([b]))[-6:], "big") | min(6, len(context) + 1) << 56 for b in range(256)]
        assert (10 ** trie.log10(np.array(runs, np.uint64))).sum() == pytest.approx(1)
    learned = [r for r in rows_of(docs) if (r["doc_id"] or 0) % 7 != 2]
    counts = {}
    for row in learned:
        for word in [*(row["text"] or "").lower().split(), None]:
            counts[word] = counts.get(word, 0) + 1
    total, size = sum(counts.values()), len(counts)
    scored = rows_of(language_model.score_texts(docs.withColumn("copy", F.col("text")), F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True)), frequent_words=20))
    for row in scored:
        tokens = [*(row["copy"] or "").lower().split(), None]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row["base_score"] == pytest.approx(sum(np.log10((counts.get(t, 0) + 1) / (total + size + 1)) for t in tokens))


def test_byte_model_uses_every_counted_run_whatever_is_broadcast(docs):
    texts = docs.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    learn_from = F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True))
    keys, _ = language_model.byte_runs(pa.array([r["text"] for r in rows_of(texts.filter(learn_from))]))
    nodes = [np.unique(language_model._tail(keys[(keys >> np.uint64(56)) >= n], n), return_counts=True) for n in range(1, 7)]
    trie = language_model.ContextTrie(np.concatenate([k for k, _ in nodes]), np.concatenate([n for _, n in nodes]))
    expected = {r["at"]: trie.log10(language_model.byte_runs(pa.array([r["text"]], pa.string()))[0]).sum() for r in rows_of(texts)}
    for most in (0, 300, 1_000_000):
        scored = rows_of(language_model.score_texts(texts, learn_from, frequent_runs=most))
        assert {r["at"]: r["score"] for r in scored} == pytest.approx(expected)
    counts = language_model.count_corpus(texts.select(F.coalesce("text", F.lit("")).alias("text"), learn_from.alias("learned")))
    small, whole = ({r["key"]: r["score"] for r in rows_of(language_model.score_runs(language_model.trie_nodes(counts), n))} for n in (1, 1 << 20))
    assert small == pytest.approx(whole)


def test_operators_accept_empty_tables(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        line_dedup.without_boilerplate(none), token_counts.token_counts(none, path), source_mix.mix_sources(none),
        near_duplicates.near_duplicate_groups(none), fingerprints.edited_fingerprints(none), language_model.score_texts(none, F.lit(True)),
        decontamination.benchmark_passages(none, none.select(F.col("doc_id").alias("item_id"), "text")),
    ):
        assert result.count() == 0
