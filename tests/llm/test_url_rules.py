"""URL rules against a plain comparison of every page with every rule."""

from __future__ import annotations

import random

import pytest

from vatlens.llm import url_rules


def _cases():
    """Made-up hosts of few labels, so that many rules nest, and one host with half of all pages."""
    dice = random.Random(5)
    labels = ["a", "b", "ab", "a-b", "é", ""]

    def host():
        return ".".join(dice.choices(labels, k=dice.randint(1, 4)))

    hosts = [host() for _ in range(300)] + ["b.ab.a"] * 300
    pages = [(h, dice.choice(["", "/", "/x", "/x/y", "/X"])) for h in hosts]
    rules = {(host(), dice.choice(["", "/", "/x", "/x/"])): dice.choice(["allow", "block"]) for _ in range(80)}
    return pages, [(h, p, v) for (h, p), v in rules.items()]


def _fits(page, rule):
    return (page[0] == rule[0] or page[0].endswith("." + rule[0])) and page[1].startswith(rule[1])


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_every_page_gets_its_longest_rule(spark, ranges):
    pages, rules = _cases()
    table = spark.createDataFrame([(i, f"http://{h}{p}?q") for i, (h, p) in enumerate(pages)], "key int, url string")
    found = url_rules.judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string"), otherwise="none", ranges=ranges).collect()
    assert sorted(r["key"] for r in found) == list(range(len(pages)))
    for r in found:
        page = pages[r["key"]]
        assert (r["host"], r["path"]) == page
        fitting = [rule for rule in rules if _fits(page, rule)]
        longest = max((len(h + p) for h, p, _ in fitting), default=None)
        best = {(h + p, v) for h, p, v in fitting if len(h + p) == longest} or {(None, "none")}
        assert (r["rule"], r["verdict"]) in best


def test_rules_are_stored_once_however_many_ranges(spark, monkeypatch):
    written = []
    keep = url_rules.stored

    def counted(table, name):
        result = keep(table, name)
        written.append(result[0].filter("stack IS NOT NULL").count())
        return result

    monkeypatch.setattr(url_rules, "stored", counted)
    pages, rules = _cases()
    table = spark.createDataFrame([(f"http://{h}{p}",) for h, p in pages], "url string")
    for ranges in (2, 50):
        url_rules.judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string"), ranges=ranges)
    assert written == [len({h for h, _, _ in rules})] * 2
