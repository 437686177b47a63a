"""Party groups and document reference roots against plain Python on small inputs."""

from __future__ import annotations

import os
import random

from vatlens.operators import graphs
from vatlens.sources.snapshot import read_table


def _norm(name: str) -> str:
    return " ".join(name.split()).lower()


def brute_groups(rows):
    """Union-find over party ids linked by tax id or normalised name."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for pid, name, tax in rows:
        find(pid)
        for key in ([("tax", tax)] if tax is not None else []) + [("name", _norm(name))]:
            if key in first:
                union(first[key], pid)
            else:
                first[key] = pid
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    return {pid: (min(members), len(members)) for members in groups.values() for pid in members}


def brute_roots(rows):
    docs = {d for d, _ in rows if d is not None}
    par = {}
    for d, ref in rows:
        if d is not None and ref is not None and ref != d and ref in docs:
            par[d] = min(par.get(d, ref), ref)
    out = {}
    for d in docs:
        path, seen, cur = [d], {d: 0}, d
        while cur in par:
            cur = par[cur]
            if cur in seen:
                root = min(path[seen[cur]:])
                out[d] = (root, path.index(root))
                break
            seen[cur] = len(path)
            path.append(cur)
        else:
            out[d] = (cur, len(path) - 1)
    return out


def test_party_groups_match_union_find(spark):
    # Made-up parties: shared tax ids, names differing only in case and spacing, a chain.
    rows = [("p1", "Alpha BV", "T1"), ("p2", "  alpha \u00a0 bv ", None), ("p3", "Beta", "T1"), ("p4", "Gamma", "T2"),
            ("p5", "Delta", "T2"), ("p6", "Delta", None), ("p7", "Solo", None), ("p8", "Epsilon", "T3"),
            ("p9", "ALPHA\tBV", "T4"), ("p10", "Zeta", "T4")]
    df = spark.createDataFrame(rows, "custSupID string, custSupName string, custTaxRegIdent string")
    got = {r[0]: (r[1], r[2]) for r in graphs.party_entity_groups(df).collect()}
    assert got == brute_groups(rows)


def test_party_groups_on_snapshot(spark, data_dir):
    parties = read_table(spark, os.path.join(data_dir, "odd"), "ledger_parties")
    rows = [(r[0], r[1], r[2]) for r in parties.select("custSupID", "custSupName", "custTaxRegIdent").collect()]
    got = {r[0]: (r[1], r[2]) for r in graphs.party_entity_groups(parties).collect()}
    assert got == brute_groups(rows)


def test_reference_roots_with_cycles_and_tails(spark):
    # Made-up document references: a cycle with tails, a self reference, a dangling one, a tree.
    rows = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "d"), ("f", None), ("g", "f"), ("h", "g"),
            ("j", "x"), ("k", "k"), ("m", "n"), ("n", "m"), ("p", "q"), ("q", "r"), ("r", "s"), ("s", "q"),
            ("t", "p"), ("u", "t"), (None, "a"), ("g", "h")]
    random.seed(7)
    rows += [(f"z{i:03d}", f"z{random.randrange(i):03d}" if i else None) for i in range(60)]
    df = spark.createDataFrame(rows, "docRef string, invRef string")
    got = {r[0]: (r[1], r[2]) for r in graphs.document_reference_roots(df).collect()}
    assert got == brute_roots(rows)


def test_reference_roots_on_snapshot(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "journal_lines")
    rows = [(r[0], r[1]) for r in lines.select("docRef", "invRef").collect()]
    got = {r[0]: (r[1], r[2]) for r in graphs.document_reference_roots(lines).collect()}
    assert got == brute_roots(rows)


def test_reference_roots_statement_matches_plain_python():
    import duckdb
    import pandas as pd

    # Made-up references: a cycle with tails into it, a tree and a dangling reference.
    rows = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "d"), ("f", None), ("g", "f"), ("h", "g"),
            ("j", "x"), ("p", "q"), ("q", "r"), ("r", "q"), ("t", "p")]
    con = duckdb.connect()
    con.register("journal_lines", pd.DataFrame(rows, columns=["docRef", "invRef"]))
    got = {r[0]: (r[1], r[2]) for r in con.sql(graphs.DOCUMENT_REFERENCE_ROOTS_SQL).fetchall()}
    assert got == brute_roots(rows)


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    # A made-up chain of 256 nodes whose two smallest ids lie at opposite ends.
    order = [0, *range(2, 256), 1]
    links = spark.createDataFrame(list(zip(order, order[1:])), "a int, b int")
    rounds = []
    stored = graphs.stored
    monkeypatch.setattr(graphs, "stored", lambda df, name: rounds.append(name) or stored(df, name))
    assert {tuple(r) for r in graphs.linked_components(links).collect()} == {(n, 0) for n in range(256)}
    assert len(rounds) <= 12


def test_components_of_random_links_match_union_find(spark):
    random.seed(11)
    pairs = [(random.randrange(300), random.randrange(300)) for _ in range(220)]
    parent = list(range(300))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    got = {r[0]: r[1] for r in graphs.linked_components(spark.createDataFrame(pairs, "a int, b int")).collect()}
    assert got == {n: find(n) for a, b in pairs if a != b for n in (a, b)}
