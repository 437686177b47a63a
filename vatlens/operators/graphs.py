"""Graph jobs over ledger entities: party groups and document reference chains.

Both are iterative Spark jobs. Every round is a join and an aggregation over
the whole node table, and the table is written to the cluster's shared
checkpoint folder after each round so that the lineage stays short and a lost
executor costs one round, not the whole computation. Links are never
expanded into all pairs of a group: a shared key links each member to the key,
and a hot key is a skewed join key that AQE splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatlens.functions.text import normalized_name
from vatlens.session import discard, materialized, stored


def _stored(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder and read back: the lineage ends
    here, and the planner sees the table's real size instead of an estimate
    compounded over rounds of self-joins."""
    return materialized(df, "round")


def linked_components(links: DataFrame) -> DataFrame:
    """Components of the graph given by ``links`` with columns ``a, b``, one row per link.

    Returns ``node, component`` for every linked node, where ``component`` is the smallest
    node of its component; nodes without a link to another node are left out. Each round
    points a link's larger end first at the smallest neighbour of its smaller end, then
    joins all smaller neighbours of a node to the smallest of them. Every component thus
    shrinks to a star around its smallest node in a number of rounds that grows with the
    logarithm of the longest chain, and the number of links never grows."""
    spark = links.sparkSession
    edges, path = stored(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or state[0] == 0:
            return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        before = state
        nearest = edges.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("nearest"))
        raised = edges.join(nearest, "lo", "left").select("hi", F.coalesce("nearest", "lo").alias("lo")).distinct()
        smallest = raised.groupBy("hi").agg(F.min("lo").alias("root"))
        joined = raised.join(smallest, "hi").select(
            F.explode(F.array(F.struct(F.col("hi"), F.col("root").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("e")
        )
        edges, newer = stored(joined.select("e.*").filter(F.col("hi") != F.col("lo")).distinct(), "links")
        discard(spark, path)
        path = newer


def connected_components(memberships: DataFrame) -> DataFrame:
    """Components of the graph in which nodes sharing a key are linked.

    ``memberships`` has columns ``node`` and ``key`` (a node may have several keys;
    a NULL key links nothing). Returns ``node, component`` where ``component`` is
    the smallest node of its component. Each member is linked to its key's smallest
    member, never to every other member."""
    keyed = memberships.filter(F.col("key").isNotNull())
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"))
    found = linked_components(keyed.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    return memberships.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def party_entity_groups(parties: DataFrame) -> DataFrame:
    """Party ids that are probably one business, linked through an equal VAT number or
    an equal normalised name, transitively. One row per party id with the smallest id
    of its group and the group's size."""
    by_tax = parties.select(F.col("custSupID").alias("node"), F.concat(F.lit("tax:"), "custTaxRegIdent").alias("key"))
    by_name = parties.select(
        F.col("custSupID").alias("node"), F.concat(F.lit("name:"), normalized_name("custSupName")).alias("key")
    )
    groups = connected_components(by_tax.unionByName(by_name).filter(F.col("node").isNotNull()))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("custSupID"), F.col("component").alias("group_id"), "group_size"
    )


def reference_parents(lines: DataFrame) -> DataFrame:
    """``doc, parent``: each distinct document with the smallest invoice reference it
    carries that names another existing document (NULL when none)."""
    docs = lines.filter(F.col("docRef").isNotNull()).select(F.col("docRef").alias("doc")).distinct()
    refs = (
        lines.filter(F.col("docRef").isNotNull() & F.col("invRef").isNotNull() & (F.col("invRef") != F.col("docRef")))
        .select(F.col("docRef").alias("doc"), F.col("invRef").alias("parent"))
        .distinct()
        .join(docs.select(F.col("doc").alias("parent")), "parent", "left_semi")
        .groupBy("doc")
        .agg(F.min("parent").alias("parent"))
    )
    return docs.join(refs, "doc", "left")


def _double_round(table: DataFrame) -> DataFrame:
    """One pointer-doubling round over ``node, anc, dist, anc_root, seg_min``: every node
    jumps to its ancestor's ancestor, adding distances and keeping the smallest node met.
    Roots point to themselves at distance 0, so a resolved node stays put."""
    ahead = table.select(
        F.col("node").alias("a_node"), F.col("anc").alias("a_anc"), F.col("dist").alias("a_dist"),
        F.col("anc_root").alias("a_anc_root"), F.col("seg_min").alias("a_min"),
    )
    joined = table.join(ahead, F.col("anc") == F.col("a_node"), "inner")
    return _stored(joined.select(
        "node",
        F.col("a_anc").alias("anc"),
        (F.col("dist") + F.col("a_dist")).alias("dist"),
        F.col("a_anc_root").alias("anc_root"),
        F.least("seg_min", "a_min").alias("seg_min"),
    ))


def _pointer_table(parents: DataFrame) -> DataFrame:
    roots = parents.filter(F.col("parent").isNull()).select(F.col("doc").alias("root"))
    return parents.join(roots, parents["parent"] == roots["root"], "left").select(
        F.col("doc").alias("node"),
        F.coalesce("parent", "doc").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        (F.col("parent").isNull() | F.col("root").isNotNull()).alias("anc_root"),
        F.col("doc").alias("seg_min"),
    )


def document_reference_roots(lines: DataFrame) -> DataFrame:
    """Each document with the original document its reference chain leads back to and
    the number of steps. A chain that runs into a cycle ends at the cycle's smallest
    document.

    Pointer doubling runs until every node has reached a root. Nodes still unresolved
    once the distance covered (2^k) is at least their number lead into cycles: one
    more round puts each of them on its cycle, having met the whole cycle, so the
    cycle's smallest document is known. Cycles are cut there and doubling resumes
    over the remaining forest. The number of rounds grows with the logarithm of the
    longest chain, not with the ledger."""
    parents = _stored(reference_parents(lines))
    table = _stored(_pointer_table(parents))
    steps, forest = 1, False
    while True:
        unresolved = table.filter(~F.col("anc_root")).count()
        if unresolved == 0:
            break
        table = _double_round(table)
        if forest or steps < unresolved:
            steps *= 2
            continue
        # Each unresolved node's ancestor now lies on its cycle, and that ancestor's
        # own smallest node met is the cycle's smallest document.
        forest = True
        on_cycle = table.filter(~F.col("anc_root")).select(F.col("anc").alias("node")).distinct()
        cycle_min = on_cycle.join(table, "node").select(F.col("seg_min").alias("cut")).distinct()
        if cycle_min.limit(1).count() == 0:
            steps *= 2
            continue
        cut = parents.join(cycle_min, parents["doc"] == cycle_min["cut"], "left").select(
            "doc", F.when(F.col("cut").isNotNull(), F.lit(None)).otherwise(F.col("parent")).alias("parent")
        )
        table = _stored(_pointer_table(cut))
        steps = 1
    return table.select(
        F.col("node").alias("docRef"), F.col("anc").alias("root_docRef"), F.col("dist").cast("int").alias("depth")
    )


# DuckDB statement of the party groups: every node reachable from each party id
# through shared keys (a recursive walk, fine for test-sized tables), the smallest
# reaching id naming the group.
PARTY_ENTITY_GROUPS_SQL = r"""
WITH RECURSIVE links AS (
    SELECT DISTINCT custSupID AS node, 'tax:' || custTaxRegIdent AS key
    FROM ledger_parties WHERE custSupID IS NOT NULL AND custTaxRegIdent IS NOT NULL
    UNION
    SELECT DISTINCT custSupID, 'name:' || lower(trim(regexp_replace(custSupName, '[\s\p{Z}\x{85}\x{0B}]+', ' ', 'g')))
    FROM ledger_parties WHERE custSupID IS NOT NULL AND custSupName IS NOT NULL
),
walk(start, node) AS (
    SELECT DISTINCT custSupID, custSupID FROM ledger_parties WHERE custSupID IS NOT NULL
    UNION
    SELECT w.start, l2.node FROM walk w JOIN links l1 ON l1.node = w.node JOIN links l2 ON l2.key = l1.key
),
groups AS (SELECT node AS custSupID, min(start) AS group_id FROM walk GROUP BY node)
SELECT custSupID, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""

# DuckDB statement of the reference roots: a recursive walk up the parent links from
# every document for at most twice the number of documents, so that a walk that runs
# into a cycle passes every node of that cycle at least twice.
DOCUMENT_REFERENCE_ROOTS_SQL = """
WITH RECURSIVE docs AS (SELECT DISTINCT docRef AS doc FROM journal_lines WHERE docRef IS NOT NULL),
parents AS (
    SELECT docRef AS doc, min(invRef) AS parent FROM journal_lines
    WHERE docRef IS NOT NULL AND invRef IS NOT NULL AND invRef <> docRef AND invRef IN (SELECT doc FROM docs)
    GROUP BY docRef
),
walk(start, node, depth) AS (
    SELECT doc, doc, 0 FROM docs
    UNION ALL
    SELECT w.start, p.parent, w.depth + 1 FROM walk w JOIN parents p ON p.doc = w.node
    WHERE w.depth < 2 * (SELECT count(*) FROM docs)
),
last AS (SELECT start, max(depth) AS d FROM walk GROUP BY start),
ended AS (
    SELECT w.start, w.node AS root, w.depth FROM walk w JOIN last l ON l.start = w.start AND l.d = w.depth
    WHERE w.node NOT IN (SELECT doc FROM parents)
),
cycle_nodes AS (
    SELECT start, node FROM walk WHERE start NOT IN (SELECT start FROM ended)
    GROUP BY start, node HAVING count(*) >= 2
),
cycle_roots AS (SELECT start, min(node) AS root FROM cycle_nodes GROUP BY start),
cycled AS (
    SELECT c.start, c.root, min(w.depth) AS depth FROM cycle_roots c
    JOIN walk w ON w.start = c.start AND w.node = c.root GROUP BY c.start, c.root
)
SELECT start AS docRef, root AS root_docRef, CAST(depth AS INTEGER) AS depth FROM ended
UNION ALL
SELECT start, root, CAST(depth AS INTEGER) FROM cycled
"""
