"""Removal of boilerplate lines: lines that many sites carry.

Each distinct line gets a HyperLogLog sketch of the sites it stands on; sketches merge
as the lines are aggregated, so a line on every page costs no more than a rare one.
Lines whose estimate is near the threshold are counted exactly before anything goes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatlens.session import materialized

# log2 of a sketch's buckets, and the relative error that no estimate exceeds in practice
# (five standard errors).
SKETCH_BITS = 10
SKETCH_ERROR = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_table(docs: DataFrame, text: str = "text", site: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """One row per line that isn't blank: its document, place, site and code. White space
    around a line doesn't count. ``doc`` and ``body`` together name a document."""
    return docs.select(
        F.col(doc_id).alias("doc"), F.xxhash64(text).alias("body"), F.col(site).cast("string").alias("site"),
        F.posexplode(F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\r")))).alias("place", "line"),
    ).filter(F.col("line") != "").select("doc", "body", "site", "place", F.xxhash64("line").alias("code"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites: ``code``, ``first`` (the document and
    place where the line stands first). A null site counts as no site."""
    first = F.min(F.struct("doc", "body", "place")).alias("first")
    spread = lines.groupBy("code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), first
    )
    rough = materialized(spread.filter(F.col("sites") >= min_sites * (1 - SKETCH_ERROR)), "line-spread")
    sure = rough.filter(F.col("sites") > min_sites * (1 + SKETCH_ERROR))
    near = rough.filter(F.col("sites") <= min_sites * (1 + SKETCH_ERROR))
    exact = (
        lines.join(near.select("code"), "code", "left_semi")
        .filter(F.col("site").isNotNull()).select("code", "site").distinct()
        .groupBy("code").count().filter(F.col("count") >= min_sites)
    )
    return sure.select("code", "first").unionByName(near.join(exact, "code").select("code", "first"))


def without_boilerplate(
    docs: DataFrame, min_sites: int = 5, text: str = "text", site: str = "source", doc_id: str = "doc_id"
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text, plus ``lines`` (lines that
    aren't blank) and ``removed`` (how many of them went).

    A line is boilerplate when it stands on ``min_sites`` sites or more. Its first
    occurrence, by document id and place, stays, so every line of the collection is kept
    once. A null text stays null with 0 lines; a text that loses all its lines becomes
    empty. Rows that repeat a whole document are treated alike. Other columns pass
    through; ones named ``lines`` or ``removed`` are replaced."""
    lines = materialized(line_table(docs, text, site, doc_id), "lines")
    extra = (
        lines.join(widespread_lines(lines, min_sites), "code")
        .filter(F.struct("doc", "body", "place") != F.col("first"))
        .groupBy("doc", "body").agg(F.collect_set("place").alias("places"))
    )
    kept = [c for c in docs.columns if c not in ("lines", "removed")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    parts = F.split(F.col("row")[text], "\n")
    filled = F.size(F.filter(parts, lambda line: F.trim(line, F.lit(" \t\r")) != ""))
    left = F.array_join(F.filter(parts, lambda line, n: ~F.array_contains("places", n)), "\n")
    joined = rows.join(extra, F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("body")), "left")
    return joined.select(
        *[(F.when(F.col("places").isNull(), F.col("row")[c]).otherwise(left) if c == text else F.col("row")[c]).alias(c) for c in kept],
        F.when(F.col("row")[text].isNull(), 0).otherwise(filled).alias("lines"),
        F.coalesce(F.size("places"), F.lit(0)).alias("removed"),
    )


# Lines, removed lines and length of the text left, for five sites or more.
LINES_REMOVED_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, place, trim(line, E' \t\r') AS line
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS place FROM documents)
),
spread AS (
    SELECT line, min((doc_id, place)) AS first FROM lines WHERE line <> ''
    GROUP BY line HAVING count(DISTINCT source) >= 5
),
per_doc AS (
    SELECT l.doc_id, count(*) AS lines, count(s.line) FILTER (s.first <> (l.doc_id, l.place)) AS removed
    FROM lines l LEFT JOIN spread s USING (line) WHERE l.line <> '' GROUP BY l.doc_id
)
SELECT d.doc_id, coalesce(p.lines, 0)::INT AS lines, coalesce(p.removed, 0)::INT AS removed
FROM documents d LEFT JOIN per_doc p USING (doc_id)
"""
