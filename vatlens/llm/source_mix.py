"""Mixing of sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents that is served in proportion to its target.
A document's virtual finish time is the number of words its source has sent by the end of
it over the source's target, so at time 1 every source has sent its target and the mix its
budget. A source with a target above its size sends its documents a second time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vatlens.session import materialized

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: list[float], share: float, most_passes: int) -> DataFrame:
    """Each source's target: the budget, ``share`` of all words, split by weight, where no
    target exceeds ``most_passes`` times the source and the excess is split again.

    ``totals`` has one row per source (``source, source_size``). Weights go to the sources
    in code-point order, null last, starting over when they run out. Sources are filled in
    order of the level at which they reach their limit, so one sorted pass finds the level
    at which the budget is spent."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    limits = totals.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1).alias("weight"),
        (F.col("source_size") * float(most_passes)).alias("limit"),
        (F.sum("source_size").over(Window.partitionBy()) * share).alias("budget"),
    ).withColumn("level", F.col("limit") / F.col("weight"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    fair = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # The first source whose fair share stays within its limit sets the level of all later ones.
    levels = limits.withColumn("fair", F.when(fair <= F.col("level"), fair))
    spent = F.first("fair", ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, 0))
    return levels.select(
        "source", "source_size", F.least(F.col("limit"), F.coalesce(spent * F.col("weight"), F.col("limit"))).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_passes: int = 2,
    text: str = "text", source: str = "source", doc_id: str = "doc_id", blocks: int = 1024,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (its source's), ``passes`` (how
    often the mix takes the document), ``taken`` (words over all passes) and ``finish`` (virtual
    finish time of its first pass). Columns of these names are replaced.

    A pass is taken when it finishes by time 1. One closing document per source, the one
    whose size comes nearest to what is then missing, is added where it brings the source
    nearer to its target. Texts without words, null ones too, cost nothing and are taken
    once. The shuffle is a hash of id and text, so reruns agree; rows that repeat id, source
    and text are taken or left together. A null source is a source of its own.

    A source's running word count is built in two steps, over the totals of ``blocks``
    ranges of the shuffle and then within each range, so no source is sorted in one task."""
    added = ("size", "source_size", "target", "passes", "taken", "finish")
    keyed = docs.select(
        F.struct(*[c for c in docs.columns if c not in added]).alias("row"), F.col(doc_id).alias("id"),
        F.col(source).alias("of"), F.xxhash64(text).alias("body"), F.col(text).alias("words"),
    )
    units = materialized(
        keyed.select("id", "of", "body", word_count(F.col("words")).alias("size"))
        .groupBy("id", "of", "body").agg(F.first("size").alias("size"), F.sum("size").alias("load"))
        .withColumn("turn", F.xxhash64("id", "body")).withColumn("block", F.pmod("turn", F.lit(blocks)).cast("int")),
        "mix",
    )
    totals = units.groupBy(F.col("of").alias("source"), "block").agg(F.sum("load").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
    targets = source_targets(
        totals.groupBy("source").agg(F.sum("block_size").alias("source_size")), list(weights), share, most_passes
    ).withColumnRenamed("source", "of_target")
    plan = offsets.join(targets, F.col("source").eqNullSafe(F.col("of_target"))).drop("of_target").withColumnRenamed("block", "of_block")
    within = Window.partitionBy("of", "block").orderBy("turn", "id", "body").rowsBetween(Window.unboundedPreceding, 0)
    queue = (
        units.withColumn("sent", F.sum("load").over(within))
        .join(plan, F.col("of").eqNullSafe(F.col("source")) & (F.col("block") == F.col("of_block")))
        .withColumn("sent", F.col("sent") + F.col("offset"))
        .withColumn("passes", F.when(F.col("load") == 0, 1).when(F.col("sent") > F.col("target"), 0).otherwise(
            F.least(F.lit(most_passes), 1 + F.floor((F.col("target") - F.col("sent")) / F.col("source_size")).cast("int"))))
        .select("id", "of", "body", "size", "load", "sent", "source_size", "target", "passes")
    )
    queue = materialized(queue, "mix")
    served = queue.groupBy(F.col("of").alias("source")).agg((F.first("target") - F.sum(F.col("load") * F.col("passes"))).alias("gap"))
    misfit = F.abs(F.col("gap") - F.col("load"))
    closing = (
        queue.join(served, F.col("of").eqNullSafe(F.col("source")))
        .filter((F.col("load") > 0) & (F.col("passes") < most_passes) & (misfit < F.col("gap")))
        .groupBy("source").agg(F.min(F.struct(misfit, F.col("sent"))).alias("last"))
        .select("source", F.col("last.sent").alias("last"))
    )
    schedule = queue.join(closing, F.col("of").eqNullSafe(F.col("source")), "left").select(
        F.col("id").alias("id_"), F.col("of").alias("of_"), F.col("body").alias("body_"), "size", "source_size", "target",
        (F.col("passes") + F.when((F.col("load") > 0) & (F.col("sent") == F.col("last")), 1).otherwise(0)).alias("passes"),
        F.when(F.col("target") > 0, F.col("sent") / F.col("target")).otherwise(0.0).alias("finish"),
    )
    same = F.col("id").eqNullSafe(F.col("id_")) & F.col("of").eqNullSafe(F.col("of_")) & (F.col("body") == F.col("body_"))
    return keyed.join(schedule, same).select(
        "row.*", "size", "source_size", "target", "passes", (F.col("size") * F.col("passes")).alias("taken"), "finish"
    )
