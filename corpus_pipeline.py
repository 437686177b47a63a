"""The training-corpus pipeline: five stages from raw documents to a weighted mix.

Every stage takes the documents that the one before it kept and returns documents with the
same columns; the last adds the order and passes of the mix. Columns beyond ``doc_id``, ``text``,
``lang``, ``source`` and ``n_chars`` pass through all stages as they are, whatever their names.
``run`` stores each stage's result in the shared checkpoint folder, so a lost executor costs one
stage at most. An empty table stays empty."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatlens.llm import decontamination, language_id, line_dedup, near_duplicates, source_mix
from vatlens.llm.jobs import fold, table
from vatlens.session import discard, stored

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def beside_other_columns(stage: Stage) -> Stage:
    """The stage with all columns that aren't those of documents out of its operator's way."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        aside = {name: f"__other_{n}" for n, name in enumerate(docs.columns) if name not in DOCUMENT_COLUMNS}
        kept = stage(spark, docs.withColumnsRenamed(aside), folder)
        return kept.withColumnsRenamed({held: name for name, held in aside.items()})

    return run_stage


@beside_other_columns
def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, with ``lang`` as identified from the text. Null texts and
    those without letters go, and so does everything if no document has a language to learn from.
    Rows that repeat a document stay or go together."""
    model = language_id.train(docs, fold("doc_id", 5) != 0)
    found = language_id.identify(docs, model).filter(F.col("lang_pred") != language_id.UNKNOWN)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else c for c in docs.columns])


@beside_other_columns
def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sources carry; those left without text go. Each such
    line stays at its first place, so the first of equal documents may keep what the others lose.
    Null and empty texts have no lines to lose and stay."""
    cleaned = line_dedup.without_boilerplate(docs).filter((F.col("lines") > F.col("removed")) | (F.col("removed") == 0))
    return cleaned.select(*[F.char_length("text").cast(t).alias(c) if c == "n_chars" else c for c, t in docs.dtypes])


@beside_other_columns
def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest id.
    Rows that repeat that id stay together, and rows without an id always stay."""
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=3, radius=2)
    extra = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


@beside_other_columns
def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item was found. Null and empty texts hold none; rows that repeat
    a document stay or go together."""
    marked = decontamination.mark_benchmark_passages(docs, table(spark, folder, "benchmark"))
    return marked.filter(F.size("matches") == 0).select(*docs.columns)


@beside_other_columns
def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix in training order: a row for every pass of a document (``mix_pass``), sorted by the time
    at which the pass finishes (``mix_time``), then by id. Texts without words, null ones too, cost
    nothing and come once. Rows that repeat a document are taken together, and a null source is a
    source of its own."""
    taken = source_mix.mix_sources(docs).filter(F.col("passes") > 0)
    passes = taken.withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.col("passes"))))
    later = F.when(F.col("target") > 0, (F.col("mix_pass") - 1) * F.col("source_size") / F.col("target")).otherwise(0.0)
    return passes.select(*docs.columns, "mix_pass", (F.col("finish") + later).alias("mix_time")).orderBy("mix_time", "doc_id")


STAGES = [
    ("language identification", identified),
    ("line de-duplication", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder. A stage's table is removed once the next one is stored."""
    docs, done = table(spark, folder, "documents"), None
    for _, stage in STAGES:
        docs, path = stored(stage(spark, docs, folder), "corpus")
        if done:
            discard(spark, done)
        done = path
    return docs
