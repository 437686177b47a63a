"""Ready-to-run jobs over a folder of text tables.

Each function takes a Spark session and the folder that holds ``documents``, ``pages``,
``labels`` and ``benchmark`` as Parquet, and returns the job's whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatlens.llm import (
    decontamination,
    fingerprints,
    language_id,
    language_model,
    line_dedup,
    near_duplicates,
    quality,
    source_mix,
    token_counts,
    token_files,
    url_rules,
)
from vatlens.session import temporary_folder

# Rules for the pages' hosts and paths: host, path, verdict.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines removed that five sites or more carry."""
    return line_dedup.without_boilerplate(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.token_counts(table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in token files, as read back from them."""
    path = temporary_folder(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(table(spark, folder, "documents").select("doc_id", "text"), path, vocabulary, end_id=2)
    return token_files.read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rules_table(spark, PAGE_RULES)).drop("url")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    mixed = source_mix.mix_sources(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "finish")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, radius=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that learns from four folds of five."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = language_id.train(docs, fold("doc_id", 5) != 0)
    return language_id.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that learns from the labels of two folds of three."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    weights = quality.train(docs, table(spark, folder, "labels"), fold("doc_id", 3) != 1)
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    return quality.score_quality(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place of the passage."""
    return decontamination.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a byte model and a word model, both learned
    from six folds of seven."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, F.coalesce(fold("doc_id", 7) != 2, F.lit(True)))
    return scored.withColumn("held_out", F.coalesce(fold("doc_id", 7) == 2, F.lit(False)))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of a half-replaced copy, with their likeness."""
    return fingerprints.edited_fingerprints(table(spark, folder, "documents"))
