"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns the job's whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import exact_dedup as exact
from ordermill.llm import (bpe, decontamination, html_text, language, line_dedup, mixing, quality, search, sharding,
                           simhash, substring_dedup)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each group of identical texts, for every document."""
    return exact.duplicate_groups(_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 over the sources takes from each document."""
    return mixing.words_taken(_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among eight shards, and its shard if there were nine."""
    return sharding.shard_slots(_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is covered by passages of the benchmark's items."""
    docs, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return decontamination.scan(docs, benchmark, F.col("doc_id")).withColumnRenamed("doc", "doc_id")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a network trained on four fifths of the labelled ones."""
    return language.predicted(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    pages = html_text.page_texts(_table(spark, data_dir, "pages"), F.struct("page_id", "url"))
    return pages.select("doc.page_id", "doc.url", "text")


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document (0 toxic, 1 low quality, 2 good), and whether it is kept."""
    ratings = quality.label_grades(_table(spark, data_dir, "labels"))
    graded = quality.graded(_table(spark, data_dir, "documents"), ratings, F.col("doc_id"))
    return graded.withColumnRenamed("doc", "doc_id")


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line within two edits.

    Lines of 12 to 23 characters may differ by one edit, shorter ones not at all.
    """
    return line_dedup.without_repeated_lines(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 or more words that stood earlier."""
    return (substring_dedup.without_repeats(_table(spark, data_dir, "documents"), F.col("doc_id"))
            .select(F.col("doc").alias("doc_id"), "n_words", "n_removed", "kept_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    tokens = bpe.encoded(_table(spark, data_dir, "documents"), F.col("doc_id"), with_text=True)
    return tokens.select(F.col("doc").alias("doc_id"), F.array_size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
