"""From raw documents to shards of a training corpus, one stage after the other.

Each stage reads what the stage before it wrote. Documents without a recognisable language go first, then all but one
document of each near-duplicate group, then those that hold benchmark passages. What is left is mixed to the sources'
target weights and dealt into shards. Every stage gives an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import decontamination, language, mixing, sharding, simhash
from ordermill.session import stored


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or letters; a NULL ``lang`` becomes the predicted one. Repeated rows all stay."""
    return language.identified_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies; repeated rows and all texts without words count as copies."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; a NULL text or an empty benchmark holds none."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents by their source's weight; a NULL source is one more source."""
    return mixing.mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each row's ``shard``; a NULL text counts as an empty one."""
    return sharding.with_shard(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the result has their columns and a ``shard``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
