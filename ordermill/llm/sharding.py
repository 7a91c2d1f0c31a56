"""Sharding by weighted rendezvous hashing of stable record keys.

Each shard draws a hash-random score for a key, scaled by the shard's weight, and the highest score wins. A new
shard can only win keys for itself, so growing from n to n + 1 shards moves about 1/(n + 1) of the rows and none
between the old shards. The choice is one expression per row: no shuffle, no table of placements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import stored

SHARDS = 8
# Pieces of each shard that are numbered side by side.
PIECES = 4096


def shard_of(key: str | Column, weights: list[float]) -> Column:
    """Shard number for ``key`` among ``len(weights)`` shards, whose shares follow ``weights``. NULL is a key too."""
    def score(i: int, weight: float) -> Column:
        # 52 hash bits as a uniform number strictly between 0 and 1; -weight / ln(u) is largest with chance ~ weight
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(i), key), 12) + 0.5) / float(2 ** 52)
        return F.struct((-weight / F.log(u)).alias("score"), F.lit(i).alias("shard"))
    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def with_shard(docs: DataFrame, weights: list[float] | None = None, key_col: str = "doc_id") -> DataFrame:
    """``docs`` with a last column ``shard`` (replacing one of that name)."""
    return docs.withColumn("shard", shard_of(F.col(key_col), weights or [1.0] * SHARDS))


def write_shards(docs: DataFrame, path: str, weights: list[float] | None = None, key_col: str = "doc_id") -> None:
    """Write ``docs`` to ``path`` as one folder per shard (``shard=0`` ...)."""
    with_shard(docs, weights, key_col).write.partitionBy("shard").parquet(path)


def shard_slots(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where each document goes: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 1 (NULL text: 1), ``text_crc32`` its checksum (NULL text: 0). ``slot``
    numbers the rows of a shard from 0 without gaps, in hash order: a shard's pieces are counted first, and rows are
    numbered inside their piece. ``grown_shard`` is the shard if there were one more. ``law`` is ``key``: only the
    id and the number of shards decide. Equal rows may swap slots between runs; nothing else changes.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.col("doc_id")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                       shard_of(key, [1.0] * shards).alias("shard"), shard_of(key, [1.0] * (shards + 1)).alias("grown_shard"))
    rows = stored(rows.withColumn("order", F.xxhash64(F.lit("slot"), "doc_id", "text_crc32", "size"))
                  .withColumn("piece", F.pmod("order", F.lit(PIECES))), "shard_rows")
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(rows.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"), "pieces")
    inside = Window.partitionBy("shard", "piece").orderBy("order", "doc_id", "text_crc32", "size")
    slot = (F.col("start") + F.row_number().over(inside) - 1).alias("slot")
    return rows.join(starts, ["shard", "piece"]).select("doc_id", "size", "text_crc32", "law", "shard", slot, "grown_shard")
