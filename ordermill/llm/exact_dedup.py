"""Exact deduplication of documents by a heavy-hitter split.

Every text becomes a SHA-256 digest in one scan. A Misra-Gries sketch over all digests names those that may be
frequent; their true counts and surviving rows are then aggregated exactly, and this short table is broadcast, so
that copies of frequent texts are settled where they lie and never meet in one task. All other digests have few
copies each and are grouped by an ordinary shuffle of small (digest, id) rows. Texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import stored

# Counters of the Misra-Gries sketch, and how many digests at most take the broadcast path (about 100 bytes each).
# A digest on more than about a thousandth of all rows is always among them.
SKETCH_COUNTERS = 8192
FREQUENT_DIGESTS = 2000


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256, row_id``.

    Rows with identical texts form a group; the row with the largest id stays (a NULL id comes before all others).
    A NULL text counts as empty. Of repeated rows with the same id and text exactly one is kept; ``row_id`` tells
    them apart. Other columns of ``docs`` are not read, whatever their names. An empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row_id"),
                              F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest")), "digests")
    row = F.struct("doc_id", "row_id")
    sketch = F.expr(f"approx_top_k(xxhash64(digest), {FREQUENT_DIGESTS}, {SKETCH_COUNTERS})")
    frequent = (rows.select(F.explode(sketch).alias("top")).where("top.count > 1")
                .select(F.col("top.item").alias("hash")))
    winners = stored(rows.join(F.broadcast(frequent), F.xxhash64("digest") == F.col("hash"), "left_semi")
                     .groupBy("digest").agg(F.max(row).alias("best"), F.count(F.lit(1)).alias("group_size")), "winners")
    settled = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = (rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
              .withColumn("best", F.max(row).over(group)).withColumn("group_size", F.count(F.lit(1)).over(group)))
    return settled.unionByName(others).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("best.row_id") == F.col("row_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "row_id")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for each distinct text."""
    whole = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "documents")
    groups = duplicate_groups(whole.select("row", F.struct(F.col(f"doc.{id_col}"), "row").alias("id"),
                                           F.col(f"doc.{text_col}").alias("text")), "id", "text")
    return whole.join(groups.where("kept").select(F.col("doc_id.row").alias("row")), "row", "left_semi").select("doc.*")
