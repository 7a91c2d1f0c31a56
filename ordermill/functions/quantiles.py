"""Exact percentiles and global ranking buckets, computed without gathering a group into one task.

``exact_percentiles`` works on a value histogram: rows are first counted per (group, value), which Spark combines
map-side, then cumulative counts over each group's *distinct* values locate the ranks needed. A group with
billions of rows but few distinct values (days to pay, unit prices) costs a handful of rows after the first
aggregate, and the result is exact.

``global_ntile`` numbers rows in a total order with a distributed sort: each range partition counts its rows, the
per-partition offsets (one row per partition, a proven small table) are broadcast, and a row's global position is
its partition offset plus its position inside the sorted partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import stored

def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-NULL values) and each named percentile by linear interpolation
    between closest ranks, at 0-based position p x (n - 1) in the ascending sorted values.

    With p = 0.5 this is the median (mean of the two middle values for an even count), with p = 1 the maximum.
    Cumulative counts come from one global sort of the histogram, so no group is ranked inside one task.
    """
    vals = df.where(F.col(value).isNotNull())
    hist = _cumulative_by_sort(vals.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")), keys, value)
    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_cum") - F.col("_c") <= idx) & (idx < F.col("_cum"))
            aggs.append(F.min(F.when(hit, F.col(value))).alias(f"_{name}_{side}"))
    out = hist.groupBy(*keys).agg(*aggs)
    cols = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        cols.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return out.select(*keys, "n", *cols)


def _cumulative_by_sort(hist: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Adds ``_cum`` (count of the group's values up to and including this one) and ``_n`` (group size) to a
    (keys, value, _c) histogram using a distributed sort: running sums inside each sorted range partition,
    plus broadcast per-partition offsets (one row per partition)."""
    ranked = stored(hist.orderBy(*keys, value).withColumn("_pid", F.spark_partition_id()), "histogram")
    in_part = Window.partitionBy("_pid").orderBy(*keys, value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_local", F.sum("_c").over(in_part))
    totals = ranked.groupBy("_pid").agg(F.sum("_c").alias("_t"))
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    ranked = ranked.join(F.broadcast(offsets), "_pid").withColumn("_g", F.col("_off") + F.col("_local"))
    groups = ranked.groupBy(*keys).agg(F.min(F.col("_g") - F.col("_c")).alias("_start"),
                                       F.sum("_c").alias("_n"))
    groups = groups.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_start", "_n")
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    j = ranked.join(groups, cond, "inner")
    return j.select(*keys, value, "_c", (F.col("_g") - F.col("_start")).alias("_cum"), "_n")


def ntile_of_position(position: Column, total: Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` bucket (1-based) of a 0-based position among ``total`` rows: equal-size buckets,
    the larger ones first."""
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1) \
        .otherwise(r + F.floor((position - big) / F.greatest(q, F.lit(1))) + 1).cast("int")


def global_position(df: DataFrame, order: list[Column], name: str = "_pos") -> DataFrame:
    """Adds the 0-based position of every row in the total order ``order`` (which must be a total order)."""
    ranked = df.orderBy(*order).withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id()})
    ranked = ranked.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Both the counts and the positions must see the same sorted partitions: pin them. A lost cached block is
    # recomputed from the same range bounds (fixed once on the driver) into the same partition.
    ranked = ranked.persist(StorageLevel.MEMORY_AND_DISK)
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset", F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    out = ranked.join(F.broadcast(offsets), "_pid", "inner")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_mid", "_local", "_offset")
