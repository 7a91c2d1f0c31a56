"""Type 2 history of the customer dimension from dated snapshots, incremental merges and point-in-time views.

A snapshot row starts a new version when its tracked values differ, NULL-safely, from the same customer's
previous snapshot, so A -> B -> A gives three versions. Repeated (customer, date) rows are first collapsed to one,
so a customer's window holds at most one row per snapshot date: its size is bounded by the number of snapshots,
never by how many raw rows a customer has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_date
from ordermill.functions.ordering import nulls_last_key
from ordermill.operators.cleaning import PROCESSED_TABLES_SQL
from ordermill.session import respread

TRACKED = ["full_name", "email", "phone", "region"]
HISTORY_COLUMNS = ["customer_id", *TRACKED, "valid_from", "valid_to", "is_current", "version"]


def _same(cols: list[str], left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in cols])


def collapse_snapshots(snapshots: DataFrame, key: str = "customer_id", tracked: list[str] = TRACKED,
                       effective: str = "snapshot_date") -> DataFrame:
    """One row per (key, effective date): the first by tracked columns in order, ascending, NULLs last."""
    picked = snapshots.groupBy(key, effective).agg(F.min(nulls_last_key(tracked)).alias("_t"))
    return picked.select(key, *[F.col(f"_t.kv{i}").alias(c) for i, c in enumerate(tracked)], effective)


def scd2_history(snapshots: DataFrame, key: str = "customer_id", tracked: list[str] = TRACKED,
                 effective: str = "snapshot_date") -> DataFrame:
    """Type 2 history: valid_from, exclusive valid_to (NULL while open), is_current and version from 1."""
    snaps = collapse_snapshots(snapshots, key, tracked, effective)
    w = Window.partitionBy(key).orderBy(effective)
    prev = snaps.select("*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in tracked],
                        F.lag(effective).over(w).alias("_p_date"))
    starts = prev.where(F.col("_p_date").isNull() | ~_same(tracked, "", "_p_"))
    v = Window.partitionBy(key).orderBy(effective)
    out = starts.select(
        key, *tracked, F.col(effective).alias("valid_from"),
        F.lead(effective).over(v).alias("valid_to"),
        F.row_number().over(v).cast("int").alias("version"))
    return out.select(key, *tracked, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                      "version")


def scd2_apply(history: DataFrame, snapshot: DataFrame, key: str = "customer_id", tracked: list[str] = TRACKED,
               effective: str = "snapshot_date") -> DataFrame:
    """Merge one dated snapshot into a Type 2 history.

    Changed customers get their current version closed at the snapshot date and a new version opened; new
    customers get version 1 (or the next number); unchanged and absent customers keep their rows. Applying the
    same snapshot twice changes nothing.
    """
    snap = collapse_snapshots(snapshot, key, tracked, effective)
    state = history.groupBy(key).agg(
        F.max("version").alias("_max_version"),
        F.max(F.when(F.col("is_current"), F.struct(
            F.col("version").alias("version"), *[F.col(c).alias(c) for c in tracked]))).alias("_cur"))
    cur = state.select(key, "_max_version", F.col("_cur.version").alias("_cur_version"),
                       *[F.col(f"_cur.{c}").alias(f"_c_{c}") for c in tracked])
    joined = snap.join(cur, key, "left")
    changed = joined.where(F.col("_cur_version").isNull() | ~_same(tracked, "", "_c_"))
    opened = changed.select(
        key, *tracked, F.col(effective).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        (F.coalesce(F.col("_max_version"), F.lit(0)) + 1).cast("int").alias("version"))
    closing = changed.where(F.col("_cur_version").isNotNull()).select(
        F.col(key).alias("_k"), F.col("_cur_version").alias("_v"), F.col(effective).alias("_close"))
    updated = history.join(closing, (F.col(key) == F.col("_k")) & (F.col("version") == F.col("_v")), "left")
    updated = updated.select(
        key, *tracked, "valid_from",
        F.when(F.col("_close").isNotNull(), F.col("_close")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("_close").isNotNull(), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "version")
    return updated.unionByName(opened).select(*HISTORY_COLUMNS)


def as_of(history: DataFrame, day, key: str = "customer_id", tracked: list[str] = TRACKED) -> DataFrame:
    """The dimension as it stood on ``day``: the version with valid_from <= day < valid_to (or open)."""
    d = F.lit(day).cast("date")
    return (history.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))
            .select(key, *tracked, "version"))


def sales_by_historical_region(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Order revenue per month and the region each customer had on the order date.

    A range join: equi-join on customer_id, then the validity interval as a filter. A customer has at most one
    version per snapshot date, so the join fans out by a bounded factor; unknown customers and orders before the
    first version keep a NULL region.
    """
    o = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
         .select("order_id", "customer_id", utc_date("order_date").alias("_d"), "total_amount"))
    h = history.select(F.col("customer_id").alias("_hc"), "region", "valid_from", "valid_to")
    cond = ((F.col("customer_id") == F.col("_hc")) & (F.col("valid_from") <= F.col("_d"))
            & (F.col("valid_to").isNull() | (F.col("_d") < F.col("valid_to"))))
    j = o.join(respread(h), cond, "left")
    return j.groupBy(F.trunc("_d", "month").alias("month"), "region").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_sales"))


# --- the same results as DuckDB SQL, for tests ---------------------------------------------------------------------------

CUSTOMER_SCD2_HISTORY_CTE_SQL = """
WITH s AS (
  SELECT customer_id, snapshot_date, full_name, email, phone, region FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, snapshot_date
                                 ORDER BY full_name NULLS LAST, email NULLS LAST, phone NULLS LAST,
                                          region NULLS LAST) AS rn
    FROM customer_snapshots) WHERE rn = 1),
p AS (
  SELECT *, lag(full_name) OVER w AS pf, lag(email) OVER w AS pe, lag(phone) OVER w AS pp, lag(region) OVER w AS pr,
         lag(snapshot_date) OVER w AS pd
  FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)),
st AS (
  SELECT * FROM p WHERE pd IS NULL OR full_name IS DISTINCT FROM pf OR email IS DISTINCT FROM pe
                        OR phone IS DISTINCT FROM pp OR region IS DISTINCT FROM pr),
history AS (
  SELECT customer_id, full_name, email, phone, region, snapshot_date AS valid_from,
         lead(snapshot_date) OVER w2 AS valid_to, lead(snapshot_date) OVER w2 IS NULL AS is_current,
         row_number() OVER w2 AS version
  FROM st WINDOW w2 AS (PARTITION BY customer_id ORDER BY snapshot_date))"""

CUSTOMER_SCD2_HISTORY_SQL = CUSTOMER_SCD2_HISTORY_CTE_SQL + "\nSELECT * FROM history"

CUSTOMERS_AS_OF_SQL = CUSTOMER_SCD2_HISTORY_CTE_SQL + """
SELECT customer_id, full_name, email, phone, region, version FROM history
WHERE valid_from <= DATE '2025-03-15' AND (valid_to IS NULL OR DATE '2025-03-15' < valid_to)"""

SALES_BY_HISTORICAL_REGION_SQL = PROCESSED_TABLES_SQL + CUSTOMER_SCD2_HISTORY_CTE_SQL.replace("\nWITH s AS (", ",\ns AS (", 1) + """
SELECT CAST(date_trunc('month', CAST(o.order_date AS DATE)) AS DATE) AS month, h.region, count(*) AS order_count,
       sum(o.total_amount) AS total_sales
FROM p_orders o LEFT JOIN history h ON o.customer_id = h.customer_id AND h.valid_from <= CAST(o.order_date AS DATE)
     AND (h.valid_to IS NULL OR CAST(o.order_date AS DATE) < h.valid_to)
WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2"""
