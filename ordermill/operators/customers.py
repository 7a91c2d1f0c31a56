"""Customer reports: top customers per region and first-time buyers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import as_date, date_to_utc_timestamp, lit_date
from ordermill.operators.cleaning import PROCESSED_TABLES_SQL
from ordermill.operators.marts import ORDER_FACTS_CTE_SQL


def top_customers_by_region(facts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue customers per region by summed item net revenue, ties kept.

    ``rank`` is 1 plus the number of customers of the region with strictly greater revenue; NaN ranks above
    every number and NULL below. Revenues are compared as decimal sums, so the order of rows cannot break a tie. A NULL region is its own group. ``rank() <= n`` with a literal ``n`` is planned
    as a group limit on both sides of the shuffle, so a region with many customers ships only its top rows.
    """
    exact = F.sum(F.expr("try_cast(net_revenue AS decimal(28, 6))"))
    revenue = facts.groupBy("customer_id", "customer_name", "region").agg(
        F.sum("net_revenue").alias("total_revenue"), exact.alias("_exact"))
    # NaN revenues tie with each other, whatever their other lines add up to.
    nan = F.coalesce(F.isnan("total_revenue"), F.lit(False))
    w = Window.partitionBy("region").orderBy(nan.desc(), F.when(~nan, F.col("_exact")).desc_nulls_last())
    return (revenue.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= n)
            .select("customer_id", "customer_name", "region", "total_revenue", F.col("rank").cast("int")))


def first_time_buyers(orders: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Customers whose first order is on or after ``as_of - days`` (no upper bound); NULL ids form a group."""
    cutoff = date_to_utc_timestamp(lit_date(as_date(as_of) - _dt.timedelta(days=days)))
    return (orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
            .where(F.col("first_order_date") >= cutoff))


# --- the same results as DuckDB SQL, for tests ---------------------------------------------------------------------------


TOP_CUSTOMERS_BY_REGION_SQL = ORDER_FACTS_CTE_SQL + """,
r AS (SELECT customer_id, customer_name, region, sum(net_revenue) AS total_revenue FROM facts GROUP BY ALL)
SELECT customer_id, customer_name, region, total_revenue, rk AS rank
FROM (SELECT *, rank() OVER (PARTITION BY region ORDER BY total_revenue DESC NULLS LAST) AS rk FROM r)
WHERE rk <= 3"""

FIRST_TIME_BUYERS_SQL = PROCESSED_TABLES_SQL + """
SELECT customer_id, min(order_date) AS first_order_date FROM p_orders GROUP BY customer_id
HAVING min(order_date) >= TIMESTAMP '2025-12-24'"""
