"""Approximate aggregates: mergeable sketches that keep partial results small whatever the group size.

* distinct buyers per daily group: a HyperLogLog sketch (``hll_sketch_agg``), mergeable across partitions and
  days with ``hll_union_agg``; small counts are kept exactly by the sketch's coupon lists;
* quantiles: ``percentile_approx`` (a Greenwald-Khanna summary per group) with a stated rank accuracy;
* heavy hitters: per-product line counts are combined map-side, so the shuffle carries one partial count per
  product and task; the counts are exact, which satisfies any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.marts import GROUP_KEYS, sales_rows
from ordermill.operators.reports import days_to_pay
from ordermill.session import respread

# log2 of the HLL sketch's bucket count: about 0.8 % relative standard error.
HLL_LG_K = 14
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_unique_customers_daily(orders: DataFrame, customers: DataFrame, payments: DataFrame,
                                  lg_k: int = HLL_LG_K) -> DataFrame:
    """Daily sales groups (NULL groups dropped) with the exact order count and a sketch estimate of buyers."""
    rows = sales_rows(orders, customers, payments)
    per_order = rows.select("order_id", "customer_id", *GROUP_KEYS).distinct()
    per_group = (per_order.where(F.col("order_date").isNotNull() & F.col("region").isNotNull()
                                 & F.col("channel").isNotNull())
                 .groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("order_count"),
                                           F.hll_sketch_agg("customer_id", lg_k).alias("customer_sketch")))
    return per_group.select(*GROUP_KEYS, "order_count",
                            F.hll_sketch_estimate("customer_sketch").cast("double").alias("approx_customers"))


def approx_days_to_pay_quantiles(orders: DataFrame, payments: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of days to pay per payment method (values of the group)."""
    d = days_to_pay(orders, payments)
    q = d.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("days_to_pay", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("payment_method", "payments", F.col("_q")[0].cast("int").alias("approx_p50"),
                    F.col("_q")[1].cast("int").alias("approx_p90"))


def approx_order_value_quantiles_by_region(orders: DataFrame, customers: DataFrame,
                                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of order value per customer region (values of the group)."""
    j = (orders.select("customer_id", "total_amount").where(~F.isnan("total_amount"))
         .join(respread(customers.select("customer_id", "region")), "customer_id", "inner"))
    q = j.groupBy("region").agg(F.count(F.lit(1)).alias("orders"),
                                F.percentile_approx("total_amount", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("region", "orders", F.col("_q")[0].alias("approx_q1"), F.col("_q")[1].alias("approx_median"),
                    F.col("_q")[2].alias("approx_q3"))


def approx_top_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Every product (NULL a value) on at least ``share`` of all order lines, with its line count."""
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    total = items.count()
    return (counts.where(F.col("_lines") >= F.lit(share * total))
            .select("product_id", F.col("_lines").cast("double").alias("est_lines")))
