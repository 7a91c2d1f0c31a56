"""Curated marts: customer order summary, item-level order facts, daily sales.

Join order matters for skew, not for results: customers are joined to *orders* (one row per order) before the
order-level attributes are joined to items, so the hot-customer key is shuffled at order granularity, and the
large item table is joined only on ``order_id``, which is evenly spread. Nothing is broadcast by force: every
side here grows with the data, and AQE picks broadcast or splits skewed partitions at run time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import as_date, date_to_utc_timestamp, lit_date, utc_date
from ordermill.operators.cleaning import PROCESSED_TABLES_SQL
from ordermill.session import respread

GROUP_KEYS = ["order_date", "region", "channel"]
DAILY_SALES_COLUMNS = [*GROUP_KEYS, "total_sales", "order_count", "unique_customers", "most_used_payment_method"]


def customer_orders_summary(orders: DataFrame, as_of, active_days: int = 90) -> DataFrame:
    """Lifetime order metrics per customer_id and an active/inactive flag.

    Reads processed orders only: customers without orders are absent, and NULL or unknown customer ids form
    groups of their own. ``active`` means the last order is on or after ``as_of - active_days`` (inclusive).
    """
    cutoff = date_to_utc_timestamp(lit_date(as_date(as_of) - _dt.timedelta(days=active_days)))
    out = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("total_amount_spent"),
        F.avg("total_amount").alias("average_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return out.withColumn(
        "active_status",
        F.when(F.col("last_order_date") >= cutoff, F.lit("active")).otherwise(F.lit("inactive")))


def order_level(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per processed order whose customer is a processed customer, with the customer's attributes."""
    cust = respread(customers.select("customer_id", F.col("full_name").alias("customer_name"), "region"))
    return (orders.select("order_id", "customer_id", "order_date", "channel")
            .join(cust, "customer_id", "inner"))


FACT_COLUMNS = ["order_date", "order_id", "order_item_id", "customer_id", "customer_name", "region", "product_id",
                "product_name", "category", "quantity", "price_per_unit", "discount", "net_revenue", "channel"]


def net_revenue(quantity="quantity", price="price_per_unit", discount="discount"):
    """quantity x price - discount; the discount is an absolute amount for the whole line."""
    return F.col(quantity) * F.col(price) - F.col(discount)


def order_facts(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Item-level fact table: one row per item whose order and customer both survived cleaning."""
    per_order = order_level(orders, customers)
    joined = items.join(per_order, "order_id", "inner")
    return joined.select(
        utc_date("order_date").alias("order_date"), "order_id", "order_item_id", "customer_id", "customer_name",
        "region", "product_id", "product_name", "category", "quantity", "price_per_unit", "discount",
        net_revenue().alias("net_revenue"), "channel")


def order_facts_with_payments(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Order facts plus the order's payment totals, repeated on every item of the order (not shares)."""
    pay = payments.groupBy("order_id").agg(
        F.sum("amount").alias("_paid"),
        F.count(F.lit(1)).alias("_n"),
        F.max("payment_date").alias("last_payment_date"),
    )
    out = facts.join(pay, "order_id", "left")
    return out.select(
        *FACT_COLUMNS,
        F.when(F.col("_n").isNull(), F.lit(0.0)).otherwise(F.col("_paid")).alias("paid_amount"),
        F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("payment_count"),
        "last_payment_date",
    )


def sales_rows(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Every (order, its customer, one of its payments) combination, with the daily group keys."""
    per_order = (orders.select("order_id", "customer_id", "order_date", "channel", "total_amount")
                 .join(respread(customers.select("customer_id", "region")), "customer_id", "inner"))
    return (per_order.join(payments.select("order_id", "payment_method"), "order_id", "inner")
            .withColumn("order_date", utc_date("order_date")))


def daily_sales_aggregates(orders: DataFrame, customers: DataFrame, payments: DataFrame,
                           count_orders_once: bool = False, ties: str = "all",
                           keep_null_groups: bool = False) -> DataFrame:
    """Sales, orders, buyers and the most used payment method per order date, region and channel.

    Defaults keep the load's long-standing semantics: an order's total counts once *per payment row*, every tied
    top method gives its own row, and groups with a NULL date, region or channel are dropped.
    ``count_orders_once`` counts each order's total once, ``ties='first'`` keeps the lowest tied method by code
    point (NULL last), and ``keep_null_groups`` keeps NULL groups.
    """
    if ties not in ("all", "first"):
        raise ValueError("ties must be 'all' or 'first'")
    rows = sales_rows(orders, customers, payments)

    # One aggregate right after the join (which is already partitioned by order_id, so it needs no shuffle)
    # feeds both branches below. Every column is a grouping key, so neither branch can prune it differently:
    # the exchanges under it are identical and Spark computes the cleaning and joins once.
    per_order_method = rows.groupBy("order_id", "customer_id", *GROUP_KEYS, "total_amount", "payment_method").agg(
        F.count(F.lit(1)).alias("_n"))
    if not keep_null_groups:
        per_order_method = per_order_method.where(
            F.col("order_date").isNotNull() & F.col("region").isNotNull() & F.col("channel").isNotNull())
    per_order = per_order_method.groupBy("order_id", "customer_id", *GROUP_KEYS, "total_amount").agg(
        F.sum("_n").alias("_pays"))
    # Every order here has at least one payment (_pays >= 1). Referencing _pays in both modes keeps the payment
    # method in the shared aggregate's keys, so the optimizer cannot prune the two branches apart.
    sales = (F.when(F.col("_pays") > 0, F.col("total_amount")) if count_orders_once
             else F.col("total_amount") * F.col("_pays"))
    metrics = per_order.groupBy(*GROUP_KEYS).agg(
        F.sum(sales).alias("total_sales"),
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )

    method_counts = per_order_method.groupBy(*GROUP_KEYS, "payment_method").agg(F.sum("_n").alias("_uses"))
    if ties == "all":
        top_uses = method_counts.groupBy(*GROUP_KEYS).agg(F.max("_uses").alias("_uses"))
        top = (method_counts.join(top_uses, [method_counts[k].eqNullSafe(top_uses[k]) for k in GROUP_KEYS]
                                  + [method_counts["_uses"] == top_uses["_uses"]], "left_semi")
               .select(*GROUP_KEYS, F.col("payment_method").alias("most_used_payment_method")))
    else:
        best = method_counts.groupBy(*GROUP_KEYS).agg(
            F.min(F.struct((-F.col("_uses")).alias("u"), F.col("payment_method").isNull().alias("n"),
                           F.col("payment_method").alias("m"))).alias("_best"))
        top = best.select(*GROUP_KEYS, F.col("_best.m").alias("most_used_payment_method"))

    out = metrics.join(top, [metrics[k].eqNullSafe(top[k]) for k in GROUP_KEYS], "inner")
    return out.select(*[metrics[k] for k in GROUP_KEYS], "total_sales", "order_count", "unique_customers",
                      "most_used_payment_method")


def daily_sales_one_row_per_group(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Daily sales with each order counted once, one top method per group and NULL groups kept."""
    return daily_sales_aggregates(orders, customers, payments, count_orders_once=True, ties="first",
                                  keep_null_groups=True)


# --- the same results as DuckDB SQL, for tests, over the processed tables of cleaning.PROCESSED_TABLES_SQL ----------------


CUSTOMER_ORDERS_SUMMARY_SQL = PROCESSED_TABLES_SQL + """
SELECT customer_id, count(order_id) AS total_orders, sum(total_amount) AS total_amount_spent,
       avg(total_amount) AS average_order_value, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CASE WHEN max(order_date) >= TIMESTAMP '2025-10-02' THEN 'active' ELSE 'inactive' END AS active_status
FROM p_orders GROUP BY customer_id"""

ORDER_FACTS_CTE_SQL = PROCESSED_TABLES_SQL + """,
facts AS (
  SELECT CAST(o.order_date AS DATE) AS order_date, i.order_id, i.order_item_id, o.customer_id,
         c.full_name AS customer_name, c.region, i.product_id, i.product_name, i.category, i.quantity,
         i.price_per_unit, i.discount, i.quantity * i.price_per_unit - i.discount AS net_revenue, o.channel
  FROM p_order_items i JOIN p_orders o ON i.order_id = o.order_id JOIN p_customers c ON o.customer_id = c.customer_id)"""

ORDER_FACTS_SQL = ORDER_FACTS_CTE_SQL + "\nSELECT * FROM facts"

ORDER_FACTS_WITH_PAYMENTS_SQL = ORDER_FACTS_CTE_SQL + """,
pay AS (SELECT order_id, sum(amount) AS s, count(*) AS n, max(payment_date) AS mx FROM p_payments GROUP BY order_id)
SELECT f.*, CASE WHEN pay.n IS NULL THEN 0 ELSE pay.s END AS paid_amount, coalesce(pay.n, 0) AS payment_count,
       pay.mx AS last_payment_date
FROM facts f LEFT JOIN pay ON f.order_id = pay.order_id"""

SALES_ROWS_CTE = """,
j AS (
  SELECT CAST(o.order_date AS DATE) AS order_date, c.region, o.channel, o.order_id, o.customer_id, o.total_amount,
         p.payment_method
  FROM p_orders o JOIN p_customers c ON o.customer_id = c.customer_id JOIN p_payments p ON o.order_id = p.order_id)"""

DAILY_SALES_AGGREGATES_SQL = PROCESSED_TABLES_SQL + SALES_ROWS_CTE + """,
m AS (SELECT order_date, region, channel, sum(total_amount) AS total_sales, count(DISTINCT order_id) AS order_count,
             count(DISTINCT customer_id) AS unique_customers FROM j GROUP BY ALL),
pm AS (SELECT order_date, region, channel, payment_method,
              rank() OVER (PARTITION BY order_date, region, channel ORDER BY count(*) DESC) AS rk
       FROM j GROUP BY order_date, region, channel, payment_method)
SELECT m.order_date, m.region, m.channel, m.total_sales, m.order_count, m.unique_customers,
       pm.payment_method AS most_used_payment_method
FROM m JOIN pm ON m.order_date = pm.order_date AND m.region = pm.region AND m.channel = pm.channel
WHERE pm.rk = 1"""

DAILY_SALES_ONE_ROW_PER_GROUP_SQL = PROCESSED_TABLES_SQL + SALES_ROWS_CTE + """,
po AS (SELECT DISTINCT order_date, region, channel, order_id, customer_id, total_amount FROM j),
m AS (SELECT order_date, region, channel, sum(total_amount) AS total_sales, count(*) AS order_count,
             count(DISTINCT customer_id) AS unique_customers FROM po GROUP BY ALL),
pm AS (SELECT order_date, region, channel, payment_method,
              row_number() OVER (PARTITION BY order_date, region, channel
                                 ORDER BY count(*) DESC, payment_method ASC NULLS LAST) AS rk
       FROM j GROUP BY order_date, region, channel, payment_method)
SELECT m.order_date, m.region, m.channel, m.total_sales, m.order_count, m.unique_customers,
       pm.payment_method AS most_used_payment_method
FROM m JOIN pm ON m.order_date IS NOT DISTINCT FROM pm.order_date AND m.region IS NOT DISTINCT FROM pm.region
              AND m.channel IS NOT DISTINCT FROM pm.channel
WHERE pm.rk = 1"""
