"""Market-basket analysis: frequent product sets and co-purchase pairs.

Baskets are the distinct product ids of each order. Frequent sets are mined with Spark ML's parallel FP-growth,
which splits conditional pattern bases across partitions by item instead of enumerating the pairs inside every
basket; pairs are counted directly.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.cleaning import PROCESSED_TABLES_SQL
from ordermill.session import respread, stored


def baskets(items: DataFrame) -> DataFrame:
    """One row per order with at least one non-NULL product: ``order_id`` and its distinct ``items``."""
    lines = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))


def _mine(basket_df: DataFrame, min_support: float) -> DataFrame:
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(basket_df)
    return model.freqItemsets


def frequent_product_sets(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every product set contained in at least ``min_share`` of the baskets, with its support."""
    b = baskets(items).persist()
    n = b.count()
    sets = _mine(b, min_share)
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("long").alias("support"),
                       (F.col("freq") / F.lit(n)).alias("support_share"))


def product_co_purchase_pairs(items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` baskets, with confidence and lift.

    Products in fewer baskets cannot be in such a pair and go first. Pairs are formed inside each basket and counted
    with map-side combining; larger sets are never formed.
    """
    lines = stored(items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
                   .select("order_id", "product_id").distinct(), "basket_lines")
    n = lines.select("order_id").distinct().count()
    singles = stored(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders),
                     "basket_products")
    kept = baskets(lines.join(respread(singles), "product_id", "left_semi"))
    firsts = kept.select(F.array_sort("items").alias("items")).select("items", F.posexplode("items").alias("i", "product_a"))
    pairs = (firsts.select("product_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
             .where(F.col("pair_orders") >= min_orders))
    out = (pairs.join(singles.toDF("product_a", "orders_a"), "product_a")
           .join(singles.toDF("product_b", "orders_b"), "product_b"))
    return out.select(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b",
        (F.col("pair_orders") / F.col("orders_a")).alias("confidence_ab"),
        (F.col("pair_orders") / F.col("orders_b")).alias("confidence_ba"),
        (F.col("pair_orders") * F.lit(n) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


# --- the same results as DuckDB SQL, for tests: a brute-force pair count over all baskets ----------------------------------

PRODUCT_CO_PURCHASE_PAIRS_SQL = PROCESSED_TABLES_SQL + """,
b AS (SELECT DISTINCT order_id, product_id FROM p_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
      HAVING count(*) >= 5)
SELECT p.product_a, p.product_b, p.pair_orders, sa.c AS orders_a, sb.c AS orders_b, p.pair_orders / sa.c AS confidence_ab,
       p.pair_orders / sb.c AS confidence_ba, p.pair_orders * n.n / (sa.c * sb.c) AS lift
FROM p JOIN s sa ON p.product_a = sa.product_id JOIN s sb ON p.product_b = sb.product_id, n"""
