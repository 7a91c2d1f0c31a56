"""Daily sales time series: rolling seven-day totals per region and anomaly days.

Orders are aggregated to one row per (region, day) or per day first, so the windows here run over calendar days,
whose number is bounded by the date range, not by the order volume. Days without orders are filled with zero from
a generated calendar (``sequence`` between each series' first and last day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_date
from ordermill.operators.cleaning import PROCESSED_TABLES_SQL
from ordermill.session import respread


def _calendar_fill(daily: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    bounds = daily.groupBy(*keys).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    cal = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(day))
    known = daily.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(day).alias("_k_day"),
                         F.col(value).alias("_k_value"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col(day) == F.col("_k_day")]
    j = cal.join(known, cond, "left")
    return j.select(*keys, day, F.coalesce(F.col("_k_value"), F.lit(0.0)).alias(value))


def rolling_7day_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per region and calendar day: the day's sales, the trailing seven-day total and its average over the days
    of the window that fall in the region's range."""
    j = (orders.where(F.col("order_date").isNotNull()).select("customer_id", "order_date", "total_amount")
         .join(respread(customers.select("customer_id", "region")), "customer_id", "inner"))
    daily = j.groupBy("region", utc_date("order_date").alias("order_date")).agg(
        F.sum("total_amount").alias("day_sales"))
    filled = _calendar_fill(daily, ["region"], "order_date", "day_sales")
    w = Window.partitionBy("region").orderBy("order_date").rowsBetween(-6, 0)
    return filled.withColumns({"sales_7d": F.sum("day_sales").over(w),
                               "_days": F.count(F.lit(1)).over(w)}) \
        .withColumn("avg_7d", F.col("sales_7d") / F.col("_days")).drop("_days")


def sales_anomaly_days(orders: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose sales differ from the previous ``lookback`` days' mean by more than ``threshold`` population
    standard deviations."""
    ok = orders.where(F.col("order_date").isNotNull() & ~F.isnan("total_amount"))
    daily = ok.groupBy(utc_date("order_date").alias("order_date")).agg(F.sum("total_amount").alias("day_sales"))
    daily = daily.withColumn("_all", F.lit(1))
    filled = _calendar_fill(daily, ["_all"], "order_date", "day_sales")
    w = Window.partitionBy("_all").orderBy("order_date").rowsBetween(-lookback, -1)
    stats = filled.withColumns({
        "baseline_mean": F.avg("day_sales").over(w),
        "baseline_std": F.stddev_pop("day_sales").over(w),
        "_k": F.count(F.lit(1)).over(w)})
    keep = ((F.col("_k") == lookback) & (F.col("baseline_std") > 0)
            & (F.abs(F.col("day_sales") - F.col("baseline_mean")) > threshold * F.col("baseline_std")))
    return stats.where(keep).select(
        "order_date", "day_sales", "baseline_mean", "baseline_std",
        ((F.col("day_sales") - F.col("baseline_mean")) / F.col("baseline_std")).alias("z_score"))


# --- the same results as DuckDB SQL, for tests ---------------------------------------------------------------------------

ROLLING_7DAY_SALES_SQL = PROCESSED_TABLES_SQL + """,
j AS (SELECT c.region, CAST(o.order_date AS DATE) AS day, o.total_amount FROM p_orders o
      JOIN p_customers c ON o.customer_id = c.customer_id WHERE o.order_date IS NOT NULL),
g AS (SELECT region, day, sum(total_amount) AS s FROM j GROUP BY region, day),
b AS (SELECT region, min(day) AS lo, max(day) AS hi FROM g GROUP BY region),
cal AS (SELECT region, CAST(t.d AS DATE) AS order_date FROM b,
        unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) t(d)),
f AS (SELECT cal.region, cal.order_date, coalesce(g.s, 0) AS day_sales FROM cal
      LEFT JOIN g ON cal.region IS NOT DISTINCT FROM g.region AND cal.order_date = g.day)
SELECT region, order_date, day_sales, sum(day_sales) OVER w AS sales_7d, sum(day_sales) OVER w / count(*) OVER w AS avg_7d
FROM f WINDOW w AS (PARTITION BY region ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

SALES_ANOMALY_DAYS_SQL = PROCESSED_TABLES_SQL + """,
g AS (SELECT CAST(order_date AS DATE) AS day, sum(total_amount) AS s FROM p_orders
      WHERE order_date IS NOT NULL AND lower(CAST(total_amount AS VARCHAR)) <> 'nan' GROUP BY 1),
cal AS (SELECT CAST(t.d AS DATE) AS order_date FROM (SELECT min(day) AS lo, max(day) AS hi FROM g),
        unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) t(d)),
f AS (SELECT cal.order_date, coalesce(g.s, 0) AS day_sales FROM cal LEFT JOIN g ON cal.order_date = g.day),
w AS (SELECT *, avg(day_sales) OVER x AS baseline_mean, stddev_pop(day_sales) OVER x AS baseline_std, count(*) OVER x AS k
      FROM f WINDOW x AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT order_date, day_sales, baseline_mean, baseline_std, (day_sales - baseline_mean) / baseline_std AS z_score
FROM w WHERE k = 28 AND baseline_std > 0 AND abs(day_sales - baseline_mean) > 3 * baseline_std"""
