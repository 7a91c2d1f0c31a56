"""Customer behaviour: order gaps, running spend, cohorts, RFM scores and second-order conversion.

Some customers place a large share of all orders, so no report windows over a customer's raw orders. Sequences
come from positions in one distributed sort (the previous order is the row one position earlier); running
totals first reduce orders to one row per customer and day, so their windows are bounded by the calendar.
Top-2 selection uses ``row_number() <= 2``, which Spark plans as a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import as_date, lit_date, utc_date
from ordermill.functions.quantiles import global_position, ntile_of_position
from ordermill.operators.cleaning import PROCESSED_TABLES_SQL
from ordermill.session import respread


def _dated(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .withColumn("_day", utc_date("order_date")))


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """For each order: its sequence number within the customer, the previous order and the days since it.

    Orders get their position in one distributed sort by (customer, date, order id); the previous order is the
    row at position - 1 when it belongs to the same customer, found with an equi-join on that unique position.
    No customer's orders are gathered into one window, however many there are.
    """
    o = _dated(orders).select("customer_id", "order_id", "order_date", "_day")
    pos = global_position(o, [F.col("customer_id").asc(), F.col("_day").asc(), F.col("order_id").asc_nulls_first()],
                          "_pos")
    starts = pos.groupBy("customer_id").agg(F.min("_pos").alias("_start"))
    prev = pos.select((F.col("_pos") + 1).alias("_pos"), F.col("customer_id").alias("_prev_customer"),
                      F.col("order_id").alias("_prev_order"), F.col("_day").alias("_prev_day"))
    j = pos.join(respread(starts), "customer_id", "inner").join(prev, "_pos", "left")
    same = F.col("_prev_customer").eqNullSafe(F.col("customer_id"))
    return j.select(
        "customer_id", "order_id", "order_date",
        (F.col("_pos") - F.col("_start") + 1).cast("int").alias("order_seq"),
        F.when(same, F.col("_prev_order")).alias("previous_order_id"),
        F.when(same, F.datediff("_day", "_prev_day")).cast("int").alias("days_since_previous"))


def running_customer_spend(orders: DataFrame) -> DataFrame:
    """Per customer and order day: the day's orders and amount and their running totals (NaN propagates)."""
    per_day = _dated(orders).groupBy("customer_id", F.col("_day").alias("order_date")).agg(
        F.count(F.lit(1)).alias("day_orders"), F.sum("total_amount").alias("day_amount"))
    w = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumns({"cumulative_orders": F.sum("day_orders").over(w),
                                "cumulative_amount": F.sum("day_amount").over(w)}) \
        .select("customer_id", "order_date", "day_orders", "day_amount", "cumulative_orders", "cumulative_amount")


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first-order-month cohort and each later month up to the data's last month: active customers and
    retention (zero months included)."""
    active = _dated(orders).select("customer_id", F.trunc("_day", "month").alias("month")).distinct()
    span = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.max("month").alias("_last"))
    sizes = span.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"), F.max("_last").alias("_last"))
    # The data's last month: a window over the per-cohort rows, one row per month at most.
    sizes = sizes.withColumn("_last", F.max("_last").over(Window.partitionBy()))
    grid = sizes.select("cohort_month", "cohort_size",
                        F.explode(F.sequence("cohort_month", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    counts = (active.join(span.select("customer_id", "cohort_month"), "customer_id", "inner")
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers")))
    out = grid.join(counts, ["cohort_month", "month"], "left")
    return out.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        F.col("cohort_size").cast("long"),
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def customer_rfm_scores(orders: DataFrame, as_of, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary values per customer with 1-5 quintile scores (5 = best).

    Scores are ``ntile`` over a total order (the measure, NULL first, then customer_id), computed from global
    positions of a distributed sort rather than a single-partition window.
    """
    day = lit_date(as_date(as_of))
    per = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.datediff(day, F.max(utc_date("order_date"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.when(~F.isnan("total_amount"), F.col("total_amount"))).alias("monetary"))
    per = per.persist()
    total = per.count()
    n = F.lit(total)
    r = global_position(per, [F.col("recency_days").desc_nulls_first(), F.col("customer_id").asc()], "_r")
    r = r.select("customer_id", ntile_of_position(F.col("_r"), n, buckets).alias("r_score"))
    f = global_position(per, [F.col("frequency").asc_nulls_first(), F.col("customer_id").asc()], "_f")
    f = f.select("customer_id", ntile_of_position(F.col("_f"), n, buckets).alias("f_score"))
    m = global_position(per, [F.col("monetary").asc_nulls_first(), F.col("customer_id").asc()], "_m")
    m = m.select("customer_id", ntile_of_position(F.col("_m"), n, buckets).alias("m_score"))
    return (per.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")
            .select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"))


def second_order_within_30_days(orders: DataFrame, days: int = 30) -> DataFrame:
    """Per first-order month: new customers, those whose second order came within ``days`` of the first."""
    o = _dated(orders).select("customer_id", "order_id", "_day")
    w = Window.partitionBy("customer_id").orderBy("_day", "order_id")
    top2 = o.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    per = top2.groupBy("customer_id").agg(
        F.min(F.when(F.col("_rn") == 1, F.col("_day"))).alias("_first"),
        F.min(F.when(F.col("_rn") == 2, F.col("_day"))).alias("_second"))
    conv = F.coalesce(F.datediff("_second", "_first") <= days, F.lit(False))
    return per.groupBy(F.trunc("_first", "month").alias("first_month")).agg(
        F.count(F.lit(1)).alias("new_customers"), F.count_if(conv).alias("converted")) \
        .withColumn("conversion_rate", F.col("converted") / F.col("new_customers"))


# --- the same results as DuckDB SQL, for tests ---------------------------------------------------------------------------

_DATED_ORDERS = """,
d AS (SELECT *, CAST(order_date AS DATE) AS day FROM p_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)"""

CUSTOMER_ORDER_GAPS_SQL = PROCESSED_TABLES_SQL + _DATED_ORDERS + """
SELECT customer_id, order_id, order_date, row_number() OVER w AS order_seq, lag(order_id) OVER w AS previous_order_id,
       date_diff('day', lag(day) OVER w, day) AS days_since_previous
FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY day, order_id NULLS FIRST)"""

RUNNING_CUSTOMER_SPEND_SQL = PROCESSED_TABLES_SQL + _DATED_ORDERS + """,
g AS (SELECT customer_id, day AS order_date, count(*) AS day_orders, sum(total_amount) AS day_amount FROM d
      GROUP BY 1, 2)
SELECT *, sum(day_orders) OVER w AS cumulative_orders, sum(day_amount) OVER w AS cumulative_amount
FROM g WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

MONTHLY_COHORT_RETENTION_SQL = PROCESSED_TABLES_SQL + _DATED_ORDERS + """,
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', day) AS DATE) AS month FROM d),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
grid AS (SELECT s.cohort_month, s.cohort_size, CAST(m AS DATE) AS month
         FROM s, (SELECT max(month) AS last FROM a) l,
         unnest(generate_series(CAST(s.cohort_month AS TIMESTAMP), CAST(l.last AS TIMESTAMP), INTERVAL 1 MONTH)) t(m)),
act AS (SELECT c.cohort_month, a.month, count(*) AS n FROM a JOIN c ON a.customer_id = c.customer_id GROUP BY 1, 2)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, g.cohort_size,
       coalesce(act.n, 0) AS active_customers, coalesce(act.n, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act ON g.cohort_month = act.cohort_month AND g.month = act.month"""

CUSTOMER_RFM_SCORES_SQL = PROCESSED_TABLES_SQL + """,
g AS (SELECT customer_id, date_diff('day', CAST(max(order_date) AS DATE), DATE '2025-12-31') AS recency_days,
             count(*) AS frequency, sum(CASE WHEN lower(CAST(total_amount AS VARCHAR)) <> 'nan' THEN total_amount END) AS monetary
      FROM p_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT *, ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS r_score,
       ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id) AS f_score,
       ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS m_score
FROM g"""

SECOND_ORDER_WITHIN_30_DAYS_SQL = PROCESSED_TABLES_SQL + _DATED_ORDERS + """,
r AS (SELECT customer_id, day, row_number() OVER (PARTITION BY customer_id ORDER BY day, order_id NULLS FIRST) AS rn
      FROM d),
c AS (SELECT customer_id, min(day) FILTER (WHERE rn = 1) AS first, min(day) FILTER (WHERE rn = 2) AS second
      FROM r GROUP BY customer_id)
SELECT CAST(date_trunc('month', first) AS DATE) AS first_month, count(*) AS new_customers,
       count(*) FILTER (WHERE second IS NOT NULL AND date_diff('day', first, second) <= 30) AS converted,
       count(*) FILTER (WHERE second IS NOT NULL AND date_diff('day', first, second) <= 30) / count(*)
       AS conversion_rate
FROM c GROUP BY 1"""
