"""Business reports over the processed tables and the order facts.

Every report aggregates as early as it can: payments are reduced to one row per order before meeting orders,
facts to one row per order before averaging baskets, and per-category or per-region shares are computed on the
already aggregated rows, so the only full-size shuffles are the first partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import as_date, lit_date, utc_date
from ordermill.functions.quantiles import exact_percentiles
from ordermill.operators.cleaning import PROCESSED_TABLES_SQL
from ordermill.operators.marts import ORDER_FACTS_CTE_SQL
from ordermill.session import respread

# Order statuses reported in their own column; anything else non-NULL is 'other'.
KNOWN_STATUSES = ["completed", "pending", "cancelled"]


def _per_order_payments(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("_paid"))


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per processed order: paid against owed, classed unpaid / partial / paid / overpaid (NULL for NaN)."""
    out = orders.select("order_id", "total_amount").join(_per_order_payments(payments), "order_id", "left")
    paid = F.coalesce(F.col("_paid"), F.lit(0.0))
    out = out.select("order_id", "total_amount", paid.alias("paid_amount"),
                     F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"))
    out = out.withColumn("balance", F.col("total_amount") - F.col("paid_amount"))
    state = (F.when(F.isnan("total_amount") | F.isnan("paid_amount"), F.lit(None).cast("string"))
             .when(F.col("paid_amount") == 0, F.lit("unpaid"))
             .when(F.col("balance") < -tolerance, F.lit("overpaid"))
             .when(F.abs("balance") <= tolerance, F.lit("paid"))
             .otherwise(F.lit("partial")))
    return out.withColumn("payment_state", state)


def overdue_unpaid_orders(orders: DataFrame, payments: DataFrame, customers: DataFrame, as_of,
                          grace_days: int = 2) -> DataFrame:
    """Orders older than ``grace_days`` at ``as_of``, not cancelled, with no processed payment at all."""
    day = lit_date(as_date(as_of))
    overdue = F.datediff(day, utc_date("order_date"))
    cand = (orders.where(F.col("order_date").isNotNull() & ~F.col("status").eqNullSafe("cancelled"))
            .withColumn("days_overdue", overdue.cast("int"))
            .where(F.col("days_overdue") > grace_days))
    unpaid = cand.join(payments.select("order_id").where(F.col("order_id").isNotNull()), "order_id", "left_anti")
    cust = customers.select("customer_id", "full_name", "email").where(F.col("customer_id").isNotNull())
    return unpaid.join(respread(cust), "customer_id", "left").select(
        "order_id", "customer_id", "order_date", "total_amount", "currency", "days_overdue", "full_name", "email")


def daily_sales_by_currency(orders: DataFrame) -> DataFrame:
    """Order count and total per calendar date and currency (codes compared exactly; NULLs are groups)."""
    return orders.groupBy(utc_date("order_date").alias("order_date"), "currency").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_sales"))


def monthly_sales_by_region_channel(facts: DataFrame) -> DataFrame:
    """Monthly item revenue per region and channel, with region subtotals and a monthly total.

    An order has one month, region and channel, so distinct order counts add up across channels: the distinct
    count is taken once at detail level and the subtotal levels are a rollup of the (small) detail rows.
    """
    detail = facts.groupBy(F.trunc("order_date", "month").alias("month"), "region", "channel").agg(
        F.sum("net_revenue").alias("revenue"), F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"))
    rolled = detail.rollup("month", "region", "channel").agg(
        F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count"),
        F.sum("order_count").alias("order_count"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("detail")).when(F.col("_gid") == 1, F.lit("region"))
             .when(F.col("_gid") == 3, F.lit("month")))
    return (rolled.withColumn("level", level).where(F.col("level").isNotNull())
            .select("month", "region", "channel", "level", "revenue", F.col("line_count").cast("long"),
                    F.col("order_count").cast("long")))


def category_revenue_by_region(facts: DataFrame) -> DataFrame:
    """Revenue, units and share of the region's revenue per region and category (as stored, NULL a group)."""
    per = facts.groupBy("region", "category").agg(
        F.sum("net_revenue").alias("revenue"), F.sum("quantity").cast("long").alias("units"))
    total = F.sum("revenue").over(Window.partitionBy("region"))
    share = F.when((total == 0) | total.isNull(), F.lit(None).cast("double")).otherwise(F.col("revenue") / total)
    return per.withColumn("share", share)


def top_products_by_category(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most revenue per category, ties kept (NaN above every number, NULL below)."""
    per = facts.where(F.col("product_id").isNotNull()).groupBy("category", "product_id").agg(
        F.sum("net_revenue").alias("revenue"), F.sum("quantity").cast("long").alias("units"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last())
    return (per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)
            .select("category", "product_id", "revenue", "units", F.col("rank").cast("int")))


def payment_method_share(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly payments and paid amount per channel and method, with the method's share of the count."""
    j = payments.select("order_id", "payment_date", "amount", "payment_method").join(
        orders.select("order_id", "channel"), "order_id", "inner")
    per = j.groupBy(F.trunc(utc_date("payment_date"), "month").alias("month"), "channel", "payment_method").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("paid_amount"))
    total = F.sum("payment_count").over(Window.partitionBy("month", "channel"))
    return per.withColumn("count_share", F.col("payment_count") / total)


def average_basket_by_channel(facts: DataFrame) -> DataFrame:
    """Average lines, units and revenue per order, by channel and month."""
    per_order = facts.groupBy("order_id", "channel", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("net_revenue").alias("revenue"))
    return per_order.groupBy("channel", "month").agg(
        F.count(F.lit(1)).alias("order_count"), F.avg("lines").alias("avg_lines"),
        F.avg("units").alias("avg_units"), F.avg("revenue").alias("avg_revenue"))


def cancelled_order_revenue(orders: DataFrame) -> DataFrame:
    """Order value counted by the marts that belongs to cancelled orders, per month and channel."""
    cancelled = F.col("status") == "cancelled"
    per = orders.groupBy(F.trunc(utc_date("order_date"), "month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("all_orders"), F.sum("total_amount").alias("all_amount"),
        F.count_if(cancelled).alias("cancelled_orders"),
        F.sum(F.when(cancelled, F.col("total_amount")).otherwise(F.lit(0.0))).alias("cancelled_amount"))
    share = F.when(F.col("all_amount") == 0, F.lit(None).cast("double")) \
        .otherwise(F.col("cancelled_amount") / F.col("all_amount"))
    return per.withColumn("cancelled_share", share)


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Monthly order counts per status as stored: the known statuses, other variants and NULL."""
    status = F.col("status")
    counts = [F.count_if(status == s).alias(s) for s in KNOWN_STATUSES]
    return orders.groupBy(F.trunc(utc_date("order_date"), "month").alias("month")).agg(
        *counts,
        F.count_if(status.isNotNull() & ~status.isin(*KNOWN_STATUSES)).alias("other"),
        F.count_if(status.isNull()).alias("missing"),
        F.count(F.lit(1)).alias("total"))


def product_name_variants(items: DataFrame) -> DataFrame:
    """Products whose id appears with several names or categories, with the most common name."""
    lines = items.where(F.col("product_id").isNotNull())
    names = lines.groupBy("product_id", "product_name").agg(F.count(F.lit(1)).alias("_c"))
    by_name = names.groupBy("product_id").agg(
        F.sum("_c").alias("lines"),
        F.count("product_name").alias("name_count"),
        F.min(F.when(F.col("product_name").isNotNull(),
                     F.struct((-F.col("_c")).alias("c"), F.col("product_name").alias("n")))).alias("_top"))
    cats = lines.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("_c"))
    by_cat = cats.groupBy("product_id").agg(F.count("category").alias("category_count"))
    out = by_name.join(by_cat, "product_id", "inner")
    return (out.where((F.col("name_count") > 1) | (F.col("category_count") > 1))
            .select("product_id", F.col("lines").cast("long"), F.col("name_count").cast("long"),
                    F.col("category_count").cast("long"), F.col("_top.n").alias("top_name")))


def price_outliers(items: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Lines priced below ``low`` x or above ``high`` x their product's median unit price.

    The median is exact, from a per-product price histogram; only one row per product meets the lines again.
    """
    priced = items.where(F.col("product_id").isNotNull() & F.col("price_per_unit").isNotNull()
                         & ~F.isnan("price_per_unit"))
    med = exact_percentiles(priced, ["product_id"], "price_per_unit", {"median_price": 0.5}).select(
        "product_id", "median_price")
    j = priced.select("order_item_id", "product_id", "price_per_unit").join(med, "product_id", "inner")
    return (j.where((F.col("price_per_unit") < low * F.col("median_price"))
                    | (F.col("price_per_unit") > high * F.col("median_price")))
            .select("order_item_id", "product_id", "price_per_unit", "median_price",
                    (F.col("price_per_unit") / F.col("median_price")).alias("ratio")))


def negative_net_revenue_lines(facts: DataFrame) -> DataFrame:
    """Fact lines whose discount exceeds the line value, summed per category."""
    neg = facts.where(F.col("net_revenue") < 0)
    return neg.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("net_revenue").alias("total_negative"), F.min("net_revenue").alias("worst"))


def reminder_resend_report(sent: DataFrame) -> DataFrame:
    """Orders reminded more than once: sends, distinct recipients (trimmed, case-folded), first and last send."""
    rows = sent.distinct()
    return (rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_distinct(F.lower(F.trim("recipient"))).alias("recipients"),
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))
        .where(F.col("sends") > 1))


def _norm_status(c: str = "payment_status"):
    return F.lower(F.trim(F.col(c)))


def payment_retry_outcomes(raw_payments: DataFrame) -> DataFrame:
    """How often a failed attempt is followed, on or after its date, by a completed payment of the same order.

    Payments are first reduced to one row per (order, day) with a "completed that day" flag; the earliest
    completion on or after each day is a running minimum over the order's days in descending order, so the
    window holds at most one row per calendar day of an order, and no pairs of attempts are formed.
    """
    rows = (raw_payments.distinct()
            .where(F.col("order_id").isNotNull() & F.col("payment_date").isNotNull())
            .withColumn("_st", _norm_status()))
    days = rows.groupBy("order_id", "payment_date").agg(
        F.max(F.col("_st") == "completed").alias("_done"))
    later = Window.partitionBy("order_id").orderBy(F.col("payment_date").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select("order_id", "payment_date",
                       F.min(F.when(F.col("_done"), F.col("payment_date"))).over(later).alias("_next_done"))
    failed = (rows.where(F.col("_st") == "failed").select("order_id", "payment_date", "payment_method")
              .join(days, ["order_id", "payment_date"], "inner")
              .withColumn("_days", F.datediff("_next_done", "payment_date")))
    counts = failed.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("failed_attempts"), F.count("_next_done").alias("recovered"))
    med = exact_percentiles(failed, ["payment_method"], "_days", {"median_days_to_recover": 0.5}).select(
        "payment_method", "median_days_to_recover")
    out = counts.join(med, counts["payment_method"].eqNullSafe(med["payment_method"]), "left")
    return out.select(counts["payment_method"], "failed_attempts", "recovered",
                      (F.col("recovered") / F.col("failed_attempts")).alias("recovery_rate"),
                      "median_days_to_recover")


def days_to_pay(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments paired with their order, both dates present: payment_method and days_to_pay."""
    j = payments.select("order_id", "payment_date", "payment_method").join(
        orders.select("order_id", "order_date"), "order_id", "inner")
    j = j.where(F.col("order_date").isNotNull() & F.col("payment_date").isNotNull())
    return j.select("payment_method",
                    F.datediff(utc_date("payment_date"), utc_date("order_date")).cast("int").alias("days_to_pay"))


def days_to_pay_percentiles(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Exact median, 90th percentile and maximum of days to pay per payment method."""
    d = days_to_pay(orders, payments)
    pct = exact_percentiles(d, ["payment_method"], "days_to_pay", {"p50": 0.5, "p90": 0.9, "max_days": 1.0})
    return pct.select("payment_method", F.col("n").cast("long").alias("payments"), "p50", "p90",
                      F.col("max_days").cast("int"))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Processed customers whose id matches no processed order's customer_id."""
    ordered = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (customers.where(F.col("customer_id").isNotNull()).join(ordered, "customer_id", "left_anti")
            .select("customer_id", "full_name", "email", "signup_date", "region"))


def signup_to_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from signup to first order per customer who has ordered (negative when the order came first)."""
    first = (orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min("order_date").alias("first_order_date")))
    j = customers.select("customer_id", "region", "signup_date").join(first, "customer_id", "inner")
    return j.withColumn("days_to_first_order",
                        F.datediff(utc_date("first_order_date"), utc_date("signup_date")).cast("int"))


def normalized_email(c: str = "email"):
    """E-mail without outer white space (Unicode-aware) and lower-cased; NULL when empty."""
    v = F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))
    return F.when(v != "", v)


def shared_contact_customers(customers: DataFrame) -> DataFrame:
    """Contacts (normalized e-mails) held by two or more distinct customer ids, with the sorted ids."""
    c = customers.where(F.col("customer_id").isNotNull()).select("customer_id", normalized_email().alias("contact"))
    per = (c.where(F.col("contact").isNotNull()).distinct()
           .groupBy("contact").agg(F.count(F.lit(1)).alias("customer_count"),
                                   F.array_sort(F.collect_list("customer_id")).alias("customer_ids")))
    return per.where(F.col("customer_count") >= 2)


# --- the same results as DuckDB SQL, for tests ---------------------------------------------------------------------------

_MONTH_OF_ORDER = "CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE)"

ORDER_PAYMENT_RECONCILIATION_SQL = PROCESSED_TABLES_SQL + """,
pay AS (SELECT order_id, count(*) AS n, sum(amount) AS s FROM p_payments WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT o.order_id, o.total_amount, coalesce(pay.s, 0) AS paid_amount, coalesce(pay.n, 0) AS payment_count,
             o.total_amount - coalesce(pay.s, 0) AS balance
      FROM p_orders o LEFT JOIN pay ON o.order_id = pay.order_id)
SELECT *, CASE WHEN lower(CAST(total_amount AS VARCHAR)) = 'nan' OR lower(CAST(paid_amount AS VARCHAR)) = 'nan' THEN NULL WHEN paid_amount = 0 THEN 'unpaid'
               WHEN balance < -0.01 THEN 'overpaid' WHEN abs(balance) <= 0.01 THEN 'paid' ELSE 'partial' END
       AS payment_state
FROM r"""

OVERDUE_UNPAID_ORDERS_SQL = PROCESSED_TABLES_SQL + """
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.currency,
       date_diff('day', CAST(o.order_date AS DATE), DATE '2025-12-31') AS days_overdue, c.full_name, c.email
FROM p_orders o LEFT JOIN p_customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL AND o.status IS DISTINCT FROM 'cancelled'
  AND date_diff('day', CAST(o.order_date AS DATE), DATE '2025-12-31') > 2
  AND NOT EXISTS (SELECT 1 FROM p_payments p WHERE p.order_id = o.order_id)"""

DAILY_SALES_BY_CURRENCY_SQL = PROCESSED_TABLES_SQL + """
SELECT CAST(order_date AS DATE) AS order_date, currency, count(*) AS order_count, sum(total_amount) AS total_sales
FROM p_orders GROUP BY 1, 2"""

MONTHLY_SALES_BY_REGION_CHANNEL_SQL = ORDER_FACTS_CTE_SQL + """,
f AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, * EXCLUDE (order_date) FROM facts)
SELECT month, region, channel, 'detail' AS level, sum(net_revenue) AS revenue, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count FROM f GROUP BY month, region, channel
UNION ALL
SELECT month, region, NULL, 'region', sum(net_revenue), count(*), count(DISTINCT order_id) FROM f GROUP BY month, region
UNION ALL
SELECT month, NULL, NULL, 'month', sum(net_revenue), count(*), count(DISTINCT order_id) FROM f GROUP BY month"""

CATEGORY_REVENUE_BY_REGION_SQL = ORDER_FACTS_CTE_SQL + """,
g AS (SELECT region, category, sum(net_revenue) AS revenue, sum(quantity) AS units FROM facts GROUP BY region, category)
SELECT region, category, revenue, units,
       CASE WHEN sum(revenue) OVER (PARTITION BY region) = 0 OR sum(revenue) OVER (PARTITION BY region) IS NULL
            THEN NULL ELSE revenue / sum(revenue) OVER (PARTITION BY region) END AS share
FROM g"""

TOP_PRODUCTS_BY_CATEGORY_SQL = ORDER_FACTS_CTE_SQL + """,
g AS (SELECT category, product_id, sum(net_revenue) AS revenue, sum(quantity) AS units FROM facts
      WHERE product_id IS NOT NULL GROUP BY category, product_id)
SELECT category, product_id, revenue, units, rk AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS rk FROM g) WHERE rk <= 10"""

PAYMENT_METHOD_SHARE_SQL = PROCESSED_TABLES_SQL + """,
g AS (SELECT CAST(date_trunc('month', CAST(p.payment_date AS DATE)) AS DATE) AS month, o.channel, p.payment_method,
             count(*) AS payment_count, sum(p.amount) AS paid_amount
      FROM p_payments p JOIN p_orders o ON p.order_id = o.order_id GROUP BY 1, 2, 3)
SELECT *, payment_count / sum(payment_count) OVER (PARTITION BY month, channel) AS count_share FROM g"""

AVERAGE_BASKET_BY_CHANNEL_SQL = ORDER_FACTS_CTE_SQL + """,
po AS (SELECT order_id, channel, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
              sum(quantity) AS units, sum(net_revenue) AS revenue FROM facts GROUP BY 1, 2, 3)
SELECT channel, month, count(*) AS order_count, avg(lines) AS avg_lines, avg(units) AS avg_units,
       avg(revenue) AS avg_revenue FROM po GROUP BY channel, month"""

CANCELLED_ORDER_REVENUE_SQL = PROCESSED_TABLES_SQL + f"""
SELECT {_MONTH_OF_ORDER} AS month, channel, count(*) AS all_orders, sum(total_amount) AS all_amount,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       sum(CASE WHEN status = 'cancelled' THEN total_amount ELSE 0 END) AS cancelled_amount,
       CASE WHEN sum(total_amount) = 0 THEN NULL
            ELSE sum(CASE WHEN status = 'cancelled' THEN total_amount ELSE 0 END) / sum(total_amount) END
       AS cancelled_share
FROM p_orders GROUP BY 1, 2"""

ORDER_STATUS_BY_MONTH_SQL = PROCESSED_TABLES_SQL + f"""
SELECT {_MONTH_OF_ORDER} AS month, count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'pending') AS pending, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('completed', 'pending', 'cancelled')) AS other,
       count(*) FILTER (WHERE status IS NULL) AS missing, count(*) AS total
FROM p_orders GROUP BY 1"""

PRODUCT_NAME_VARIANTS_SQL = PROCESSED_TABLES_SQL + """,
i AS (SELECT * FROM p_order_items WHERE product_id IS NOT NULL),
tn AS (SELECT product_id, product_name, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC,
              product_name) AS rn FROM i WHERE product_name IS NOT NULL GROUP BY product_id, product_name)
SELECT i.product_id, count(*) AS lines, count(DISTINCT product_name) AS name_count,
       count(DISTINCT category) AS category_count, (SELECT tn.product_name FROM tn
       WHERE tn.product_id = i.product_id AND rn = 1) AS top_name
FROM i GROUP BY i.product_id HAVING count(DISTINCT product_name) > 1 OR count(DISTINCT category) > 1"""

PRICE_OUTLIERS_SQL = PROCESSED_TABLES_SQL + """,
i AS (SELECT * FROM p_order_items WHERE product_id IS NOT NULL AND price_per_unit IS NOT NULL
                                     AND NOT isnan(price_per_unit)),
m AS (SELECT product_id, median(price_per_unit) AS median_price FROM i GROUP BY product_id)
SELECT i.order_item_id, i.product_id, i.price_per_unit, m.median_price, i.price_per_unit / m.median_price AS ratio
FROM i JOIN m ON i.product_id = m.product_id
WHERE i.price_per_unit < 0.5 * m.median_price OR i.price_per_unit > 2 * m.median_price"""

NEGATIVE_NET_REVENUE_LINES_SQL = ORDER_FACTS_CTE_SQL + """
SELECT category, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(net_revenue) AS total_negative,
       min(net_revenue) AS worst
FROM facts WHERE net_revenue < 0 AND NOT isnan(net_revenue) GROUP BY category"""

REMINDER_RESEND_REPORT_SQL = """
SELECT order_id, count(*) AS sends, count(DISTINCT lower(trim(recipient))) AS recipients, min(sent_at) AS first_sent,
       max(sent_at) AS last_sent
FROM (SELECT DISTINCT * FROM sent_reminders) GROUP BY order_id HAVING count(*) > 1"""

PAYMENT_RETRY_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_payments WHERE order_id IS NOT NULL AND payment_date IS NOT NULL),
f AS (SELECT f.payment_method, f.payment_date,
             (SELECT min(c.payment_date) FROM r c WHERE c.order_id = f.order_id
              AND lower(trim(c.payment_status)) = 'completed' AND c.payment_date >= f.payment_date) AS done
      FROM r f WHERE lower(trim(f.payment_status)) = 'failed')
SELECT payment_method, count(*) AS failed_attempts, count(done) AS recovered, count(done) / count(*) AS recovery_rate,
       median(date_diff('day', payment_date, done)) AS median_days_to_recover
FROM f GROUP BY payment_method"""

DAYS_TO_PAY_PERCENTILES_SQL = PROCESSED_TABLES_SQL + """,
d AS (SELECT p.payment_method, date_diff('day', CAST(o.order_date AS DATE), CAST(p.payment_date AS DATE)) AS days
      FROM p_payments p JOIN p_orders o ON p.order_id = o.order_id
      WHERE o.order_date IS NOT NULL AND p.payment_date IS NOT NULL)
SELECT payment_method, count(*) AS payments, quantile_cont(days, 0.5) AS p50, quantile_cont(days, 0.9) AS p90,
       max(days) AS max_days FROM d GROUP BY payment_method"""

CUSTOMERS_WITHOUT_ORDERS_SQL = PROCESSED_TABLES_SQL + """
SELECT customer_id, full_name, email, signup_date, region FROM p_customers c
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p_orders o WHERE o.customer_id = c.customer_id)"""

SIGNUP_TO_FIRST_ORDER_SQL = PROCESSED_TABLES_SQL + """,
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM p_orders
      WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.region, c.signup_date, f.first_order_date,
       date_diff('day', CAST(c.signup_date AS DATE), CAST(f.first_order_date AS DATE)) AS days_to_first_order
FROM p_customers c JOIN f ON c.customer_id = f.customer_id"""

SHARED_CONTACT_CUSTOMERS_SQL = PROCESSED_TABLES_SQL + """,
c AS (SELECT DISTINCT customer_id, nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS contact
      FROM p_customers WHERE customer_id IS NOT NULL)
SELECT contact, count(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids FROM c
WHERE contact IS NOT NULL GROUP BY contact HAVING count(*) >= 2"""
