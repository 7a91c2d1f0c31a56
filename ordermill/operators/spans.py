"""Different buyers over spans of days, from a table of each day's buyers.

Daily counts cannot be added up, because a customer may buy on several days. The day's buyers can: any span is answered from
their table, without reading orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.marts import GROUP_KEYS, SALES_ROWS_CTE, sales_rows
from ordermill.operators.cleaning import PROCESSED_TABLES_SQL

# Days of each span that the report gives beside all days so far.
SPANS = (1, 7, 90)


def daily_buyers(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Each customer once for every date, region and channel of daily sales; rows without one of them are left out."""
    return sales_rows(orders, customers, payments).select(*GROUP_KEYS, "customer_id").dropna(subset=GROUP_KEYS).distinct()


def buyers_between(buyers: DataFrame, first, last) -> DataFrame:
    """Different buyers per region and channel from day ``first`` to day ``last``, both included."""
    days = buyers.where(F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("region", "channel").agg(F.count_distinct("customer_id").alias("customers"))


def customers_over_spans(buyers: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For each day of a region and channel, the different buyers of the last so many days, and of all days so far.

    A customer counts for a span from the day of a purchase until the span has left that day behind or the next purchase
    takes over. So every purchase adds one on its day and takes one away later, and running sums over the days give all
    counts: no span is ever gathered.
    """
    following = F.lead("order_date").over(Window.partitionBy("region", "channel", "customer_id").orderBy("order_date"))
    names = [f"customers_{n}d" for n in spans] + ["customers_to_date"]

    def change(day, amounts):
        return F.struct(day.alias("day"), *[F.lit(a).alias(name) for name, a in zip(names, amounts)])

    day, after = F.col("order_date"), F.col("after")
    ends = [F.least(F.date_add(day, n), after) for n in spans] + [after]  # least() ignores NULL
    changes = [change(day, [1] * len(names))] + [
        change(end, [-int(i == j) for j in range(len(names))]) for i, end in enumerate(ends)]
    by_day = (buyers.withColumn("after", following).select("region", "channel", F.inline(F.array(*changes)))
              .where("day IS NOT NULL").groupBy("region", "channel", "day")
              .agg(*[F.sum(name).alias(name) for name in names], F.max(names[-1]).alias("any")))
    so_far = Window.partitionBy("region", "channel").orderBy("day")
    counted = by_day.select(F.col("day").alias("order_date"), "region", "channel",
                            *[F.sum(name).over(so_far).cast("long").alias(name) for name in names], "any")
    return counted.where(F.col("any") == 1).drop("any")


# --- the same results as DuckDB SQL, for tests ---------------------------------------------------------------------------

CUSTOMERS_OVER_SPANS_SQL = PROCESSED_TABLES_SQL + SALES_ROWS_CTE + """,
b AS (SELECT DISTINCT order_date, region, channel, customer_id FROM j
      WHERE order_date IS NOT NULL AND region IS NOT NULL AND channel IS NOT NULL),
g AS (SELECT DISTINCT order_date, region, channel FROM b)
SELECT g.order_date, g.region, g.channel,
       count(DISTINCT b.customer_id) FILTER (WHERE b.order_date = g.order_date) AS customers_1d,
       count(DISTINCT b.customer_id) FILTER (WHERE b.order_date > g.order_date - 7) AS customers_7d,
       count(DISTINCT b.customer_id) FILTER (WHERE b.order_date > g.order_date - 90) AS customers_90d,
       count(DISTINCT b.customer_id) AS customers_to_date
FROM g JOIN b ON g.region = b.region AND g.channel = b.channel AND b.order_date <= g.order_date
GROUP BY g.order_date, g.region, g.channel"""
