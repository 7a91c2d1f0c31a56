"""Removing the personal details of customers long gone from the stored tables.

The tables are cleared in place. Their cleared versions are first written beside them, in ``<root>/clearing``, and then take
their place. A run that stopped in between is finished from there by the next one. The copies are emptied at the end, so no
older version stays that a later run would have to clear as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import lit_utc_timestamp
from ordermill.plans.incremental import read_partitioned, write_partitioned
from ordermill.session import respread, stored
from ordermill.sources.raw import read_written
from ordermill.sources.sinks import write_table

# The columns with personal details of each table that holds any.
DETAILS = {
    "raw_customers": ["full_name", "email", "phone"],
    "customers": ["full_name", "email", "phone"],
    "customer_snapshots": ["full_name", "email", "phone"],
    "order_facts": ["customer_name"],
    "sent_reminders": ["recipient"],
}


def lapsed_customers(customers: DataFrame, orders: DataFrame, cutoff) -> DataFrame:
    """Ids of customers whose signup and orders all lie before ``cutoff``; unknown dates are ignored, but one must be known."""
    last = orders.groupBy("customer_id").agg(F.max("order_date").alias("_last"))
    return (customers.join(last, "customer_id", "left")
            .where(F.greatest("signup_date", "_last") < lit_utc_timestamp(cutoff.isoformat())).select("customer_id").distinct())


def without_details(table: DataFrame, key: str, gone: DataFrame, details: list[str]) -> DataFrame:
    """``table`` with NULL ``details`` in the rows whose ``key`` is in ``gone``; ``_cleared`` marks rows that lost a value."""
    known = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in details])
    rows = table.join(respread(gone.select(key).distinct().withColumn("_gone", F.lit(True))), key, "left")
    return rows.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in details else c for c in table.columns],
                       (F.col("_gone").isNotNull() & known).alias("_cleared"))


class StoredDetails:
    """The tables ``<root>/<name>`` that hold personal details; ``facts_schema`` is that of the date-partitioned order facts."""

    def __init__(self, spark: SparkSession, root: str, facts_schema):
        self.spark, self.root, self.facts_schema = spark, root.rstrip("/"), facts_schema
        self.waiting = f"{self.root}/clearing/waiting"

    def table(self, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        return read_partitioned(self.spark, path, self.facts_schema) if name == "order_facts" else self.spark.read.parquet(path)

    def _copy(self, name: str) -> str:
        return f"{self.root}/clearing/{name}"

    def _wait(self, names: list[str]) -> None:
        write_table(self.spark.createDataFrame([(n,) for n in names], "table_name string").coalesce(1), self.waiting)

    def _put_in_place(self) -> None:
        for name in [r.table_name for r in read_written(self.spark, self.waiting, "table_name string").collect()]:
            copy = self.spark.read.parquet(self._copy(name))
            cleared = copy.drop("_cleared")
            if name == "order_facts":
                write_partitioned(cleared, f"{self.root}/{name}")
            else:
                write_table(cleared, f"{self.root}/{name}")
        self._wait([])
        for name in DETAILS:
            empty = read_written(self.spark, self._copy(name), "_cleared boolean").limit(0)
            write_table(self.spark.createDataFrame([], empty.schema), self._copy(name))

    def clear_lapsed(self, orders: DataFrame, cutoff) -> DataFrame:
        """Clear the details of every customer without a signup or order since ``cutoff``.

        Returns the rows and the rows that lost a value, per table. A second run clears nothing.
        """
        self._put_in_place()
        gone = stored(lapsed_customers(self.table("customers"), orders, cutoff), "lapsed_customers")
        reminded = orders.join(gone, "customer_id", "left_semi").select("order_id")
        counts = None
        for name, details in DETAILS.items():
            key, ids = ("order_id", reminded) if name == "sent_reminders" else ("customer_id", gone)
            write_table(without_details(self.table(name), key, ids, details), self._copy(name))
            count = self.spark.read.parquet(self._copy(name)).agg(
                F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.count_if("_cleared").alias("rows_cleared"))
            counts = count if counts is None else counts.unionByName(count)
        counts = stored(counts, "cleared_counts")
        self._wait(list(DETAILS))
        self._put_in_place()
        return counts
