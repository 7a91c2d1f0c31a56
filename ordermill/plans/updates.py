"""Bringing processed tables and marts up to date with landed files, without rebuilding the marts.

An update is first prepared beside the tables: the merged orders and payments, the new rows of each date and customer that
the landed records change, and the lines that could not be read. Only then is it put in place. A journal names the files of
each update and says how far it came, so files are merged once, and an update that was interrupted while it was put in place
is finished from what was prepared.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_date
from ordermill.operators import landing, marts
from ordermill.operators.landing import MERGED_BEFORE_AND_AFTER_CTE_SQL
from ordermill.plans.daily import DailyRun
from ordermill.plans.incremental import overwrite_dates
from ordermill.sources.raw import read_written
from ordermill.sources.sinks import write_table
from ordermill.tables import ORDERS, PAYMENTS

UPDATED = ["orders", "payments", "customer_orders_summary", "order_facts", "daily_sales_aggregates"]
BY_DATE = ["order_facts", "daily_sales_aggregates"]
JOURNAL_SCHEMA = "update_id string, file_name string, done boolean, at timestamp"


class LandedFiles:
    """Updates of the tables that ``run`` has written under its root."""

    def __init__(self, run: DailyRun):
        self.run, self.spark = run, run.spark
        self.folder = f"{run.root.rstrip('/')}/updates"

    def _journal(self) -> DataFrame:
        return read_written(self.spark, f"{self.folder}/journal", JOURNAL_SCHEMA)

    def _note(self, update_id: str, files: DataFrame, done: bool) -> None:
        now = F.lit(_dt.datetime.now(_dt.timezone.utc)).alias("at")
        rows = files.select(F.lit(update_id).alias("update_id"), "file_name", F.lit(done).alias("done"), now)
        rows.coalesce(1).write.mode("append").parquet(f"{self.folder}/journal")

    def merged_files(self) -> DataFrame:
        """Names of the files that the stored orders and payments hold: those merged since both were last loaded anew."""
        loads = self.run.log().where(F.col("table_name").isin("orders", "payments") & (F.col("status") == "success"))
        loaded = loads.agg(F.max("finished_at")).first()[0]
        done = self._journal().where("done")
        return (done.where(F.col("at") > F.lit(loaded)) if loaded else done).select("file_name").distinct()

    def _row_counts(self) -> dict[str, int]:
        return {name: self.run.output(name).count() for name in UPDATED}

    def apply(self, lines: DataFrame) -> DataFrame:
        """Merge the files of ``lines`` that are not merged yet; returns ``table_name, rows_before, rows_after``.

        ``lines`` holds every landed line so far: older files decide which version of an order or payment is the newest.
        Without new files nothing is written.
        """
        before = self._row_counts()
        for row in self._journal().groupBy("update_id").agg(F.bool_or("done").alias("done")).where("NOT done").collect():
            self.put_in_place(row.update_id)
        new = lines.select("file_name").distinct().join(self.merged_files(), "file_name", "left_anti")
        if not new.isEmpty():
            self.put_in_place(self.prepare(lines, new))
        after = self._row_counts()
        return self.spark.createDataFrame([(name, before[name], after[name]) for name in UPDATED],
                                          "table_name string, rows_before bigint, rows_after bigint")

    def prepare(self, lines: DataFrame, files: DataFrame) -> str:
        """Write all that the update will change to a folder of its own, and return the update's id."""
        update_id = uuid.uuid4().hex

        def written(df: DataFrame, name: str) -> DataFrame:
            write_table(df, f"{self.folder}/{update_id}/{name}")
            return self.spark.read.parquet(f"{self.folder}/{update_id}/{name}")

        files = written(files, "files")
        fresh = lines.join(files, "file_name", "left_semi")
        states = {}
        for table, parse in ((ORDERS, landing.parse_landing_orders), (PAYMENTS, landing.parse_landing_payments)):
            touched = parse(fresh).select(table.key).distinct()
            records = written(parse(lines).join(touched, table.key, "left_semi"), f"{table.name}_records")
            stored_rows = self.run.output(table.name)
            states[table.name] = stored_rows, written(landing.upsert(stored_rows, records, table), table.name), records
        (old, orders, records), (old_payments, payments, payment_records) = states["orders"], states["payments"]
        customers, items = self.run.output("customers"), self.run.output("order_items")

        buyers = written(landing.changed_order_values(old, orders, records, "customer_id"), "buyers").toDF("_buyer")
        changed = F.col("customer_id").eqNullSafe(F.col("_buyer"))
        written(self.run.output("customer_orders_summary").join(buyers, changed, "left_anti")
                .unionByName(marts.customer_orders_summary(orders.join(buyers, changed, "left_semi"), self.run.as_of)),
                "customer_orders_summary")

        days = written(landing.changed_order_dates(old, orders, records), "order_facts_days")
        written(marts.order_facts(items, self._of_days(orders, days), customers), "order_facts")
        days = written(landing.dates_to_rebuild(old, orders, old_payments, payments, records, payment_records),
                       "daily_sales_aggregates_days")
        written(marts.daily_sales_aggregates(self._of_days(orders, days), customers, payments), "daily_sales_aggregates")
        written(landing.quarantine_landing_lines(fresh), "quarantined")
        self._note(update_id, files, done=False)
        return update_id

    @staticmethod
    def _of_days(orders: DataFrame, days: DataFrame) -> DataFrame:
        return orders.join(days.toDF("_day"), utc_date("order_date").eqNullSafe(F.col("_day")), "left_semi")

    def put_in_place(self, update_id: str) -> None:
        """Replace tables and date partitions with what was prepared. Doing so again changes nothing."""
        def prepared(name: str) -> DataFrame:
            return self.spark.read.parquet(f"{self.folder}/{update_id}/{name}")

        for name in UPDATED:
            if name in BY_DATE:
                overwrite_dates(prepared(name), self.run.output_path(name), prepared(f"{name}_days"),
                                small_days=name == "daily_sales_aggregates")
            else:
                write_table(prepared(name), self.run.output_path(name))
        write_table(prepared("quarantined"), f"{self.run.root.rstrip('/')}/quarantine/landing_lines/update_id={update_id}")
        self._note(update_id, prepared("files"), done=True)


# --- the same results as DuckDB SQL, for tests ---------------------------------------------------------------------------

def _counts_sql(orders: str, payments: str) -> list[str]:
    joined = f"{orders} o JOIN p_customers c ON o.customer_id = c.customer_id"
    methods = (f"SELECT rank() OVER (PARTITION BY o.order_date, region, channel ORDER BY count(*) DESC) AS place "
               f"FROM {joined} JOIN {payments} p ON o.order_id = p.order_id "
               f"WHERE o.order_date IS NOT NULL AND region IS NOT NULL AND channel IS NOT NULL "
               f"GROUP BY o.order_date, region, channel, payment_method")
    return [f"SELECT count(*) FROM {orders}", f"SELECT count(*) FROM {payments}",
            f"SELECT count(*) FROM (SELECT DISTINCT customer_id FROM {orders})",
            f"SELECT count(*) FROM {joined} JOIN p_order_items i ON o.order_id = i.order_id",
            f"SELECT count(*) FROM ({methods}) WHERE place = 1"]


UPDATED_ROW_COUNTS_SQL = MERGED_BEFORE_AND_AFTER_CTE_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, ({before}) AS rows_before, ({after}) AS rows_after"
    for name, before, after in zip(UPDATED, _counts_sql("p_orders", "p_payments"), _counts_sql("oa", "pa")))
