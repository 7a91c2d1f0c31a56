"""The daily run: five raw loads, then three curated marts, then the payment reminders.

Each task overwrites its output in full, so any task can be rerun and a run can restart after a stop. Every task
attempt is appended to the run log (``<root>/run_log``) with its outcome; on restart only the tasks that the log
says must run again (failed, missing, or downstream of those) are run. A failed task stops the later stages and
the error propagates after it is logged. Run notices for each finished attempt go to ``<root>/notices``.
"""

from __future__ import annotations

import datetime as _dt
import traceback
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import alerts, cleaning, marts
from ordermill.operators.cleaning import PROCESSED_TABLES_SQL
from ordermill.operators.runlog import DAILY_TASKS, tasks_to_rerun
from ordermill.plans.incremental import read_partitioned, write_partitioned
from ordermill.sources.raw import read_csv_as_strings, read_raw, read_raw_csv, read_table, read_written
from ordermill.sources.sinks import write_table
from ordermill.tables import ALL_SPECS, EMPLOYEES, TableSpec

RUN_LOG_SCHEMA = ("run_id long, run_date date, stage string, table_name string, attempt int, status string, "
                  "started_at timestamp, finished_at timestamp, rows_written long, error_message string, "
                  "output_path string")

# The output table each task writes (the alert task's output is the reminder outbox).
OUTPUT_NAMES = {"delayed_payments": "reminder_outbox"}
# Zone folder and table name of each task's output.
ZONES = {1: "processed", 2: "curated", 3: "alerts"}
OUTPUTS = {name: (ZONES[order], OUTPUT_NAMES.get(name, name)) for order, _, name in DAILY_TASKS}


def latest_unfinished_tasks(spark: SparkSession, log: DataFrame) -> tuple[_dt.date | None, list[str]]:
    """The latest run date in ``log`` with tasks still to run, and those tasks in the order to run them."""
    for row in log.select("run_date").distinct().orderBy(F.desc("run_date")).toLocalIterator():
        todo = {r.table_name for r in tasks_to_rerun(spark, log, row.run_date).collect()}
        if todo:
            return row.run_date, [name for _, _, name in DAILY_TASKS if name in todo]
    return None, []


@dataclass
class DailyRun:
    """One day's run over ``raw_dir`` into the zone folders under ``root``.

    Raw tables are ``<raw_name>.parquet`` or, with ``raw_format="csv"``, headed ``<raw_name>.csv`` files or folders.
    """

    spark: SparkSession
    raw_dir: str
    root: str
    run_date: _dt.date
    as_of: _dt.date
    pay_url: str
    raw_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.raw_format not in ("parquet", "csv"):
            raise ValueError(f"unknown raw format {self.raw_format!r}")

    def _raw(self, spec: TableSpec) -> DataFrame:
        if self.raw_format == "csv":
            return read_raw_csv(self.spark, f"{self.raw_dir.rstrip('/')}/{spec.raw_name}.csv", spec)
        return read_raw(self.spark, self.raw_dir, spec)

    def _sent_reminders(self) -> DataFrame:
        if self.raw_format == "csv":
            return read_csv_as_strings(self.spark, f"{self.raw_dir.rstrip('/')}/sent_reminders.csv")
        return read_table(self.spark, self.raw_dir, "sent_reminders")

    def _path(self, zone: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/{name}"

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/run_log"

    def log(self) -> DataFrame:
        return read_written(self.spark, self.log_path, RUN_LOG_SCHEMA)

    def _processed(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path("processed", name))

    def output(self, table_name: str) -> DataFrame:
        """The stored table of one task."""
        path, df, kind = self._task(table_name)
        return read_partitioned(self.spark, path, df.schema) if kind == "partitioned" else self.spark.read.parquet(path)

    def output_path(self, table_name: str) -> str:
        return self._path(*OUTPUTS[table_name])

    def _task(self, table_name: str) -> tuple[str, DataFrame, str]:
        """(output path, DataFrame, write kind) of one task."""
        if table_name not in OUTPUTS:
            raise ValueError(f"unknown task {table_name!r}")
        path = self.output_path(table_name)
        for spec in ALL_SPECS:
            if spec.name == table_name:
                return path, cleaning.clean(self._raw(spec), spec), "table"
        orders = self._processed("orders")
        if table_name == "customer_orders_summary":
            return path, marts.customer_orders_summary(orders, self.as_of), "table"
        customers = self._processed("customers")
        if table_name == "order_facts":
            return path, marts.order_facts(self._processed("order_items"), orders, customers), "partitioned"
        payments = self._processed("payments")
        if table_name == "daily_sales_aggregates":
            return path, marts.daily_sales_aggregates(orders, customers, payments), "partitioned"
        late = alerts.payment_alerts(orders, payments, customers)
        return path, alerts.reminder_outbox(late, self.pay_url, self._sent_reminders()), "table"

    def _record(self, stage: str, table_name: str, attempt: int, status: str, started, rows=None, error=None,
                output=None) -> None:
        row = (uuid.uuid4().int >> 65, self.run_date, stage, table_name, attempt, status, started,
               _dt.datetime.now(_dt.timezone.utc), rows, error, output)
        self.spark.createDataFrame([row], RUN_LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def _attempt_of(self, log: DataFrame, stage: str, table_name: str) -> int:
        n = (log.where((F.col("run_date") == F.lit(self.run_date)) & (F.col("stage") == stage)
                       & (F.col("table_name") == table_name)).agg(F.max("attempt")).first()[0])
        return (n or 0) + 1

    def pending_tasks(self) -> list[tuple[int, str, str]]:
        log = self.log()
        if log.isEmpty():
            return list(DAILY_TASKS)
        todo = {(r["stage"], r["table_name"]) for r in tasks_to_rerun(self.spark, log, self.run_date).collect()}
        return [t for t in DAILY_TASKS if (t[1], t[2]) in todo]

    def write(self, table_name: str) -> DataFrame:
        """Write one task's output, without a log entry, and return it read back."""
        path, df, kind = self._task(table_name)
        if kind == "partitioned":
            write_partitioned(df, path, small_days=table_name == "daily_sales_aggregates")
            return read_partitioned(self.spark, path, df.schema)
        write_table(df, path)
        return self.spark.read.parquet(path)

    def _attempt(self, stage: str, table_name: str) -> Exception | None:
        """Write one task's output and log the outcome; returns the error of a failed attempt."""
        attempt = self._attempt_of(self.log(), stage, table_name)
        started = _dt.datetime.now(_dt.timezone.utc)
        try:
            rows = self.write(table_name).count()
        except Exception as exc:
            self._record(stage, table_name, attempt, "failed", started,
                         error="".join(traceback.format_exception(exc)))
            return exc
        self._record(stage, table_name, attempt, "success", started, rows=rows, output=self.output_path(table_name))
        return None

    def run_task(self, table_name: str) -> DataFrame:
        """Run one task now, whatever the log says: write its table, log the attempt and write the notices.

        The tables it reads must have been written before. Returns the written table; a failure is raised once it is
        logged.
        """
        stages = [stage for _, stage, name in DAILY_TASKS if name == table_name]
        if not stages:
            raise ValueError(f"unknown task {table_name!r}")
        error = self._attempt(stages[0], table_name)
        self.write_notices()
        if error:
            raise error
        return self.output(table_name)

    def run_unfinished(self) -> None:
        """Run each task that the log lists as unfinished for this run date singly; other tables stay untouched."""
        for _, _, table_name in self.pending_tasks():
            self.run_task(table_name)

    def run(self) -> DataFrame:
        """Run the pending tasks stage by stage; returns (table_name, rows_written) of every task's output.

        The tasks of one stage are independent: a failure does not stop its siblings, but it stops every later
        stage, and the first error is raised once the stage is done.
        """
        for stage_order in (1, 2, 3):
            pending = [t for t in self.pending_tasks() if t[0] == stage_order]
            errors = [e for _, stage, table_name in pending if (e := self._attempt(stage, table_name))]
            if errors:
                self.write_notices()
                raise errors[0]
        self.write_notices()
        return self.outcomes()

    def outcomes(self) -> DataFrame:
        """Row counts of the latest successful attempt of each task of this run date."""
        log = self.log()
        latest = (log.where((F.col("run_date") == F.lit(self.run_date)) & (F.col("status") == "success"))
                  .groupBy("table_name").agg(F.max(F.struct("attempt", "started_at", "rows_written")).alias("_l")))
        names = F.col("table_name")
        for task, output in OUTPUT_NAMES.items():
            names = F.when(F.col("table_name") == task, F.lit(output)).otherwise(names)
        return latest.select(names.alias("table_name"), F.col("_l.rows_written").cast("long").alias("rows_written"))

    def notices(self) -> DataFrame:
        """Run notices for this run date's finished attempts, to the staff recipients of the raw employee file."""
        recipients = alerts.notification_recipients(self._raw(EMPLOYEES))
        return alerts.run_notices(self.log().where(F.col("run_date") == F.lit(self.run_date)), recipients)

    def write_notices(self) -> None:
        write_table(self.notices(), f"{self.root.rstrip('/')}/notices/run_date={self.run_date.isoformat()}")


# --- the same results as DuckDB SQL, for tests: the row count of every task's output ----------------------------------------

DAILY_ETL_RUN_SQL = PROCESSED_TABLES_SQL + """,
f AS (SELECT i.order_item_id FROM p_order_items i JOIN p_orders o ON i.order_id = o.order_id
      JOIN p_customers c ON o.customer_id = c.customer_id),
j AS (SELECT CAST(o.order_date AS DATE) AS d, c.region, o.channel, p.payment_method FROM p_orders o
      JOIN p_customers c ON o.customer_id = c.customer_id JOIN p_payments p ON o.order_id = p.order_id),
pm AS (SELECT d, region, channel, payment_method, rank() OVER (PARTITION BY d, region, channel ORDER BY count(*) DESC) AS rk
       FROM j WHERE d IS NOT NULL AND region IS NOT NULL AND channel IS NOT NULL
       GROUP BY d, region, channel, payment_method),
late AS (SELECT o.order_id FROM p_orders o JOIN p_payments p ON o.order_id = p.order_id
         JOIN p_customers c ON o.customer_id = c.customer_id
         WHERE date_diff('day', o.order_date, p.payment_date) > 2
           AND o.order_id NOT IN (SELECT order_id FROM sent_reminders))
SELECT 'customers' AS table_name, count(*) AS rows_written FROM p_customers
UNION ALL SELECT 'employees', count(*) FROM p_employees
UNION ALL SELECT 'orders', count(*) FROM p_orders
UNION ALL SELECT 'order_items', count(*) FROM p_order_items
UNION ALL SELECT 'payments', count(*) FROM p_payments
UNION ALL SELECT 'customer_orders_summary', count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)
          FROM p_orders
UNION ALL SELECT 'order_facts', count(*) FROM f
UNION ALL SELECT 'daily_sales_aggregates', count(*) FROM pm WHERE rk = 1
UNION ALL SELECT 'reminder_outbox', count(*) FROM late"""
