"""Reports on the job run log: tasks to rerun after a stop, failure summary, freshness and run durations.

A run row logged twice has the same ``run_id`` and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import lit_utc_timestamp
from ordermill.functions.quantiles import exact_percentiles

# The nine daily tasks in run order: (stage order, stage, table_name).
DAILY_TASKS = [
    (1, "Raw to Processed", "customers"),
    (1, "Raw to Processed", "employees"),
    (1, "Raw to Processed", "orders"),
    (1, "Raw to Processed", "order_items"),
    (1, "Raw to Processed", "payments"),
    (2, "Processed to Curated", "customer_orders_summary"),
    (2, "Processed to Curated", "order_facts"),
    (2, "Processed to Curated", "daily_sales_aggregates"),
    (3, "Payment Alerts", "delayed_payments"),
]


def unique_runs(run_log: DataFrame) -> DataFrame:
    return run_log.dropDuplicates(["run_id"])


def _latest_attempt() -> F.Column:
    return F.max(F.struct("attempt", "started_at", "status")).alias("_latest")


def tasks_to_rerun(spark: SparkSession, run_log: DataFrame, run_date) -> DataFrame:
    """Tasks of ``run_date`` that must run again: 'not_succeeded', 'missing', or 'upstream' of those."""
    tasks = spark.createDataFrame(DAILY_TASKS, "stage_order int, stage string, table_name string")
    day = F.lit(run_date).cast("date")
    latest = (unique_runs(run_log).where(F.col("run_date") == day)
              .groupBy("stage", "table_name").agg(_latest_attempt()))
    j = tasks.join(latest, ["stage", "table_name"], "left")
    own = (F.when(F.col("_latest").isNull(), F.lit("missing"))
           .when(F.col("_latest.status") != "success", F.lit("not_succeeded")))
    j = j.withColumn("_own", own)
    first_bad = F.min(F.when(F.col("_own").isNotNull(), F.col("stage_order"))).over(Window.partitionBy())
    reason = F.coalesce(F.col("_own"), F.when(F.col("stage_order") > first_bad, F.lit("upstream")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(day.alias("run_date"), "stage", "table_name", "reason"))


def run_failure_summary(run_log: DataFrame) -> DataFrame:
    """Per task: attempts, failures, days whose latest attempt did not succeed, and the latest error, whole."""
    runs = unique_runs(run_log)
    failed = F.col("status") == "failed"
    per_task = runs.groupBy("stage", "table_name").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(failed).alias("failures"),
        F.max(F.when(failed, F.struct("started_at", "run_id", "error_message"))).alias("_last"))
    per_day = runs.groupBy("stage", "table_name", "run_date").agg(_latest_attempt())
    bad_days = per_day.groupBy("stage", "table_name").agg(
        F.count_if(F.col("_latest.status") != "success").alias("failed_days"))
    return per_task.join(bad_days, ["stage", "table_name"], "inner").select(
        "stage", "table_name", F.col("attempts").cast("long"), F.col("failures").cast("long"),
        F.col("failed_days").cast("long"), F.col("_last.error_message").alias("last_error"))


def stale_tables(run_log: DataFrame, now, max_age_hours: int = 24) -> DataFrame:
    """Tasks whose last successful load is missing or older than ``max_age_hours`` at ``now``."""
    now_ts = lit_utc_timestamp(now)
    per = run_log.groupBy("stage", "table_name").agg(
        F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias("last_success"))
    age = F.floor((F.unix_micros(now_ts) - F.unix_micros(F.col("last_success"))) / F.lit(3_600_000_000))
    return (per.withColumn("age_hours", age.cast("long"))
            .where(F.col("last_success").isNull() | (F.col("age_hours") > max_age_hours)))


def run_duration_percentiles(run_log: DataFrame) -> DataFrame:
    """Exact median, 95th percentile and maximum duration (seconds) of successful runs per task."""
    ok = unique_runs(run_log).where((F.col("status") == "success") & F.col("finished_at").isNotNull())
    d = ok.withColumn("duration_s", (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6))
    pct = exact_percentiles(d, ["stage", "table_name"], "duration_s", {"p50": 0.5, "p95": 0.95, "max_s": 1.0})
    return pct.select(
        "stage", "table_name", F.col("n").cast("long").alias("runs"), "p50", "p95", "max_s")


# --- the same results as DuckDB SQL, for tests ---------------------------------------------------------------------------

_UNIQUE_RUNS = "u AS (SELECT DISTINCT * FROM run_log)"

TASKS_TO_RERUN_SQL = "WITH " + _UNIQUE_RUNS + """,
t(stage_order, stage, table_name) AS (VALUES """ + ", ".join(f"({o}, '{s}', '{t}')" for o, s, t in DAILY_TASKS) + """),
d AS (SELECT max(run_date) AS day FROM run_log),
l AS (SELECT stage, table_name, status FROM (
        SELECT *, row_number() OVER (PARTITION BY stage, table_name ORDER BY attempt DESC, started_at DESC) AS rn
        FROM u WHERE run_date = (SELECT day FROM d)) WHERE rn = 1),
o AS (SELECT t.*, CASE WHEN l.status IS NULL THEN 'missing' WHEN l.status <> 'success' THEN 'not_succeeded' END AS own
      FROM t LEFT JOIN l ON t.stage = l.stage AND t.table_name = l.table_name),
r AS (SELECT *, coalesce(own, CASE WHEN stage_order > (SELECT min(stage_order) FROM o WHERE own IS NOT NULL)
                                   THEN 'upstream' END) AS reason FROM o)
SELECT (SELECT day FROM d) AS run_date, stage, table_name, reason FROM r WHERE reason IS NOT NULL"""

RUN_FAILURE_SUMMARY_SQL = "WITH " + _UNIQUE_RUNS + """,
lastday AS (SELECT stage, table_name, run_date, status, row_number() OVER (PARTITION BY stage, table_name, run_date
            ORDER BY attempt DESC, started_at DESC) AS rn FROM u),
fd AS (SELECT stage, table_name, count(*) FILTER (WHERE status <> 'success') AS failed_days FROM lastday WHERE rn = 1
       GROUP BY 1, 2),
le AS (SELECT stage, table_name, error_message FROM (SELECT *, row_number() OVER (PARTITION BY stage, table_name
       ORDER BY started_at DESC, run_id DESC) AS rn FROM u WHERE status = 'failed') WHERE rn = 1),
a AS (SELECT stage, table_name, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failures FROM u
      GROUP BY 1, 2)
SELECT a.stage, a.table_name, a.attempts, a.failures, fd.failed_days, le.error_message AS last_error
FROM a JOIN fd ON a.stage = fd.stage AND a.table_name = fd.table_name
LEFT JOIN le ON a.stage = le.stage AND a.table_name = le.table_name"""

STALE_TABLES_SQL = """
SELECT stage, table_name, max(finished_at) FILTER (WHERE status = 'success') AS last_success,
       CAST(floor(epoch(TIMESTAMPTZ '2025-12-31 12:00:00+00' - max(finished_at) FILTER (WHERE status = 'success'))
                  / 3600) AS BIGINT) AS age_hours
FROM run_log GROUP BY stage, table_name
HAVING last_success IS NULL OR age_hours > 24"""

RUN_DURATION_PERCENTILES_SQL = "WITH " + _UNIQUE_RUNS + """,
d AS (SELECT stage, table_name, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS s FROM u
      WHERE status = 'success' AND finished_at IS NOT NULL)
SELECT stage, table_name, count(*) AS runs, quantile_cont(s, 0.5) AS p50, quantile_cont(s, 0.95) AS p95, max(s) AS max_s
FROM d GROUP BY 1, 2"""
