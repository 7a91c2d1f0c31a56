"""Named reports over a folder of raw tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the raw tables as ``<name>.parquet``, and
returns a DataFrame. Merges and quarantines first write their table under the work folder and return it read back; the
others are lazy. They compose the operators with the daily run's parameters; callers that need other
parameters call the operators directly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import lit_utc_timestamp
from ordermill.operators import (alerts, baskets, behaviour, cleaning, customers, history, identity, landing, marts,
                                 reports, runlog, sketches, spans, timeseries)
from ordermill.plans.daily import DailyRun
from ordermill.sources import sinks
from ordermill.plans import layout, merges, updates
from ordermill.session import new_run_dir, stored
from ordermill.sources.raw import read_raw, read_table
from ordermill.tables import ALL_SPECS, CUSTOMERS, EMPLOYEES, ORDER_ITEMS, ORDERS, PAYMENTS, TableSpec

# Parameters of the daily run that the named reports use.
RUN_DATE = _dt.date(2025, 12, 31)
PAY_URL = "https://pay.example.com/orders"
# Snapshot merged into the history by customer_scd2_apply, and the day customers_as_of looks at.
APPLY_SNAPSHOT_DATE = _dt.date(2025, 7, 1)
AS_OF_DAY = _dt.date(2025, 3, 15)
# Landing records at or after this time (UTC) are "new" for the incremental refresh.
REFRESH_SINCE = _dt.datetime(2025, 12, 15, tzinfo=_dt.timezone.utc)
# Landed order records later than this many days after their order date are reported as late.
MAX_LAG_DAYS = 3
# The time the freshness check runs at.
FRESHNESS_NOW = _dt.datetime(2025, 12, 31, 12, 0, 0, tzinfo=_dt.timezone.utc)


def processed(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """The processed version of one raw entity."""
    return cleaning.clean(read_raw(spark, data_dir, table), table)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.order_facts(processed(spark, data_dir, ORDER_ITEMS), processed(spark, data_dir, ORDERS),
                             processed(spark, data_dir, CUSTOMERS))


# --- raw -> processed loads -------------------------------------------------------------------------------------

def process_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed customers: one row per customer_id, signup date as a UTC-midnight timestamp."""
    return processed(spark, data_dir, CUSTOMERS)


def process_raw_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed employees: one row per employee_id, start date as a UTC-midnight timestamp."""
    return processed(spark, data_dir, EMPLOYEES)


def process_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed orders: one row per order_id, then only totals above zero (NaN passes)."""
    return processed(spark, data_dir, ORDERS)


def process_raw_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed order lines: one row per order_item_id, nothing filtered."""
    return processed(spark, data_dir, ORDER_ITEMS)


def process_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed payments: one row per payment_id, then NULL, failed and cancelled statuses dropped."""
    return processed(spark, data_dir, PAYMENTS)


# --- curated marts ----------------------------------------------------------------------------------------------

def build_customer_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_orders_summary(processed(spark, data_dir, ORDERS), RUN_DATE)


def build_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-level order facts with customer attributes and net revenue."""
    return _facts(spark, data_dir)


def build_daily_sales_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_sales_aggregates(processed(spark, data_dir, ORDERS), processed(spark, data_dir, CUSTOMERS),
                                        processed(spark, data_dir, PAYMENTS))


def daily_sales_one_row_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_sales_one_row_per_group(processed(spark, data_dir, ORDERS),
                                               processed(spark, data_dir, CUSTOMERS),
                                               processed(spark, data_dir, PAYMENTS))


def order_facts_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.order_facts_with_payments(_facts(spark, data_dir), processed(spark, data_dir, PAYMENTS))


# --- customers and alerts ---------------------------------------------------------------------------------------

def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_by_region(_facts(spark, data_dir), 3)


def first_time_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.first_time_buyers(processed(spark, data_dir, ORDERS), RUN_DATE, 7)


def delayed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.delayed_payments(processed(spark, data_dir, ORDERS), processed(spark, data_dir, PAYMENTS), 2)


def payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.payment_alerts(processed(spark, data_dir, ORDERS), processed(spark, data_dir, PAYMENTS),
                                 processed(spark, data_dir, CUSTOMERS), 2)


def send_payment_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.reminder_outbox(payment_alerts(spark, data_dir), PAY_URL,
                                  read_table(spark, data_dir, "sent_reminders"))


def notification_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.notification_recipients(read_raw(spark, data_dir, EMPLOYEES))


def run_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.run_notices(read_table(spark, data_dir, "run_log"), notification_recipients(spark, data_dir))


# --- data quality -----------------------------------------------------------------------------------------------

def _raws(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t.name: read_raw(spark, data_dir, t) for t in ALL_SPECS}


def _all_processed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t.name: processed(spark, data_dir, t) for t in ALL_SPECS}


# --- customer history -------------------------------------------------------------------------------------------

def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_snapshots")


def customer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.scd2_history(_snapshots(spark, data_dir))


def customer_scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored customer history merged with the next snapshot; written to a new location."""
    snaps = _snapshots(spark, data_dir)
    earlier = history.scd2_history(snaps.where(F.col("snapshot_date") < F.lit(APPLY_SNAPSHOT_DATE)))
    before, after = new_run_dir(spark, "history"), new_run_dir(spark, "history")
    sinks.write_table(earlier, before)
    return merges.apply_snapshot(spark, before, snaps.where(F.col("snapshot_date") == F.lit(APPLY_SNAPSHOT_DATE)), after)


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.as_of(customer_scd2_history(spark, data_dir), AS_OF_DAY)


def sales_by_historical_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.sales_by_historical_region(processed(spark, data_dir, ORDERS),
                                              customer_scd2_history(spark, data_dir))


# --- late-landing files -----------------------------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def parse_landing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order records of the landed order files, one per data line."""
    return landing.parse_landing_orders(_lines(spark, data_dir))


def parse_landing_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payment records of the landed payment files, one per data line."""
    return landing.parse_landing_payments(_lines(spark, data_dir))


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.check_schema(_lines(spark, data_dir))


def quarantine_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that do not parse, with the reason; written to a table of their own."""
    return stored(landing.quarantine_landing_lines(_lines(spark, data_dir)), "quarantined_lines")


def repair_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.repair_landing_lines(_lines(spark, data_dir))


def landing_file_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_file_latency(_lines(spark, data_dir))


def redelivered_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.redelivered_landing_files(_lines(spark, data_dir))


def upsert_landing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed orders merged with the landed order records, latest landed version winning; written to a new
    table."""
    return stored(landing.upsert_landing_orders(processed(spark, data_dir, ORDERS), _lines(spark, data_dir)),
                  "merged_orders")


def upsert_landing_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed payments merged with the landed payment records, latest landed version winning; written to a
    new table."""
    return stored(landing.upsert_landing_payments(processed(spark, data_dir, PAYMENTS), _lines(spark, data_dir)),
                  "merged_payments")


def late_landing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.late_landing_orders(parse_landing_orders(spark, data_dir), MAX_LAG_DAYS)


def _merge_states(spark: SparkSession, data_dir: str):
    """Orders and payments merged with the records landed before REFRESH_SINCE, and with all records."""
    since = lit_utc_timestamp(REFRESH_SINCE)
    o_rec = parse_landing_orders(spark, data_dir)
    p_rec = parse_landing_payments(spark, data_dir)
    orders = processed(spark, data_dir, ORDERS)
    payments = processed(spark, data_dir, PAYMENTS)
    early_o, early_p = o_rec.where(F.col("landed_at") < since), p_rec.where(F.col("landed_at") < since)
    return {
        "orders_before": landing.upsert(orders, early_o, ORDERS),
        "orders_after": landing.upsert(orders, o_rec, ORDERS),
        "payments_before": landing.upsert(payments, early_p, PAYMENTS),
        "payments_after": landing.upsert(payments, p_rec, PAYMENTS),
        "new_orders": o_rec.where(F.col("landed_at") >= since),
        "new_payments": p_rec.where(F.col("landed_at") >= since),
    }


def dates_to_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _merge_states(spark, data_dir)
    return landing.dates_to_rebuild(s["orders_before"], s["orders_after"], s["payments_before"],
                                    s["payments_after"], s["new_orders"], s["new_payments"])


# --- business reports -------------------------------------------------------------------------------------------

def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_payment_reconciliation(processed(spark, data_dir, ORDERS), processed(spark, data_dir, PAYMENTS))


def overdue_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overdue_unpaid_orders(processed(spark, data_dir, ORDERS), processed(spark, data_dir, PAYMENTS),
                                         processed(spark, data_dir, CUSTOMERS), RUN_DATE, 2)


def daily_sales_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_sales_by_currency(processed(spark, data_dir, ORDERS))


def monthly_sales_by_region_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales_by_region_channel(_facts(spark, data_dir))


def category_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_revenue_by_region(_facts(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_category(_facts(spark, data_dir), 10)


def payment_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_method_share(processed(spark, data_dir, ORDERS), processed(spark, data_dir, PAYMENTS))


def average_basket_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.average_basket_by_channel(_facts(spark, data_dir))


def cancelled_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancelled_order_revenue(processed(spark, data_dir, ORDERS))


def order_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_status_by_month(processed(spark, data_dir, ORDERS))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_name_variants(processed(spark, data_dir, ORDER_ITEMS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_outliers(processed(spark, data_dir, ORDER_ITEMS))


def negative_net_revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.negative_net_revenue_lines(_facts(spark, data_dir))


def reminder_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reminder_resend_report(read_table(spark, data_dir, "sent_reminders"))


def payment_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_retry_outcomes(read_raw(spark, data_dir, PAYMENTS))


def days_to_pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.days_to_pay_percentiles(processed(spark, data_dir, ORDERS), processed(spark, data_dir, PAYMENTS))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customers_without_orders(processed(spark, data_dir, CUSTOMERS), processed(spark, data_dir, ORDERS))


def signup_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.signup_to_first_order(processed(spark, data_dir, CUSTOMERS), processed(spark, data_dir, ORDERS))


def shared_contact_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shared_contact_customers(processed(spark, data_dir, CUSTOMERS))


# --- customer behaviour and time series ---------------------------------------------------------------------------

def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.customer_order_gaps(processed(spark, data_dir, ORDERS))


def running_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.running_customer_spend(processed(spark, data_dir, ORDERS))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.monthly_cohort_retention(processed(spark, data_dir, ORDERS))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.customer_rfm_scores(processed(spark, data_dir, ORDERS), RUN_DATE)


def second_order_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.second_order_within_30_days(processed(spark, data_dir, ORDERS), 30)


def rolling_7day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_7day_sales(processed(spark, data_dir, ORDERS), processed(spark, data_dir, CUSTOMERS))


def sales_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.sales_anomaly_days(processed(spark, data_dir, ORDERS))


# --- run log ----------------------------------------------------------------------------------------------------

def _run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def tasks_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks to rerun for the most recent run date in the log."""
    log = _run_log(spark, data_dir)
    last_day = log.agg(F.max("run_date")).first()[0]
    return runlog.tasks_to_rerun(spark, log, last_day)


def run_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_failure_summary(_run_log(spark, data_dir))


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.stale_tables(_run_log(spark, data_dir), FRESHNESS_NOW, 24)


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_duration_percentiles(_run_log(spark, data_dir))


# --- approximate aggregates, baskets, identities ------------------------------------------------------------------

def approx_unique_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_unique_customers_daily(processed(spark, data_dir, ORDERS),
                                                  processed(spark, data_dir, CUSTOMERS),
                                                  processed(spark, data_dir, PAYMENTS))


def approx_days_to_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_days_to_pay_quantiles(processed(spark, data_dir, ORDERS),
                                                 processed(spark, data_dir, PAYMENTS))


def approx_order_value_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_order_value_quantiles_by_region(processed(spark, data_dir, ORDERS),
                                                           processed(spark, data_dir, CUSTOMERS))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_products(processed(spark, data_dir, ORDER_ITEMS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(processed(spark, data_dir, ORDER_ITEMS), 0.01)


def product_co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_co_purchase_pairs(processed(spark, data_dir, ORDER_ITEMS), 5)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.customer_identity_clusters(processed(spark, data_dir, CUSTOMERS))


def unique_customers_over_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different buyers of the last 1, 7 and 90 days and of all days so far, from a stored table of each day's buyers."""
    buyers = spans.daily_buyers(processed(spark, data_dir, ORDERS), processed(spark, data_dir, CUSTOMERS),
                                processed(spark, data_dir, PAYMENTS))
    return spans.customers_over_spans(stored(buyers, "daily_buyers"))


# --- storage round trips and the daily run ------------------------------------------------------------------------

def csv_round_trip_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed customers exported as headed CSV and read back with the declared processed schema."""
    df = processed(spark, data_dir, CUSTOMERS)
    path = new_run_dir(spark, "csv_export") + "/customers"
    sinks.write_csv(df, path)
    return sinks.read_csv(spark, path, df.schema)


def order_facts_two_filter_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts stored so that lookups by date or customer skip most files: the ranges that each file holds."""
    path = new_run_dir(spark, "facts_layout") + "/order_facts"
    layout.write_for_two_filters(stored(_facts(spark, data_dir), "order_facts"), path, "order_date", "customer_id")
    return layout.file_ranges(spark.read.parquet(path), "order_date", "customer_id")


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run into a fresh zone folder: rows written per task output."""
    root = new_run_dir(spark, "daily_run")
    return DailyRun(spark, data_dir, root, RUN_DATE, RUN_DATE, PAY_URL).run()


def incremental_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed tables and marts brought up to date with all landed files: rows of each table before and after."""
    run = DailyRun(spark, data_dir, new_run_dir(spark, "updated_run"), RUN_DATE, RUN_DATE, PAY_URL)
    for table_name in ("customers", "order_items", *updates.UPDATED):
        run.write(table_name)
    return updates.LandedFiles(run).apply(_lines(spark, data_dir))


# --- streaming ingestion of landed files --------------------------------------------------------------------------

def _landing_source(data_dir: str) -> str:
    """The landed-lines table as a file-stream source (a glob, so a single file or a folder both work)."""
    path = f"{data_dir.rstrip('/')}/landing_lines.parquet"
    return path[:-1] + "[" + path[-1] + "]"


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_run_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"
