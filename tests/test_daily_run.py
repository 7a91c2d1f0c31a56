"""The daily run: a run stopped by a failing task and then restarted leaves the same tables as one clean run,
and the restart reruns only the failed task and the stages after it."""

import datetime as dt

import pytest

from compare import rows_of_spark, same_rows
from ordermill.operators import cleaning, marts
from ordermill.plans.daily import DailyRun
from ordermill.sources.raw import read_raw, read_table
from ordermill.sources.sinks import write_csv
from ordermill.tables import ALL_SPECS, EMPLOYEES, ORDERS

RUN_DATE = dt.date(2025, 12, 31)
PAY_URL = "https://pay.example.com/orders"


class FlakyRun(DailyRun):
    """Fails the order facts task once, as a lost cluster would."""

    failed_once = False

    def _task(self, table_name):
        if table_name == "order_facts" and not FlakyRun.failed_once:
            FlakyRun.failed_once = True
            raise RuntimeError("executor lost while writing order facts")
        return super()._task(table_name)


def _tables(spark, root):
    names = ["processed/customers", "processed/orders", "processed/payments", "curated/order_facts",
             "curated/daily_sales_aggregates", "curated/customer_orders_summary", "alerts/reminder_outbox"]
    return {n: rows_of_spark(spark.read.parquet(f"{root}/{n}")) for n in names}


def test_restart_after_failure_matches_clean_run(spark, small_dir, tmp_path):
    clean_root, flaky_root = str(tmp_path / "clean"), str(tmp_path / "flaky")
    clean = DailyRun(spark, small_dir, clean_root, RUN_DATE, RUN_DATE, PAY_URL).run()
    flaky = FlakyRun(spark, small_dir, flaky_root, RUN_DATE, RUN_DATE, PAY_URL)
    with pytest.raises(RuntimeError):
        flaky.run()
    pending = [t[2] for t in flaky.pending_tasks()]
    assert pending == ["order_facts", "delayed_payments"]
    restarted = flaky.run()
    assert sorted(map(tuple, restarted.collect())) == sorted(map(tuple, clean.collect()))
    a, b = _tables(spark, clean_root), _tables(spark, flaky_root)
    for name in a:
        assert same_rows(a[name], b[name]), name
    log = spark.read.parquet(f"{flaky_root}/run_log").collect()
    assert sorted((r["table_name"], r["attempt"], r["status"]) for r in log if r["table_name"] == "order_facts") == [
        ("order_facts", 1, "failed"), ("order_facts", 2, "success")]
    assert not flaky.pending_tasks()


def test_single_tasks_from_csv(spark, small_dir, tmp_path):
    raw, root = str(tmp_path / "raw"), str(tmp_path / "zones")
    for spec in (EMPLOYEES, ORDERS):
        write_csv(read_raw(spark, small_dir, spec), f"{raw}/{spec.raw_name}.csv")
    run = DailyRun(spark, raw, root, RUN_DATE, RUN_DATE, PAY_URL, raw_format="csv")
    orders = cleaning.clean(read_raw(spark, small_dir, ORDERS), ORDERS)
    assert same_rows(rows_of_spark(run.run_task("orders")), rows_of_spark(orders))
    summary = run.run_task("customer_orders_summary")
    assert same_rows(rows_of_spark(summary), rows_of_spark(marts.customer_orders_summary(orders, RUN_DATE)))
    with pytest.raises(Exception, match="raw_customers"):
        run.run_task("customers")
    log = spark.read.parquet(f"{root}/run_log").collect()
    assert sorted((r["table_name"], r["attempt"], r["status"]) for r in log) == [
        ("customer_orders_summary", 1, "success"), ("customers", 1, "failed"), ("orders", 1, "success")]
    notices = spark.read.parquet(f"{root}/notices/run_date={RUN_DATE.isoformat()}")
    assert notices.select("run_id").distinct().count() == 3
    with pytest.raises(ValueError, match="unknown task"):
        run.run_task("nothing")


def test_first_day_without_orders(spark, small_dir, tmp_path):
    raw = str(tmp_path / "raw")
    for spec in ALL_SPECS:
        table = read_raw(spark, small_dir, spec)
        (table.limit(0) if spec is ORDERS else table).write.parquet(f"{raw}/{spec.raw_name}.parquet")
    read_table(spark, small_dir, "sent_reminders").write.parquet(f"{raw}/sent_reminders.parquet")
    run = DailyRun(spark, raw, str(tmp_path / "zones"), RUN_DATE, RUN_DATE, PAY_URL)
    counts = {r.table_name: r.rows_written for r in run.run().collect()}
    assert len(counts) == 9 and counts["customers"] > 0
    assert not any(counts[name] for name in ("orders", "order_facts", "daily_sales_aggregates", "reminder_outbox"))
    assert run.output("order_facts").columns[0] == "order_date"
