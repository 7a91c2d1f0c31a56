"""Tables kept up to date with landed files equal tables built anew, whatever the order of files and interruptions."""

import datetime as dt
import os

import pytest

from compare import rows_of_spark, same_rows
from ordermill.operators import landing, marts
from ordermill.plans.daily import DailyRun
from ordermill.plans.updates import UPDATED, LandedFiles
from ordermill.sources.raw import read_table
from ordermill.session import stored

DAY = dt.date(2025, 12, 31)


class Stopped(LandedFiles):
    """Stops once, after the first table has been replaced."""

    stopped = False

    def _note(self, update_id, files, done):
        if done and not self.stopped:
            self.stopped = True
            raise RuntimeError("cluster lost")
        super()._note(update_id, files, done)


@pytest.fixture
def run(spark, small_dir, tmp_path):
    run = DailyRun(spark, small_dir, str(tmp_path / "zones"), DAY, DAY, "https://pay.example.com")
    for name in ("customers", "order_items", *UPDATED):
        run.write(name)
    return run


def files_of(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_updates_equal_a_rebuild(spark, small_dir, run):
    lines = read_table(spark, small_dir, "landing_lines")
    orders = stored(landing.upsert_landing_orders(run.output("orders"), lines), "orders")
    payments = stored(landing.upsert_landing_payments(run.output("payments"), lines), "payments")
    customers = run.output("customers")
    rebuilt = {"orders": orders, "payments": payments, "customer_orders_summary": marts.customer_orders_summary(orders, DAY),
               "order_facts": marts.order_facts(run.output("order_items"), orders, customers),
               "daily_sales_aggregates": marts.daily_sales_aggregates(orders, customers, payments)}

    # The later half of the files first: older versions that arrive afterwards must not win.
    late = lines.where("file_name >= 'landing/orders/2025-12-15' AND xxhash64(file_name) % 2 = 0")
    LandedFiles(run).apply(late)
    with pytest.raises(RuntimeError):
        Stopped(run).apply(lines)
    LandedFiles(run).apply(lines)
    for name, table in rebuilt.items():
        assert same_rows(rows_of_spark(run.output(name)), rows_of_spark(table)), name
    quarantined = spark.read.parquet(f"{run.root}/quarantine/landing_lines").drop("update_id")
    assert same_rows(rows_of_spark(quarantined), rows_of_spark(landing.quarantine_landing_lines(lines)))

    before = files_of(run.root)
    counts = LandedFiles(run).apply(lines).collect()
    assert files_of(run.root) == before
    assert all(r.rows_before == r.rows_after == len(rows_of_spark(rebuilt[r.table_name])) for r in counts)

    run.run_task("orders")  # loaded anew from the raw zone: the landed records are missing again
    assert LandedFiles(run).merged_files().isEmpty()
