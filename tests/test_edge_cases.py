"""Hand-built rows for the edge cases of each operator. Names, e-mails and ids are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ordermill.operators import alerts, cleaning, customers, history, landing, marts
from ordermill.tables import ORDERS

D = dt.date
NAN = float("nan")
ORDER_COLS = "order_id string, customer_id string, order_date date, status string, channel string, " \
             "total_amount double, currency string"
PAY_COLS = "payment_id string, order_id string, payment_date date, amount double, payment_method string, " \
           "payment_status string"
CUST_COLS = "customer_id string, full_name string, email string, signup_date date, phone string, region string"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_COLS)


def test_survivor_is_independent_of_partitioning(spark):
    rows = [("O1", "C2", D(2025, 1, 2), "pending", "web", 5.0, "USD"),
            ("O1", "C1", D(2025, 1, 3), "completed", "web", 7.0, "USD"),
            ("O1", None, D(2025, 1, 1), "completed", "web", 9.0, "USD"),
            (None, "C3", D(2025, 1, 1), "completed", "web", 1.0, "USD"),
            (None, "C4", D(2025, 1, 1), "completed", "web", 2.0, "USD")]
    results = set()
    for parts in (1, 3, 7):
        df = _orders(spark, rows).repartition(parts)
        results.add(tuple(sorted(map(tuple, cleaning.clean(df, ORDERS).collect()), key=str)))
    assert len(results) == 1
    got = {r[0]: r for r in next(iter(results))}
    assert got["O1"][1] == "C1"          # NULL customer sorts last
    assert got[None][1] == "C3"          # all NULL keys are one key


def test_orders_filter_after_dedup(spark):
    rows = [("A", "C", D(2025, 1, 1), "s", "web", 0.01, "USD"), ("B", "C", D(2025, 1, 1), "s", "web", 0.0, "USD"),
            ("C", "C", D(2025, 1, 1), "s", "web", -1.0, "USD"), ("D", "C", D(2025, 1, 1), "s", "web", None, "USD"),
            ("E", "C", D(2025, 1, 1), "s", "web", NAN, "USD"),
            ("F", "C", D(2025, 1, 1), "s", "web", -5.0, "USD"), ("F", "C", D(2025, 1, 1), "s", "web", 10.0, "USD")]
    kept = {r["order_id"] for r in cleaning.clean_orders(_orders(spark, rows)).collect()}
    assert kept == {"A", "E"}


def test_payment_status_filter_is_exact(spark):
    statuses = ["failed", "cancelled", None, "FAILED", "pending", "Cancelled", "refunded"]
    rows = [(f"P{i}", "O1", D(2025, 1, 1), 1.0, "cash", s) for i, s in enumerate(statuses)]
    kept = {r["payment_status"] for r in cleaning.clean_payments(spark.createDataFrame(rows, PAY_COLS)).collect()}
    assert kept == {"FAILED", "pending", "Cancelled", "refunded"}


def test_dates_become_utc_midnight_timestamps(spark):
    df = spark.createDataFrame([("C1", "N", "e", D(2025, 3, 1), "0900000001", "North")], CUST_COLS)
    row = cleaning.clean_customers(df).select(F.unix_seconds("signup_date").alias("s"), "phone").first()
    assert row["s"] == int(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    assert row["phone"] == "0900000001"


def test_active_status_boundaries(spark):
    as_of = D(2025, 12, 31)
    rows = [("O1", "C90", as_of - dt.timedelta(days=90), "s", "web", 1.0, "USD"),
            ("O2", "C91", as_of - dt.timedelta(days=91), "s", "web", 1.0, "USD"),
            ("O3", "CN", None, "s", "web", 1.0, "USD"),
            ("O4", "CF", as_of + dt.timedelta(days=30), "cancelled", "web", 1.0, "USD")]
    o = cleaning.clean_orders(_orders(spark, rows))
    got = {r["customer_id"]: r["active_status"] for r in marts.customer_orders_summary(o, as_of).collect()}
    assert got == {"C90": "active", "C91": "inactive", "CN": "inactive", "CF": "active"}


def test_net_revenue_is_absolute_discount(spark):
    items = spark.createDataFrame(
        [("I1", "O1", "P", "n", "c", 3, 20.0, 1.5), ("I2", "O1", "P", "n", "c", 1, 2.0, 5.0),
         ("I3", "O1", "P", "n", "c", 1, 2.0, None), ("I4", "OX", "P", "n", "c", 1, 2.0, 0.0)],
        "order_item_id string, order_id string, product_id string, product_name string, category string, "
        "quantity int, price_per_unit double, discount double")
    o = cleaning.clean_orders(_orders(spark, [("O1", "C1", D(2025, 1, 1), "s", "web", 9.0, "USD"),
                                              ("O2", "CX", D(2025, 1, 1), "s", "web", 9.0, "USD")]))
    c = cleaning.clean_customers(spark.createDataFrame([("C1", "N", "e", None, "p", "North")], CUST_COLS))
    got = {r["order_item_id"]: r["net_revenue"] for r in marts.order_facts(items, o, c).collect()}
    assert got == {"I1": 58.5, "I2": -3.0, "I3": None}


def _sales_inputs(spark):
    o = cleaning.clean_orders(_orders(spark, [
        ("O1", "C1", D(2025, 3, 1), "s", "web", 100.0, "USD"),
        ("O2", "C1", D(2025, 3, 2), "s", "web", 10.0, "USD"),
        ("O3", "C2", D(2025, 3, 2), "s", "web", 20.0, "USD"),
        ("O4", "C3", D(2025, 3, 3), "s", "web", 30.0, "USD")]))
    c = cleaning.clean_customers(spark.createDataFrame(
        [("C1", "A", "a", None, "p", "North"), ("C2", "B", "b", None, "p", "North"), ("C3", "C", "c", None, "p", None)],
        CUST_COLS))
    p = cleaning.clean_payments(spark.createDataFrame([
        ("P1", "O1", D(2025, 3, 1), 50.0, "cash", "completed"), ("P2", "O1", D(2025, 3, 1), 50.0, "cash", "completed"),
        ("P3", "O2", D(2025, 3, 2), 10.0, "paypal", "completed"), ("P4", "O3", D(2025, 3, 2), 20.0, "cash", "completed"),
        ("P5", "O4", D(2025, 3, 3), 30.0, "cash", "completed")], PAY_COLS))
    return o, c, p


def test_daily_sales_quirks_and_options(spark):
    o, c, p = _sales_inputs(spark)
    default = {(r["order_date"], r["most_used_payment_method"]): r
               for r in marts.daily_sales_aggregates(o, c, p).collect()}
    assert default[(D(2025, 3, 1), "cash")]["total_sales"] == 200.0
    assert default[(D(2025, 3, 1), "cash")]["order_count"] == 1
    assert {m for d, m in default if d == D(2025, 3, 2)} == {"cash", "paypal"}
    assert all(d != D(2025, 3, 3) for d, _ in default)
    once = {(r["order_date"], r["region"]): r for r in marts.daily_sales_one_row_per_group(o, c, p).collect()}
    assert once[(D(2025, 3, 1), "North")]["total_sales"] == 100.0
    assert once[(D(2025, 3, 2), "North")]["most_used_payment_method"] == "cash"
    assert (D(2025, 3, 3), None) in once


def test_top_customers_keep_ties(spark):
    facts = spark.createDataFrame(
        [(f"C{i}", f"N{i}", "North", v) for i, v in enumerate([9.0, 8.0, 7.0, 7.0, 6.0])],
        "customer_id string, customer_name string, region string, net_revenue double")
    got = sorted(r["rank"] for r in customers.top_customers_by_region(facts, 3).collect())
    assert got == [1, 2, 3, 3]


def test_first_time_buyers_window(spark):
    as_of = D(2025, 12, 31)
    o = cleaning.clean_orders(_orders(spark, [
        ("O1", "C7", as_of - dt.timedelta(days=7), "s", "web", 1.0, "USD"),
        ("O2", "C8", as_of - dt.timedelta(days=8), "s", "web", 1.0, "USD"),
        ("O3", "CT", as_of + dt.timedelta(days=1), "s", "web", 1.0, "USD")]))
    assert {r["customer_id"] for r in customers.first_time_buyers(o, as_of).collect()} == {"C7", "CT"}


def test_delayed_payments_strictly_more_than_two_days(spark):
    o = cleaning.clean_orders(_orders(spark, [("O1", "C1", D(2025, 1, 10), "s", "web", 1.0, "USD"),
                                              ("O2", "C1", D(2025, 1, 10), "s", "web", 1.0, "USD")]))
    p = cleaning.clean_payments(spark.createDataFrame([
        ("P2", "O1", D(2025, 1, 12), 1.0, "cash", "completed"), ("P3", "O1", D(2025, 1, 13), 1.0, "cash", "completed"),
        ("P4", "O1", D(2025, 1, 9), 1.0, "cash", "completed")], PAY_COLS))
    got = [(r["order_id"], r["days_to_pay"]) for r in alerts.delayed_payments(o, p).collect()]
    assert got == [("O1", 3)]


def test_reminder_escapes_and_skips_sent(spark):
    # A made-up customer whose name carries markup characters.
    al = spark.createDataFrame(
        [("O1", "C1", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 5), 4, "A & <B>", "a@example.com", 12345678.9,
          "EUR"),
         ("O2", "C1", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 5), 4, "A", "a@example.com", 1.0, "USD")],
        "order_id string, customer_id string, order_date timestamp, payment_date timestamp, days_to_pay int, "
        "full_name string, email string, total_amount double, currency string")
    sent = spark.createDataFrame([("O2", "x", dt.datetime(2025, 1, 6))], "order_id string, recipient string, "
                                                                          "sent_at timestamp")
    rows = alerts.reminder_outbox(al, "https://pay.example.com", sent).collect()
    assert [r["order_id"] for r in rows] == ["O1"]
    body = rows[0]["body"]
    assert "A &amp; &lt;B&gt;" in body and "<B>" not in body
    assert "12345678.90 EUR" in body and "2025-01-01" in body and "https://pay.example.com/O1" in body


def test_notification_recipients_exact_match(spark):
    emp = spark.createDataFrame(
        [("E1", "n", "a@example.com", "Data Engineer", "Tech Team", "1", None),
         ("E1", "n", "a@example.com", "Data Engineer", "Tech Team", "1", None),
         ("E2", "n", "b@example.com", "Data Engineer", "tech team", "1", None),
         ("E3", "n", "c@example.com", "Data Engineer", "Tech Team ", "1", None),
         ("E4", "n", None, "Data Engineer", "Tech Team", "1", None)],
        "employee_id string, full_name string, email string, role string, team string, contact_number string, "
        "start_date date")
    got = alerts.notification_recipients(emp)
    assert [r["employee_id"] for r in got.collect()] == ["E1", "E1"]
    assert alerts.recipient_list(got).first()[0] == "a@example.com, a@example.com"


def _snap(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, full_name string, email string, phone string, "
                                       "region string, snapshot_date date")


def test_scd2_versions_and_apply(spark):
    d1, d2, d3 = D(2024, 1, 1), D(2024, 7, 1), D(2025, 1, 1)
    rows = [("S", "n", None, "1", "A", d1), ("S", "n", None, "1", "A", d2),
            ("T", "n", None, "1", "A", d1), ("T", "n", None, "1", "B", d2), ("T", "n", None, "1", "A", d3),
            ("U", "n", None, "1", None, d1), ("U", "n", None, "1", "A", d2),
            ("U", "n", None, "1", "Z", d2)]  # a conflicting repeat: 'A' sorts first and survives
    hist = history.scd2_history(_snap(spark, rows))
    versions = {}
    for r in hist.collect():
        versions.setdefault(r["customer_id"], []).append(r)
    assert {k: len(v) for k, v in versions.items()} == {"S": 1, "T": 3, "U": 2}
    t = sorted(versions["T"], key=lambda r: r["version"])
    assert [r["valid_to"] for r in t] == [d2, d3, None] and [r["is_current"] for r in t] == [False, False, True]
    early = history.scd2_history(_snap(spark, [r for r in rows if r[5] < d3]))
    last = _snap(spark, [r for r in rows if r[5] == d3])
    applied = history.scd2_apply(early, last)
    assert sorted(map(tuple, applied.collect()), key=str) == sorted(map(tuple, hist.collect()), key=str)
    again = history.scd2_apply(applied, last)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, applied.collect()), key=str)


def test_order_facts_with_payments_keeps_unpaid(spark):
    facts = spark.createDataFrame([("O1", "I1"), ("O1", "I2"), ("O2", "I3")], "order_id string, order_item_id string")
    for c in marts.FACT_COLUMNS:
        if c not in facts.columns:
            facts = facts.withColumn(c, F.lit(None).cast("string"))
    p = spark.createDataFrame([("P1", "O1", D(2025, 1, 1), 5.0, "x", "completed"),
                               ("P2", "O1", D(2025, 1, 2), 7.0, "x", "completed")], PAY_COLS)
    got = {r["order_item_id"]: (r["payment_count"], r["paid_amount"])
           for r in marts.order_facts_with_payments(facts, cleaning.clean_payments(p)).collect()}
    assert got == {"I1": (2, 12.0), "I2": (2, 12.0), "I3": (0, 0.0)}


def test_landing_line_rules(spark):
    # Made-up landed lines with the usual defects.
    lines = spark.createDataFrame([
        ("landing/orders/d/f.csv", 1, "order_id,customer_id,order_date,status,channel,total_amount,currency"),
        ("landing/orders/d/f.csv", 2, "O1,C1,2025-12-01,pending,web,32.65,USD\r"),
        ("landing/orders/d/f.csv", 3, "O2,C1,01/12/2025,pending,web,n/a,USD"),
        ("landing/orders/d/f.csv", 4, "O3,C1,2025-12-01 10:11:12,pending,web,64,61,USD"),
        ("landing/orders/d/f.csv", 5, ""),
        ("landing/orders/d/f.csv", 6, "O4,C1,2025-02-30,pending,web"),
        ("landing/payments/d/p.csv", 1, "payment_id,order_ref,paid_on,amount_paid,method,status"),
        ("landing/payments/d/p.csv", 2, "P1,O1,2025-12-03,abc,cash,completed")],
        "file_name string, line_no int, line string").withColumn("landed_at", F.lit(dt.datetime(2025, 12, 5)))
    parsed = {r["line_no"]: r for r in landing.parse_landing_orders(lines).collect()}
    assert set(parsed) == {2, 3, 4, 6}
    assert parsed[2]["currency"] == "USD" and parsed[2]["total_amount"] == 32.65
    assert parsed[3]["order_date"] is None and parsed[3]["total_amount"] is None
    assert parsed[4]["order_date"] == D(2025, 12, 1)
    assert parsed[6]["order_date"] is None and parsed[6]["currency"] is None
    bad = {(r["file_name"][-5:], r["line_no"]): r["reason"] for r in landing.quarantine_landing_lines(lines).collect()}
    assert bad == {("f.csv", 3): "unparsable:order_date", ("f.csv", 4): "field_count", ("f.csv", 6): "field_count",
                   ("p.csv", 2): "unparsable:amount"}
    pays = landing.parse_landing_payments(lines).collect()
    assert [(r["payment_id"], r["order_id"], r["amount"]) for r in pays] == [("P1", "O1", None)]


def test_upsert_is_idempotent_and_latest_wins(spark):
    base = cleaning.clean_orders(_orders(spark, [("O1", "C1", D(2025, 1, 1), "pending", "web", 5.0, "USD"),
                                                 ("O2", "C1", D(2025, 1, 1), "pending", "web", 5.0, "USD")]))
    lines = spark.createDataFrame([
        ("landing/orders/a.csv", 2, "O1,C1,2025-01-01,completed,web,5.0,USD", dt.datetime(2025, 2, 1)),
        ("landing/orders/b.csv", 2, "O1,C1,2025-01-01,cancelled,web,5.0,USD", dt.datetime(2025, 2, 2)),
        ("landing/orders/b.csv", 3, "O2,C1,2025-01-01,pending,web,-1,USD", dt.datetime(2025, 2, 2)),
        ("landing/orders/b.csv", 4, "O3,C1,2025-01-01,pending,web,NaN,USD", dt.datetime(2025, 2, 2))],
        "file_name string, line_no int, line string, landed_at timestamp")
    once = landing.upsert_landing_orders(base, lines)
    got = {r["order_id"]: r["status"] for r in once.collect()}
    assert got == {"O1": "cancelled"}          # O2 removed by the amount rule; 'NaN' text is not a plain number
    twice = landing.upsert_landing_orders(once, lines)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
