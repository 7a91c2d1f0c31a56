"""Queries whose result is not fixed by one SQL statement: sketches against exact answers and their stated
bounds, clusters and frequent sets against brute force, and message tables against their required content."""

import html
import itertools
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ordermill.operators import landing
from ordermill.operators import reports
from ordermill.plans import queries as q


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_approx_unique_customers_within_bounds(spark, sf_dir):
    approx = _by(q.approx_unique_customers_daily(spark, sf_dir).collect(), "order_date", "region", "channel")
    exact = _by(q.build_daily_sales_aggregates(spark, sf_dir).collect(), "order_date", "region", "channel")
    assert set(approx) == set(exact)
    for k, row in approx.items():
        true = exact[k]["unique_customers"]
        assert row["order_count"] == exact[k]["order_count"]
        if true < 100:
            assert row["approx_customers"] == true
        else:
            assert abs(row["approx_customers"] - true) <= 0.05 * true


def _rank_ok(values, v, p, n):
    """Some 1-based rank of ``v`` lies within 0.01 n of p n, widened to the nearest whole ranks (for small n the
    band is narrower than one rank)."""
    if v not in values:
        return False
    ordered = sorted(values)
    lo = ordered.index(v) + 1
    hi = n - ordered[::-1].index(v)
    band_lo, band_hi = math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)
    return lo <= band_hi and hi >= band_lo


def test_approx_days_to_pay_quantiles_rank_error(spark, sf_dir):
    days = defaultdict(list)
    for r in reports.days_to_pay(q.process_raw_orders(spark, sf_dir), q.process_raw_payments(spark, sf_dir)).collect():
        days[r["payment_method"]].append(r["days_to_pay"])
    rows = q.approx_days_to_pay_quantiles(spark, sf_dir).collect()
    assert {r["payment_method"] for r in rows} == set(days)
    for r in rows:
        vals = days[r["payment_method"]]
        assert r["payments"] == len(vals)
        assert _rank_ok(vals, r["approx_p50"], 0.5, len(vals))
        assert _rank_ok(vals, r["approx_p90"], 0.9, len(vals))


def test_approx_order_value_quartiles_rank_error(spark, sf_dir):
    cust = {r["customer_id"]: r["region"] for r in q.process_raw_customers(spark, sf_dir).collect()
            if r["customer_id"] is not None}
    amounts = defaultdict(list)
    for r in q.process_raw_orders(spark, sf_dir).collect():
        if r["customer_id"] in cust and not math.isnan(r["total_amount"]):
            amounts[cust[r["customer_id"]]].append(r["total_amount"])
    rows = q.approx_order_value_quantiles_by_region(spark, sf_dir).collect()
    assert {r["region"] for r in rows} == set(amounts)
    for r in rows:
        vals = amounts[r["region"]]
        assert r["orders"] == len(vals)
        for col, p in (("approx_q1", 0.25), ("approx_median", 0.5), ("approx_q3", 0.75)):
            assert _rank_ok(vals, r[col], p, len(vals))


def test_approx_top_products_bounds(spark, sf_dir):
    items = q.process_raw_order_items(spark, sf_dir).collect()
    total = len(items)
    true = Counter(r["product_id"] for r in items)
    got = {r["product_id"]: r["est_lines"] for r in q.approx_top_products(spark, sf_dir).collect()}
    for pid, n in true.items():
        if n >= 0.01 * total:
            assert pid in got
        if n < 0.009 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - true[pid]) <= 0.001 * total


def _union_find_clusters(customers):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_contact = defaultdict(list)
    for c in customers:
        cid = c["customer_id"]
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        email = (c["email"] or "").strip().lower()
        if email:
            by_contact["e:" + email].append(cid)
        digits = "".join(ch for ch in (c["phone"] or "") if ch.isdigit())
        if len(digits) >= 8:
            by_contact["p:" + digits].append(cid)
    for ids in by_contact.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


def test_identity_clusters_match_union_find(spark, sf_dir):
    expected = _union_find_clusters(q.process_raw_customers(spark, sf_dir).collect())
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in q.customer_identity_clusters(spark, sf_dir).collect()}
    assert got == expected


def test_frequent_product_sets_match_brute_force(spark, sf_dir):
    baskets = defaultdict(set)
    for r in q.process_raw_order_items(spark, sf_dir).collect():
        if r["order_id"] is not None and r["product_id"] is not None:
            baskets[r["order_id"]].add(r["product_id"])
    n = len(baskets)
    need = 0.01 * n
    expected = {}
    level = {frozenset([p]) for b in baskets.values() for p in b}
    size = 1
    while level:
        counts = Counter()
        for b in baskets.values():
            for cand in level:
                if cand <= b:
                    counts[cand] += 1
        frequent = {s: c for s, c in counts.items() if c >= need}
        expected.update(frequent)
        size += 1
        items = sorted({p for s in frequent for p in s})
        level = {frozenset(c) for c in itertools.combinations(items, size)
                 if all(frozenset(sub) in frequent for sub in itertools.combinations(c, size - 1))}
    got = {frozenset(r["items"]): r for r in q.frequent_product_sets(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    for s, r in got.items():
        assert r["support"] == expected[s] and r["size"] == len(s) and r["items"] == sorted(s)
        assert abs(r["support_share"] - expected[s] / n) < 1e-12


def test_send_payment_reminders_content(spark, sf_dir):
    alerts = q.payment_alerts(spark, sf_dir).collect()
    sent = {r["order_id"] for r in spark.read.parquet(f"{sf_dir}/sent_reminders.parquet").collect()}
    expected = Counter(r["order_id"] for r in alerts if r["order_id"] not in sent)
    out = q.send_payment_reminders(spark, sf_dir).collect()
    assert Counter(r["order_id"] for r in out) == expected
    by_order = {r["order_id"]: r for r in alerts}
    for r in out:
        a = by_order[r["order_id"]]
        assert r["recipient"] == a["email"]
        assert r["order_id"] in r["subject"]
        body = r["body"]
        assert html.escape(a["full_name"] or "", quote=True) in body
        assert a["order_date"].strftime("%Y-%m-%d") in body
        assert f"{a['total_amount']:.2f}" in body
        assert html.escape(a["currency"] or "") in body
        assert f"{q.PAY_URL}/{r['order_id']}" in body


def test_run_notices_one_per_attempt_and_recipient(spark, sf_dir):
    log = {r["run_id"]: r for r in spark.read.parquet(f"{sf_dir}/run_log.parquet").collect()}
    finished = {k: v for k, v in log.items() if v["status"] in ("failed", "success")}
    recipients = {r["email"] for r in q.notification_recipients(spark, sf_dir).collect()}
    out = q.run_notices(spark, sf_dir).collect()
    assert Counter((r["run_id"], r["recipient"]) for r in out) == Counter(
        {(k, e): 1 for k in finished for e in recipients})
    for r in out:
        run = finished[r["run_id"]]
        word = "failed" if run["status"] == "failed" else "succeeded"
        assert word in r["subject"] and run["stage"] in r["subject"] and run["table_name"] in r["subject"]
        detail = run["error_message"] if run["status"] == "failed" else run["output_path"]
        assert html.escape(detail or "", quote=True) in r["body"]
        assert run["finished_at"].strftime("%Y-%m-%d %H:%M:%S") in r["body"]


def test_repaired_landing_lines(spark):
    # made up for this test: landed order lines with day-first dates, decimal commas and other faults
    lines = ["order_id,customer_id,order_date,status,channel,total_amount,currency",
             "O1,C1,2025-12-01,paid,web,64.61,EUR",
             "O2,C1,2025-12-01,paid,web,64,61,EUR\r",
             "O3,C1,31/12/2025,paid,web,7,EUR",
             "O4,C1,31/12/2025,paid,,64,6,EUR",
             "O5,C1,31/02/2025,paid,web,7,EUR",
             "O6,C1,2025-12-01,paid,web,n/a,EUR",
             "O7,C1,2025-12-01,paid",
             "O8,C1,2025-12-01,paid,web,64,617,EUR"]
    rows = [("landing/orders/a.csv", i, line) for i, line in enumerate(lines, 1)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string").withColumn("landed_at", F.current_timestamp())
    got = {r.line_no: (r.reason, r.repaired_line) for r in landing.repair_landing_lines(df).collect()}
    assert got == {
        3: ("field_count", "O2,C1,2025-12-01,paid,web,64.61,EUR"),
        4: ("unparsable:order_date", "O3,C1,2025-12-31,paid,web,7,EUR"),
        5: ("field_count", "O4,C1,2025-12-31,paid,,64.6,EUR"),
        6: ("unparsable:order_date", None),
        7: ("unparsable:total_amount", None),
        8: ("field_count", None),
        9: ("field_count", None)}
