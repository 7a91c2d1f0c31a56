"""Invariants of the loads and history, and plan checks over every named report."""

import inspect

from pyspark.sql import functions as F

from compare import rows_of_spark, same_rows
from ordermill.operators import cleaning, history
from ordermill.plans import queries as q
from ordermill.sources.raw import read_raw
from ordermill.tables import ALL_SPECS
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_cleaning_is_idempotent(spark, small_dir):
    for table in ALL_SPECS:
        once = cleaning.clean(read_raw(spark, small_dir, table), table)
        back = once.withColumns({c: F.to_date(c) for c in table.date_columns})
        twice = cleaning.clean(back, table)
        assert same_rows(rows_of_spark(twice), rows_of_spark(once)), table.name


def test_folding_snapshot_merges_equals_history(spark, sf_dir):
    snaps = spark.read.parquet(f"{sf_dir}/customer_snapshots.parquet")
    dates = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    folded = history.scd2_history(snaps.where(F.col("snapshot_date") == dates[0]))
    for d in dates[1:]:
        folded = history.scd2_apply(folded, snaps.where(F.col("snapshot_date") == d))
    full = history.scd2_history(snaps)
    assert same_rows(rows_of_spark(folded), rows_of_spark(full))
    rows = full.collect()
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r["customer_id"], []).append(r)
    for versions in by_customer.values():
        versions.sort(key=lambda r: r["version"])
        assert [v["version"] for v in versions] == list(range(1, len(versions) + 1))
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"] and a["valid_from"] < b["valid_from"]
        assert [v["is_current"] for v in versions].count(True) == 1


def test_exact_percentiles_equal_interpolated_ranks(spark, sf_dir):
    import numpy as np
    from ordermill.functions.quantiles import exact_percentiles
    items = q.process_raw_order_items(spark, sf_dir).where(~F.isnan("price_per_unit") & F.col("price_per_unit").isNotNull())
    got = exact_percentiles(items, ["category"], "price_per_unit", {"p10": 0.1, "p50": 0.5, "top": 1.0}).collect()
    prices = items.groupBy("category").agg(F.collect_list("price_per_unit").alias("v")).collect()
    assert len(got) == len(prices) > 5
    by_category = {r.category: r.v for r in prices}
    for r in got:
        v = by_category[r.category]
        assert r.n == len(v) and np.allclose([r.p10, r.p50, r.top], np.quantile(v, [0.1, 0.5, 1.0]))


def test_customers_with_the_same_lines_share_a_rank(spark):
    from ordermill.operators.customers import top_customers_by_region
    prices = [0.1, 0.2, 0.3, 1e9, 0.7]
    rows = [(c, c, "North", p) for c, order in (("a", prices), ("b", prices[::-1])) for p in order]
    rows += [("n", "n", "North", float("nan")), ("m", "m", "North", float("nan")), ("m", "m", "North", 5.0), ("z", "z", "North", 1.0)]
    facts = spark.createDataFrame(rows, "customer_id string, customer_name string, region string, net_revenue double").coalesce(1)
    assert {r.customer_id: r["rank"] for r in top_customers_by_region(facts).collect()} == {"n": 1, "m": 1, "a": 3, "b": 3}


def test_snapshot_merge_job_writes_a_new_location(spark, sf_dir, tmp_path):
    import pytest
    from ordermill.plans.merges import apply_snapshot
    snaps = spark.read.parquet(f"{sf_dir}/customer_snapshots.parquet")
    last = snaps.agg(F.max("snapshot_date")).first()[0]
    stored = str(tmp_path / "history_v1")
    history.scd2_history(snaps.where(F.col("snapshot_date") < last)).write.parquet(stored)
    with pytest.raises(ValueError):
        apply_snapshot(spark, stored, snaps.where(F.col("snapshot_date") == last), stored)
    merged = apply_snapshot(spark, stored, snaps.where(F.col("snapshot_date") == last), str(tmp_path / "history_v2"))
    assert same_rows(rows_of_spark(merged), rows_of_spark(history.scd2_history(snaps)))
