"""Order facts laid out for two filters: the same rows, even files, and few files for each lookup."""

from ordermill.plans import queries as q


def test_lookups_skip_most_files(spark, sf_dir):
    result = q.order_facts_two_filter_layout(spark, sf_dir)
    files = result.collect()
    facts = q.build_order_facts(spark, sf_dir)
    table = spark.read.parquet(result.inputFiles()[0].rsplit("/", 1)[0])
    assert table.exceptAll(facts).isEmpty() and facts.exceptAll(table).isEmpty()
    average = sum(f.row_count for f in files) / len(files)
    assert len(files) == 64 and max(f.row_count for f in files) <= 2 * average
    for column, first, last in (("order_date", "first_date", "last_date"), ("customer_id", "first_customer", "last_customer")):
        values = [r[0] for r in facts.select(column).dropna().distinct().collect()]
        read = sum(f[first] is not None and f[first] <= v <= f[last] for v in values for f in files)
        assert read / len(values) / len(files) <= 0.3, column


def test_any_span_from_the_daily_buyers(spark):
    from ordermill.operators import spans
    rows = [("2025-01-01", "N", "web", "a"), ("2025-01-01", "N", "web", "b"), ("2025-01-05", "N", "web", "a"), ("2025-01-09", "N", "web", "c")]
    buyers = spark.createDataFrame(rows, "order_date string, region string, channel string, customer_id string")
    buyers = buyers.withColumn("order_date", buyers.order_date.cast("date"))
    assert [tuple(r) for r in spans.buyers_between(buyers, "2025-01-01", "2025-01-08").collect()] == [("N", "web", 2)]
    found = spans.customers_over_spans(buyers, (1, 5)).orderBy("order_date").collect()
    assert [tuple(r)[3:] for r in found] == [(2, 2, 2), (1, 2, 2), (1, 2, 3)]
