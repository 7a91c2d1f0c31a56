"""Raw CSV scans, the string-table schema check and the partitioned round trip, on files the tests write."""

import datetime as dt
import os
from ordermill.plans import queries as q
from ordermill.sources import sinks
from ordermill.sources.raw import read_raw_csv
from ordermill.sources.sinks import write_csv
from ordermill.tables import CUSTOMERS


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# A made-up customers file: swapped header names, a leading-zero phone and an unparsable date.
CUSTOMERS_CSV = (
    "customer_id,email,full_name,signup_date,phone,region\n"
    "C1,Buyer One,one@example.com,2025-01-05,0900000001,North\n"
    "C2,Buyer Two,two@example.com,05/01/2025,0900000002, North\n"
    "C3,Buyer Three,,2025-01-07 10:11:12,,\n")


def test_typed_csv_binds_by_position(spark, tmp_path):
    path = str(tmp_path / "customers_csv.csv")
    _write(path, CUSTOMERS_CSV)
    rows = {r["customer_id"]: r for r in read_raw_csv(spark, path, CUSTOMERS).collect()}
    assert rows["C1"]["full_name"] == "Buyer One"      # bound by position, whatever the header says
    assert rows["C1"]["phone"] == "0900000001"
    assert rows["C1"]["signup_date"] == dt.date(2025, 1, 5)
    assert rows["C2"]["signup_date"] is None and rows["C2"]["region"] == " North"
    assert rows["C3"]["signup_date"] == dt.date(2025, 1, 7) and rows["C3"]["phone"] is None


def test_large_csv_tables_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_ROWS_PER_CSV_FILE", 10, raising=False)
    # Made up for the test: names with a line break.
    people = spark.range(35).coalesce(1).selectExpr(
        "concat('C', id) customer_id", "concat('Buyer\\n', id) full_name", "'' email", "DATE'2025-01-05' signup_date",
        "CAST(NULL AS STRING) phone", "'North' region")
    path = str(tmp_path / "many.csv")
    write_csv(people, path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 4
    assert sorted(map(tuple, read_raw_csv(spark, path, CUSTOMERS).collect())) == sorted(map(tuple, people.collect()))


def test_csv_keeps_every_value(spark, tmp_path):
    texts = ["a\nb", "a\r\nb", "\r", "\n", " lead", "trail ", "", "  ", None, 'q"uo"te', '"', '""', "a,b", "back\\slash", '\\"', "#c",
             "0012", "NaN", "null", "é漢👩", "\t", "'"]
    rows = [(text, str(i), text, dt.date(2025, 1, 1 + i) if i % 3 else None, text, None) for i, text in enumerate(texts)]
    given = spark.createDataFrame(rows + [(None,) * 6], CUSTOMERS.schema)
    write_csv(given, str(tmp_path / "customers.csv"))
    back = read_raw_csv(spark, str(tmp_path / "customers.csv"), CUSTOMERS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, given.collect()), key=str)
