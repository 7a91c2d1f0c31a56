"""Late-landing CSV files, stored one row per physical line: parsing, schema checks, quarantine, redelivery
detection and merging into the processed tables.

A line is parsed with column expressions only (``split``, ``element_at``, anchored regular expressions), so the
work stays in whole-stage codegen and scales with the number of lines, never with the size of one file.
Fields bind by position to the declared schema whatever the header says; an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.dates import date_to_utc_timestamp, utc_date
from ordermill.functions.ordering import nulls_last_key
from ordermill.operators.cleaning import PROCESSED_TABLES_SQL
from ordermill.tables import ORDERS, PAYMENTS, TableSpec

# Folder prefix of each kind of landed file, and the declared schema its lines follow.
KIND_FOLDERS = {"orders": "landing/orders/", "payments": "landing/payments/"}
KIND_SPECS = {"orders": ORDERS, "payments": PAYMENTS}

# A date field: yyyy-MM-dd, optionally followed by a space and a time of day.
DATE_FIELD_PATTERN = r"^(\d{4}-\d{2}-\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
# A number field: plain decimal digits with an optional sign and '.' as the separator.
NUMBER_FIELD_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

TYPE_NAMES = {T.StringType(): "string", T.DateType(): "date", T.IntegerType(): "int", T.DoubleType(): "double"}


def _kind(file_name: Column) -> Column:
    out = F.lit(None).cast("string")
    for kind, folder in KIND_FOLDERS.items():
        out = F.when(file_name.contains(folder), F.lit(kind)).otherwise(out)
    return out


def _clean_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_lines(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Adds ``kind``, ``text`` (line without trailing CR), ``fields`` and ``is_header``; drops empty lines.

    ``kind`` restricts to one folder kind ('orders' or 'payments').
    """
    out = lines.withColumn("kind", _kind(F.col("file_name")))
    if kind is not None:
        out = out.where(F.col("kind") == kind)
    else:
        out = out.where(F.col("kind").isNotNull())
    out = out.withColumn("text", _clean_text(F.col("line")))
    out = out.where((F.col("line_no") == 1) | (F.col("text") != ""))
    return out.withColumns({"fields": F.split(F.col("text"), ",", -1), "is_header": F.col("line_no") == 1})


def _field(i: int) -> Column:
    """Field at 0-based position ``i``; NULL when missing or empty."""
    f = F.when(F.size("fields") > i, F.element_at("fields", i + 1))
    return F.when(f != "", f)


def field_parses(value: Column, dtype: T.DataType) -> Column:
    """True when a non-empty field parses as ``dtype`` (strings always do)."""
    if dtype == T.DateType():
        return value.rlike(DATE_FIELD_PATTERN) & parse_date(value).isNotNull()
    if dtype in (T.DoubleType(), T.IntegerType()):
        return value.rlike(NUMBER_FIELD_PATTERN)
    return F.lit(True)


def parse_date(value: Column) -> Column:
    head = F.regexp_extract(value, DATE_FIELD_PATTERN, 1)
    return F.when(value.rlike(DATE_FIELD_PATTERN), F.to_date(F.try_to_timestamp(head, F.lit("yyyy-MM-dd"))))


def parse_field(value: Column, dtype: T.DataType) -> Column:
    if dtype == T.DateType():
        return parse_date(value)
    if dtype in (T.DoubleType(), T.IntegerType()):
        return F.when(value.rlike(NUMBER_FIELD_PATTERN), value.try_cast(dtype))
    return value


def parse_records(lines: DataFrame, kind: str) -> DataFrame:
    """Typed records of one kind of landed file: one row per data line, fields bound by position."""
    table = KIND_SPECS[kind]
    data = split_lines(lines, kind).where(~F.col("is_header"))
    typed = [parse_field(_field(i), f.dataType).alias(f.name) for i, f in enumerate(table.schema.fields)]
    return data.select("file_name", "line_no", "landed_at", *typed)


def parse_landing_orders(lines: DataFrame) -> DataFrame:
    """Typed order records of landed order files (fields by position, header skipped)."""
    return parse_records(lines, "orders")


def parse_landing_payments(lines: DataFrame) -> DataFrame:
    """Typed payment records of landed payment files (fields by position, whatever the header says)."""
    return parse_records(lines, "payments")


def _type_name(dtype: T.DataType) -> str:
    return TYPE_NAMES[dtype]


def check_schema(lines: DataFrame) -> DataFrame:
    """Per landed file and declared column: the header's name there, missing fields and unparsable values."""
    frames = []
    for kind, table in KIND_SPECS.items():
        rows = split_lines(lines, kind)
        n = len(table.schema.fields)
        per_file = rows.groupBy("file_name").agg(
            *[F.max(F.when(F.col("is_header"), _field_raw(i))).alias(f"h{i}") for i in range(n)],
            *[F.count_if(~F.col("is_header") & (F.size("fields") <= i)).alias(f"m{i}") for i in range(n)],
            *[F.count_if(~F.col("is_header") & _field(i).isNotNull()
                         & ~field_parses(_field(i), f.dataType)).alias(f"u{i}")
              for i, f in enumerate(table.schema.fields)])
        stack = F.stack(F.lit(n), *[x for i, f in enumerate(table.schema.fields)
                                    for x in (F.lit(i + 1), F.lit(f.name), F.lit(_type_name(f.dataType)),
                                              F.col(f"h{i}"), F.col(f"m{i}"), F.col(f"u{i}"))])
        frames.append(per_file.select("file_name", stack.alias(
            "position", "declared_name", "declared_type", "header_name", "missing_fields", "unparsable_values")))
    out = frames[0].unionByName(frames[1])
    return out.select("file_name", F.col("position").cast("int"), "declared_name", "declared_type", "header_name",
                      F.col("missing_fields").cast("long"), F.col("unparsable_values").cast("long"))


def _field_raw(i: int) -> Column:
    """Header field at position ``i`` as written (empty stays empty); NULL when the header is shorter."""
    return F.when(F.size("fields") > i, F.element_at("fields", i + 1))


def bad_line_reason(table: TableSpec) -> Column:
    """'field_count', 'unparsable:<first column>' or NULL for a data line of ``table``'s kind."""
    n = len(table.schema.fields)
    reason = F.lit(None).cast("string")
    for i in reversed(range(n)):
        f = table.schema.fields[i]
        if f.dataType == T.StringType():
            continue
        value = _field(i)
        reason = F.when(value.isNotNull() & ~field_parses(value, f.dataType),
                        F.lit(f"unparsable:{f.name}")).otherwise(reason)
    return F.when(F.size("fields") != n, F.lit("field_count")).otherwise(reason)


def quarantine_landing_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit their file's schema, with the first reason and the line text unchanged."""
    frames = []
    for kind, table in KIND_SPECS.items():
        rows = split_lines(lines, kind).where(~F.col("is_header"))
        frames.append(rows.select("file_name", "line_no", "line", "landed_at",
                                  bad_line_reason(table).alias("reason")).where(F.col("reason").isNotNull()))
    return frames[0].unionByName(frames[1])


def repair_landing_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines with ``repaired_line``: their text after two repairs, NULL if it would still be bad.

    An amount split by a decimal comma (one field too many, digits followed by one or two digits) is joined with a point,
    and a valid dd/MM/yyyy date is rewritten as yyyy-MM-dd. Everything else stays as it is.
    """
    frames = []
    for kind, table in KIND_SPECS.items():
        n = len(table.schema.fields)
        amount = next(i for i, f in enumerate(table.schema.fields) if f.dataType == T.DoubleType())
        day = next(i for i, f in enumerate(table.schema.fields) if f.dataType == T.DateType())
        rows = split_lines(lines, kind).where(~F.col("is_header")).withColumn("reason", bad_line_reason(table))
        whole, cents = F.get("fields", F.lit(amount)), F.get("fields", F.lit(amount + 1))
        split_amount = (F.size("fields") == n + 1) & whole.rlike("^[0-9]+$") & cents.rlike("^[0-9]{1,2}$")
        joined = F.concat(F.slice("fields", 1, amount), F.array(F.concat_ws(".", whole, cents)),
                          F.slice("fields", amount + 3, n))
        rows = rows.where(F.col("reason").isNotNull()).withColumn(
            "fields", F.when(split_amount, joined).otherwise(F.col("fields")))
        date = F.get("fields", F.lit(day))
        iso = F.when(date.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.to_date(F.try_to_timestamp(date, F.lit("dd/MM/yyyy"))))
        dated = F.transform("fields", lambda f, i: F.when(i == day, F.date_format(iso, "yyyy-MM-dd")).otherwise(f))
        rows = rows.withColumn("fields", F.when(iso.isNotNull(), dated).otherwise(F.col("fields")))
        frames.append(rows.select("file_name", "line_no", "reason", F.when(
            bad_line_reason(table).isNull(), F.array_join("fields", ",")).alias("repaired_line")))
    return frames[0].unionByName(frames[1])


def landing_file_latency(lines: DataFrame) -> DataFrame:
    """Hours from the newest business date of every landed file to its landing; NULL for a file without a valid date."""
    newest = None
    for kind, table in KIND_SPECS.items():
        dates = parse_records(lines, kind).select("file_name", F.col(table.date_columns[0]).alias("date"))
        newest = dates if newest is None else newest.unionByName(dates)
    newest = newest.groupBy("file_name").agg(F.max("date").alias("newest_date"))
    files = lines.where(_kind(F.col("file_name")).isNotNull()).groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    hours = (F.unix_micros("landed_at") / 3_600_000_000) - F.unix_date("newest_date") * 24
    return files.join(newest, "file_name", "left").select("file_name", "landed_at", "newest_date", hours.alias("latency_hours"))


def redelivered_landing_files(lines: DataFrame) -> DataFrame:
    """Files whose every line repeats an earlier delivered file of the same kind, with that original.

    Files are grouped by a position-sensitive 128-bit fingerprint (line count and two sums of independent
    hashes of ``(line_no, line)``); each copy is then checked line by line against its group's original with a
    join on ``line_no``, so equality is exact and no file is ever gathered into one row.
    """
    files = lines.withColumn("kind", _kind(F.col("file_name"))).where(F.col("kind").isNotNull())
    prints = files.groupBy("kind", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("max_line"),
        F.min("landed_at").alias("landed_at"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("line_no", "line").cast("decimal(38,0)")).alias("h2"))
    group_keys = ["kind", "n_lines", "max_line", "h1", "h2"]
    originals = prints.groupBy(*group_keys).agg(
        F.min(F.struct("landed_at", "file_name")).alias("_o"))
    candidates = (prints.join(originals, group_keys, "inner")
                  .where(F.col("file_name") != F.col("_o.file_name"))
                  .select("file_name", "landed_at", "n_lines",
                          F.col("_o.file_name").alias("original_file_name"),
                          F.col("_o.landed_at").alias("original_landed_at")))
    copy_lines = lines.select(F.col("file_name"), "line_no", "line").join(
        candidates.select("file_name", "original_file_name"), "file_name", "inner")
    orig_lines = lines.select(F.col("file_name").alias("original_file_name"), "line_no",
                              F.col("line").alias("orig_line"))
    same = (copy_lines.join(orig_lines, ["original_file_name", "line_no"], "inner")
            .where(F.col("line") == F.col("orig_line"))
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("_same")))
    return (candidates.join(same, "file_name", "inner").where(F.col("_same") == F.col("n_lines"))
            .select("file_name", "landed_at", "original_file_name", "original_landed_at"))


def latest_records(records: DataFrame, key: str) -> DataFrame:
    """Per non-NULL key, the record landed last (by landed_at, then file_name, then line_no).

    A grouped ``max`` over a struct: combined map-side, so a key landed many times never lands whole in one task.
    """
    fields = [c for c in records.columns if c not in (key,)]
    order = ["landed_at", "file_name", "line_no"]
    rest = [c for c in fields if c not in order]
    latest = (records.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max(F.struct(*order, *rest)).alias("_r")))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in order + rest])


def upsert(processed: DataFrame, records: DataFrame, table: TableSpec) -> DataFrame:
    """Merge landed records into a processed table: the latest landed version of a key replaces the stored row,
    new keys are added, and a latest version that breaks the table's rule removes the key. Idempotent."""
    latest = latest_records(records, table.key)
    incoming = to_processed(latest, table)
    kept = processed.join(latest.select(table.key), table.key, "left_anti")
    if table.valid is not None:
        incoming = incoming.where(table.valid())
    return kept.unionByName(incoming.select(*table.columns))


def to_processed(records: DataFrame, table: TableSpec) -> DataFrame:
    """Typed landing records -> processed row shape (dates to timestamps at 00:00:00 UTC)."""
    out = records.select(*table.columns)
    return out.withColumns({c: date_to_utc_timestamp(c) for c in table.date_columns})


def upsert_landing_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Processed orders merged with the records parsed from landed order files."""
    return upsert(orders, parse_landing_orders(lines), ORDERS)


def upsert_landing_payments(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Processed payments merged with the records parsed from landed payment files."""
    return upsert(payments, parse_landing_payments(lines), PAYMENTS)


def late_landing_orders(records: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Landed order records whose landing (UTC date) is more than ``max_lag_days`` after their order date."""
    lag = F.datediff(utc_date("landed_at"), F.col("order_date"))
    return (records.where(F.col("order_date").isNotNull()).withColumn("lag_days", lag.cast("int"))
            .where(F.col("lag_days") > max_lag_days)
            .select("file_name", "line_no", "order_id", "order_date", "landed_at", "lag_days"))


def _changed_keys(before: DataFrame, after: DataFrame, table: TableSpec, touched: DataFrame) -> DataFrame:
    """Rows of keys in ``touched`` whose row differs, appears or disappears between two table states.

    Returns (key, before row struct, after row struct). Only touched keys are compared, so the cost follows the
    landed volume, not the table size.
    """
    cols = table.non_key_columns
    b = before.join(touched, table.key, "left_semi").select(table.key, nulls_last_key(cols).alias("_b"))
    a = after.join(touched, table.key, "left_semi").select(table.key, nulls_last_key(cols).alias("_a"))
    both = b.join(a, table.key, "full_outer")
    return both.where(~F.col("_b").eqNullSafe(F.col("_a")))


def changed_order_values(before: DataFrame, after: DataFrame, records: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` (NULL one of them) that an order of ``records`` had before or has after the merge, if its row
    changed."""
    touched = records.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    changes = _changed_keys(before, after, ORDERS, touched)
    value = f"kv{ORDERS.non_key_columns.index(column)}"
    old, new = (changes.where(F.col(side).isNotNull()).select(F.col(f"{side}.{value}").alias(column)) for side in ("_b", "_a"))
    return old.unionByName(new).distinct()


def changed_order_dates(before: DataFrame, after: DataFrame, records: DataFrame) -> DataFrame:
    """Order dates (NULL one of them) that an order of ``records`` had before or has after the merge, if its row changed."""
    times = changed_order_values(before, after, records, "order_date")
    return times.select(utc_date("order_date").alias("order_date")).distinct()


def dates_to_rebuild(orders_before: DataFrame, orders_after: DataFrame, payments_before: DataFrame,
                     payments_after: DataFrame, order_records: DataFrame, payment_records: DataFrame) -> DataFrame:
    """Calendar order dates whose daily-sales rows can change when the given landing records are merged.

    ``*_before`` and ``*_after`` are the processed tables merged without and with the records. A date is listed
    when it is the order date (before or after) of an order whose row changes, appears or disappears, or of an
    order one of whose payments does.
    """
    touched_orders = order_records.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    touched_pays = payment_records.where(F.col("payment_id").isNotNull()).select("payment_id").distinct()
    order_changes = _changed_keys(orders_before, orders_after, ORDERS, touched_orders).select("order_id")
    pay_changes = _changed_keys(payments_before, payments_after, PAYMENTS, touched_pays)
    pay_orders = pay_changes.select(F.explode(F.array(
        F.col("_b.kv0"), F.col("_a.kv0"))).alias("order_id"))  # kv0 is order_id, the first non-key column
    affected = order_changes.unionByName(pay_orders).where(F.col("order_id").isNotNull()).distinct()
    dates_b = orders_before.join(affected, "order_id", "left_semi").select(utc_date("order_date").alias("order_date"))
    dates_a = orders_after.join(affected, "order_id", "left_semi").select(utc_date("order_date").alias("order_date"))
    return dates_b.unionByName(dates_a).where(F.col("order_date").isNotNull()).distinct()


# --- the same results as DuckDB SQL, for tests ---------------------------------------------------------------------------

def _parse_sql(kind: str) -> str:
    table = KIND_SPECS[kind]
    cols = []
    for i, f in enumerate(table.schema.fields):
        v = f"nullif(f[{i + 1}], '')"
        if f.dataType == T.DateType():
            cols.append(f"CASE WHEN regexp_matches({v}, '{DATE_FIELD_PATTERN}') THEN CAST(try_strptime("
                        f"regexp_extract({v}, '{DATE_FIELD_PATTERN}', 1), '%Y-%m-%d') AS DATE) END AS {f.name}")
        elif f.dataType == T.DoubleType():
            cols.append(f"CASE WHEN regexp_matches({v}, '{NUMBER_FIELD_PATTERN}') THEN TRY_CAST({v} AS DOUBLE) END "
                        f"AS {f.name}")
        else:
            cols.append(f"{v} AS {f.name}")
    return (f"SELECT file_name, line_no, landed_at, {', '.join(cols)} FROM (SELECT *, string_split(text, ',') AS f "
            f"FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM landing_lines "
            f"WHERE contains(file_name, '{KIND_FOLDERS[kind]}')) WHERE line_no > 1 AND text <> '')")


PARSE_LANDING_ORDERS_SQL = _parse_sql("orders")
PARSE_LANDING_PAYMENTS_SQL = _parse_sql("payments")

REDELIVERED_LANDING_FILES_SQL = """
WITH f AS (
  SELECT file_name, CASE WHEN contains(file_name, 'landing/orders/') THEN 'orders' ELSE 'payments' END AS kind,
         min(landed_at) AS landed_at, count(*) AS n,
         string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(1) ORDER BY line_no) AS body
  FROM landing_lines
  WHERE contains(file_name, 'landing/orders/') OR contains(file_name, 'landing/payments/')
  GROUP BY file_name),
g AS (
  SELECT *, first_value(file_name) OVER w AS ofn, first_value(landed_at) OVER w AS ola
  FROM f WINDOW w AS (PARTITION BY kind, n, body ORDER BY landed_at, file_name))
SELECT file_name, landed_at, ofn AS original_file_name, ola AS original_landed_at FROM g WHERE file_name <> ofn"""

LATE_LANDING_ORDERS_SQL = f"""
SELECT file_name, line_no, order_id, order_date, landed_at,
       date_diff('day', order_date, CAST(landed_at AS DATE)) AS lag_days
FROM ({PARSE_LANDING_ORDERS_SQL})
WHERE order_date IS NOT NULL AND date_diff('day', order_date, CAST(landed_at AS DATE)) > 3"""


def latest_cte_sql(kind: str, name: str, landed_filter: str) -> str:
    key = KIND_SPECS[kind].key
    parse = _parse_sql(kind)
    return (f"{name} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC, "
            f"file_name DESC, line_no DESC) AS _rn FROM ({parse}) WHERE {key} IS NOT NULL AND {landed_filter}) "
            f"WHERE _rn = 1)")


def merged_sql(kind: str, latest_name: str) -> str:
    table = KIND_SPECS[kind]
    key = table.key
    rule = {"orders": "total_amount > 0",
            "payments": "payment_status IS NOT NULL AND payment_status NOT IN ('failed', 'cancelled')"}[kind]
    out_cols = ", ".join(f"CAST({c} AS TIMESTAMP) AS {c}" if c in table.date_columns else c for c in table.columns)
    return (f"SELECT {', '.join(table.columns)} FROM p_{table.name} WHERE {key} IS NULL OR {key} NOT IN "
            f"(SELECT {key} FROM {latest_name}) UNION ALL SELECT {out_cols} FROM {latest_name} WHERE {rule}")


UPSERT_LANDING_ORDERS_SQL = (PROCESSED_TABLES_SQL + ", " + latest_cte_sql("orders", "lo", "true")
                             + "\n" + merged_sql("orders", "lo"))
UPSERT_LANDING_PAYMENTS_SQL = (PROCESSED_TABLES_SQL + ", " + latest_cte_sql("payments", "lp", "true")
                               + "\n" + merged_sql("payments", "lp"))

# Merged tables before (records landed before 2025-12-15 UTC) and after (all records) a refresh.
_SINCE = "TIMESTAMPTZ '2025-12-15 00:00:00+00'"
MERGED_BEFORE_AND_AFTER_CTE_SQL = (
    PROCESSED_TABLES_SQL + ", "
    + latest_cte_sql("orders", "lo_b", f"landed_at < {_SINCE}") + ", "
    + latest_cte_sql("orders", "lo_a", "true") + ", "
    + latest_cte_sql("payments", "lp_b", f"landed_at < {_SINCE}") + ", "
    + latest_cte_sql("payments", "lp_a", "true") + ", "
    + f"ob AS ({merged_sql('orders', 'lo_b')}), oa AS ({merged_sql('orders', 'lo_a')}), "
    + f"pb AS ({merged_sql('payments', 'lp_b')}), pa AS ({merged_sql('payments', 'lp_a')})")

DATES_TO_REBUILD_SQL = MERGED_BEFORE_AND_AFTER_CTE_SQL + f""",
t_o AS (SELECT DISTINCT order_id FROM ({_parse_sql("orders")}) WHERE landed_at >= {_SINCE} AND order_id IS NOT NULL),
t_p AS (SELECT DISTINCT payment_id FROM ({_parse_sql("payments")})
        WHERE landed_at >= {_SINCE} AND payment_id IS NOT NULL),
co AS (SELECT coalesce(b.order_id, a.order_id) AS order_id
       FROM (SELECT * FROM ob WHERE order_id IN (SELECT order_id FROM t_o)) b
       FULL JOIN (SELECT * FROM oa WHERE order_id IN (SELECT order_id FROM t_o)) a ON b.order_id = a.order_id
       WHERE b.order_id IS NULL OR a.order_id IS NULL OR b.customer_id IS DISTINCT FROM a.customer_id
          OR b.order_date IS DISTINCT FROM a.order_date OR b.status IS DISTINCT FROM a.status
          OR b.channel IS DISTINCT FROM a.channel OR b.total_amount IS DISTINCT FROM a.total_amount
          OR b.currency IS DISTINCT FROM a.currency),
cp AS (SELECT b.order_id AS bo, a.order_id AS ao
       FROM (SELECT * FROM pb WHERE payment_id IN (SELECT payment_id FROM t_p)) b
       FULL JOIN (SELECT * FROM pa WHERE payment_id IN (SELECT payment_id FROM t_p)) a ON b.payment_id = a.payment_id
       WHERE b.payment_id IS NULL OR a.payment_id IS NULL OR b.order_id IS DISTINCT FROM a.order_id
          OR b.payment_date IS DISTINCT FROM a.payment_date OR b.amount IS DISTINCT FROM a.amount
          OR b.payment_method IS DISTINCT FROM a.payment_method OR b.payment_status IS DISTINCT FROM a.payment_status),
ids AS (SELECT order_id FROM co UNION SELECT bo FROM cp UNION SELECT ao FROM cp)
SELECT DISTINCT CAST(order_date AS DATE) AS order_date FROM (
  SELECT order_date FROM ob WHERE order_id IN (SELECT order_id FROM ids WHERE order_id IS NOT NULL)
  UNION ALL SELECT order_date FROM oa WHERE order_id IN (SELECT order_id FROM ids WHERE order_id IS NOT NULL))
WHERE order_date IS NOT NULL"""

REFRESH_DAILY_SALES_PARTITIONS_SQL = MERGED_BEFORE_AND_AFTER_CTE_SQL + """,
j AS (
  SELECT CAST(o.order_date AS DATE) AS order_date, c.region, o.channel, o.order_id, o.customer_id, o.total_amount,
         p.payment_method
  FROM oa o JOIN p_customers c ON o.customer_id = c.customer_id JOIN pa p ON o.order_id = p.order_id),
m AS (SELECT order_date, region, channel, sum(total_amount) AS total_sales, count(DISTINCT order_id) AS order_count,
             count(DISTINCT customer_id) AS unique_customers FROM j GROUP BY ALL),
pm AS (SELECT order_date, region, channel, payment_method,
              rank() OVER (PARTITION BY order_date, region, channel ORDER BY count(*) DESC) AS rk
       FROM j GROUP BY order_date, region, channel, payment_method)
SELECT m.order_date, m.region, m.channel, m.total_sales, m.order_count, m.unique_customers,
       pm.payment_method AS most_used_payment_method
FROM m JOIN pm ON m.order_date = pm.order_date AND m.region = pm.region AND m.channel = pm.channel
WHERE pm.rk = 1"""


def _bad_field_sql(f: str, dtype: T.DataType) -> str:
    if dtype == T.DateType():
        return (f"(NOT regexp_matches({f}, '{DATE_FIELD_PATTERN}') OR try_strptime(regexp_extract({f}, "
                f"'{DATE_FIELD_PATTERN}', 1), '%Y-%m-%d') IS NULL)")
    return f"NOT regexp_matches({f}, '{NUMBER_FIELD_PATTERN}')"


def _lines_sql(kind: str) -> str:
    return (f"(SELECT *, string_split(text, ',') AS f FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text "
            f"FROM landing_lines WHERE contains(file_name, '{KIND_FOLDERS[kind]}')) WHERE line_no = 1 OR text <> '')")


def _quarantine_sql(kind: str) -> str:
    table = KIND_SPECS[kind]
    n = len(table.schema.fields)
    whens = [f"WHEN len(f) <> {n} THEN 'field_count'"]
    for i, fld in enumerate(table.schema.fields):
        if fld.dataType != T.StringType():
            v = f"nullif(f[{i + 1}], '')"
            whens.append(f"WHEN {v} IS NOT NULL AND {_bad_field_sql(v, fld.dataType)} THEN 'unparsable:{fld.name}'")
    return (f"SELECT file_name, line_no, line, landed_at, CASE {' '.join(whens)} END AS reason "
            f"FROM {_lines_sql(kind)} WHERE line_no > 1")


QUARANTINE_LANDING_LINES_SQL = ("SELECT * FROM (" + _quarantine_sql("orders") + " UNION ALL "
                                + _quarantine_sql("payments") + ") WHERE reason IS NOT NULL")


LANDING_FILE_LATENCY_SQL = f"""
WITH d AS (SELECT file_name, max(d) AS newest_date FROM (
             SELECT file_name, order_date AS d FROM ({PARSE_LANDING_ORDERS_SQL})
             UNION ALL SELECT file_name, payment_date FROM ({PARSE_LANDING_PAYMENTS_SQL})) GROUP BY file_name),
f AS (SELECT file_name, max(landed_at) AS landed_at FROM landing_lines
      WHERE contains(file_name, 'landing/orders/') OR contains(file_name, 'landing/payments/') GROUP BY file_name)
SELECT f.file_name, f.landed_at, d.newest_date,
       epoch_us(f.landed_at) / 3.6e9 - date_diff('day', DATE '1970-01-01', d.newest_date) * 24 AS latency_hours
FROM f LEFT JOIN d ON f.file_name = d.file_name"""


def _check_schema_sql(kind: str) -> str:
    table = KIND_SPECS[kind]
    parts = []
    for i, fld in enumerate(table.schema.fields):
        v = f"nullif(f[{i + 1}], '')"
        bad = "false" if fld.dataType == T.StringType() else f"{v} IS NOT NULL AND {_bad_field_sql(v, fld.dataType)}"
        parts.append(
            f"SELECT file_name, {i + 1} AS position, '{fld.name}' AS declared_name, "
            f"'{TYPE_NAMES[fld.dataType]}' AS declared_type, "
            f"max(CASE WHEN line_no = 1 AND len(f) > {i} THEN f[{i + 1}] END) AS header_name, "
            f"count(*) FILTER (WHERE line_no > 1 AND len(f) <= {i}) AS missing_fields, "
            f"count(*) FILTER (WHERE line_no > 1 AND {bad}) AS unparsable_values "
            f"FROM {_lines_sql(kind)} GROUP BY file_name")
    return " UNION ALL ".join(parts)


CHECK_SCHEMA_SQL = _check_schema_sql("orders") + " UNION ALL " + _check_schema_sql("payments")
