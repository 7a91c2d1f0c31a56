"""Raw -> processed cleaning: typed rows, one row per key, then the table's validity rule.

The order is fixed: deduplicate **then** filter. A key whose survivor breaks the rule disappears even when another
of its rows would have passed; filtering first would give different rows.

The survivor of a key is the first row when sorted by the other columns in schema order, ascending, NULLs last
(strings by code point, NaN above every number). It is ``row_number() == 1`` over the key, which Spark plans as
a group limit before and after the shuffle: duplicates are dropped in every map task first, so a key holding a
large share of the rows (for example the NULL key) never lands whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import date_to_utc_timestamp
from ordermill.tables import CUSTOMERS, EMPLOYEES, ORDER_ITEMS, ORDERS, PAYMENTS, TableSpec


def survivors(raw: DataFrame, table: TableSpec, order_by: list[str] | None = None) -> DataFrame:
    """One row per key (all NULL keys together), the first by ``order_by`` (default: non-key columns).

    ``row_number() == 1`` over the key is planned as a group limit on both sides of the shuffle: each map task
    keeps only its first row per key before anything is exchanged, so a hot key (the NULL key, a key repeated
    many times) ships one row per task, never all its rows.
    """
    order_by = order_by or table.non_key_columns
    rest = [c for c in table.non_key_columns if c not in order_by]
    w = Window.partitionBy(table.key).orderBy(*[F.col(c).asc_nulls_last() for c in order_by + rest])
    return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*table.columns)


def to_processed_types(df: DataFrame, table: TableSpec) -> DataFrame:
    """Dates become timestamps at 00:00:00 UTC."""
    return df.withColumns({c: date_to_utc_timestamp(c) for c in table.date_columns}) if table.date_columns else df


def clean(raw: DataFrame, table: TableSpec, order_by: list[str] | None = None) -> DataFrame:
    """Typed raw rows -> processed rows: deduplicate, convert dates, then apply the validity rule."""
    out = to_processed_types(survivors(raw, table, order_by), table)
    if table.valid is not None:
        out = out.where(table.valid())
    return out


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per customer_id; no filter, no trimming."""
    return clean(raw, CUSTOMERS)


def clean_employees(raw: DataFrame) -> DataFrame:
    """One row per employee_id; no filter."""
    return clean(raw, EMPLOYEES)


def clean_orders(raw: DataFrame) -> DataFrame:
    """One row per order_id, then keep total_amount > 0 (NULL fails, NaN passes)."""
    return clean(raw, ORDERS)


def clean_order_items(raw: DataFrame) -> DataFrame:
    """One row per order_item_id; zero quantities, NaN prices and orphans are kept."""
    return clean(raw, ORDER_ITEMS)


def clean_payments(raw: DataFrame) -> DataFrame:
    """One row per payment_id, then drop NULL, 'failed' and 'cancelled' statuses (exact match)."""
    return clean(raw, PAYMENTS)


# --- the same results as DuckDB SQL, for tests -----------------------------------------------------------------------------

def _processed_sql(table: TableSpec) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in table.non_key_columns)
    cols = ", ".join(f"CAST({c} AS TIMESTAMP) AS {c}" if c in table.date_columns else c for c in table.columns)
    rule = {"orders": "total_amount > 0",
            "payments": "payment_status IS NOT NULL AND payment_status NOT IN ('failed', 'cancelled')"}.get(table.name)
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {table.key} ORDER BY {order}) AS _rn "
            f"FROM {table.raw_name}) WHERE _rn = 1" + (f" AND {rule}" if rule else ""))


PROCESSED_CUSTOMERS_SQL = _processed_sql(CUSTOMERS)
PROCESSED_EMPLOYEES_SQL = _processed_sql(EMPLOYEES)
PROCESSED_ORDERS_SQL = _processed_sql(ORDERS)
PROCESSED_ORDER_ITEMS_SQL = _processed_sql(ORDER_ITEMS)
PROCESSED_PAYMENTS_SQL = _processed_sql(PAYMENTS)

# A WITH clause naming the five processed tables p_customers, p_employees, p_orders, p_order_items, p_payments.
PROCESSED_TABLES_SQL = (
    f"WITH p_customers AS ({PROCESSED_CUSTOMERS_SQL}), p_employees AS ({PROCESSED_EMPLOYEES_SQL}), "
    f"p_orders AS ({PROCESSED_ORDERS_SQL}), p_order_items AS ({PROCESSED_ORDER_ITEMS_SQL}), "
    f"p_payments AS ({PROCESSED_PAYMENTS_SQL})")
