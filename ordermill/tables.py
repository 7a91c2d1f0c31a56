"""Declared schemas, keys and validity rules of the five raw entities.

One :class:`TableSpec` per entity drives reading, cleaning, auditing and validation, so a rule is written once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """What the daily load knows about one raw entity."""

    name: str  # processed table name, also the value of ``table_name`` in reports
    raw_name: str  # name of the raw table in the landing folder
    schema: T.StructType
    key: str
    date_columns: tuple[str, ...] = ()
    # Validity rule applied after deduplication; None keeps every survivor.
    valid: Callable[[], Column] | None = None
    rule_text: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def non_key_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.key]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split()
        dtype = {"string": T.StringType(), "date": T.DateType(), "int": T.IntegerType(),
                 "double": T.DoubleType()}[typ]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


# Payment statuses the payments load drops (exact, case-sensitive match), besides NULL.
DROPPED_PAYMENT_STATUSES = ["failed", "cancelled"]


def orders_valid() -> Column:
    # NULL fails, NaN passes (NaN sorts above every number).
    return F.coalesce(F.col("total_amount") > 0, F.lit(False))


def payments_valid() -> Column:
    status = F.col("payment_status")
    return F.coalesce(status.isNotNull() & ~status.isin(*DROPPED_PAYMENT_STATUSES), F.lit(False))


CUSTOMERS = TableSpec(
    name="customers",
    raw_name="raw_customers",
    schema=_schema("customer_id string, full_name string, email string, signup_date date, phone string, "
                   "region string"),
    key="customer_id",
    date_columns=("signup_date",),
)

EMPLOYEES = TableSpec(
    name="employees",
    raw_name="raw_employees",
    schema=_schema("employee_id string, full_name string, email string, role string, team string, "
                   "contact_number string, start_date date"),
    key="employee_id",
    date_columns=("start_date",),
)

ORDERS = TableSpec(
    name="orders",
    raw_name="raw_orders",
    schema=_schema("order_id string, customer_id string, order_date date, status string, channel string, "
                   "total_amount double, currency string"),
    key="order_id",
    date_columns=("order_date",),
    valid=orders_valid,
    rule_text="total_amount <= 0",
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    raw_name="raw_order_items",
    schema=_schema("order_item_id string, order_id string, product_id string, product_name string, "
                   "category string, quantity int, price_per_unit double, discount double"),
    key="order_item_id",
)

PAYMENTS = TableSpec(
    name="payments",
    raw_name="raw_payments",
    schema=_schema("payment_id string, order_id string, payment_date date, amount double, "
                   "payment_method string, payment_status string"),
    key="payment_id",
    date_columns=("payment_date",),
    valid=payments_valid,
    rule_text="failed or cancelled payment",
)

# Load order of the raw stage.
ALL_SPECS: tuple[TableSpec, ...] = (CUSTOMERS, EMPLOYEES, ORDERS, ORDER_ITEMS, PAYMENTS)
SPECS_BY_NAME = {s.name: s for s in ALL_SPECS}


def spec(name: str) -> TableSpec:
    """Look a spec up by processed name (``orders``) or raw name (``raw_orders``)."""
    for s in ALL_SPECS:
        if name in (s.name, s.raw_name):
            return s
    raise ValueError(f"unknown table {name!r}; expected one of {[s.name for s in ALL_SPECS]}")
