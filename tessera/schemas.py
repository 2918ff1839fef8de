"""Table definitions of the five shop tables and of the audit log.

Each table is described once, as data: its raw tab name, its audit name, its
key, and per column the kind of value (text, date, int, decimal, flag), the
Spark type and the width limit that the bronze load enforces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT, DATE, INT, DECIMAL, FLAG = "text", "date", "int", "decimal", "flag"

# Width limits in characters (after trimming) that stop the bronze load.
KEY_WIDTH = 16
NAME_WIDTH = 50
EMAIL_WIDTH = 100
PRODUCT_NAME_WIDTH = 150


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    dtype: T.DataType
    width: int | None = None

    @property
    def field(self) -> T.StructField:
        return T.StructField(self.name, self.dtype, True)


@dataclass(frozen=True)
class Table:
    name: str  # name used in the audit log and in reports
    tab: str  # name of the raw tab
    key: str
    columns: tuple[Column, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([c.field for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def text_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.kind == TEXT]


def _text(name: str, width: int | None) -> Column:
    return Column(name, TEXT, T.StringType(), width)


MONEY = T.DecimalType(18, 2)

CUSTOMERS = Table(
    "customers",
    "shop_customers",
    "customer_id",
    (
        _text("customer_id", KEY_WIDTH),
        _text("first_name", NAME_WIDTH),
        _text("last_name", NAME_WIDTH),
        _text("email", EMAIL_WIDTH),
        _text("city", NAME_WIDTH),
        Column("signup_date", DATE, T.DateType()),
        Column("age", INT, T.IntegerType()),
        Column("customer_satisfaction_score", INT, T.IntegerType()),
        Column("loyalty_points", INT, T.IntegerType()),
    ),
)

PRODUCTS = Table(
    "products",
    "shop_products",
    "product_id",
    (
        _text("product_id", KEY_WIDTH),
        _text("name", PRODUCT_NAME_WIDTH),
        _text("category", NAME_WIDTH),
        Column("price", DECIMAL, MONEY),
        Column("stock", INT, T.IntegerType()),
        Column("rating", DECIMAL, T.DecimalType(2, 1)),
        Column("discount_percent", DECIMAL, T.DecimalType(5, 2)),
        Column("return_rate", DECIMAL, T.DecimalType(5, 2)),
        _text("brand", NAME_WIDTH),
    ),
)

ORDERS = Table(
    "orders",
    "shop_orders",
    "order_id",
    (
        _text("order_id", KEY_WIDTH),
        _text("customer_id", KEY_WIDTH),
        _text("product_id", KEY_WIDTH),
        Column("order_date", DATE, T.DateType()),
        Column("total_amount", DECIMAL, MONEY),
        _text("payment_type", NAME_WIDTH),
        _text("order_status", NAME_WIDTH),
        Column("repeat_customer", FLAG, T.BooleanType()),
        Column("cancellation_flag", FLAG, T.BooleanType()),
    ),
)

PAYMENTS = Table(
    "payments",
    "shop_payments",
    "payment_id",
    (
        _text("payment_id", KEY_WIDTH),
        _text("order_id", KEY_WIDTH),
        Column("paymnt_date", DATE, T.DateType()),
        _text("payment_type", NAME_WIDTH),
        _text("payment_status", NAME_WIDTH),
        Column("refund_flag", FLAG, T.BooleanType()),
    ),
)

DELIVERY = Table(
    "delivery",
    "shop_deliveries",
    "delivery_id",
    (
        _text("delivery_id", KEY_WIDTH),
        _text("order_id", KEY_WIDTH),
        Column("deliver_date", DATE, T.DateType()),
        _text("delivery_partner", NAME_WIDTH),
        _text("delivery_status", NAME_WIDTH),
        _text("customer_feedback", None),
    ),
)

# Dependency order: parents before children; products stand alone.
ALL_TABLES: tuple[Table, ...] = (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS, DELIVERY)
BY_NAME = {t.name: t for t in ALL_TABLES}

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("row_data", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

QUARANTINE_TAB = "quarantine_log"


def raw_schema(table: Table) -> T.StructType:
    """The raw tab holds every cell as text."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in table.names])
