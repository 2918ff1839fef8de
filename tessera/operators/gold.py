"""Gold: per-customer and per-product aggregates over the silver tables.

Facts are aggregated before they meet a dimension, so a customer with a tenth
of all orders is summed map-side like any other and reaches the final join as a
single row. Payments and deliveries are counted per order first and then rolled
up to the order's customer, so they never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas as S
from tessera.operators.joins import attach_metrics

REVENUE = T.DecimalType(28, 2)
CUSTOMER_FILL = ("age", "customer_satisfaction_score", "loyalty_points")


def mean_of(total, count) -> F.Column:
    return F.try_divide(total.cast(T.DoubleType()), count)


def orders_per_customer(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").cast(REVENUE).alias("total_amount"))
        .withColumn("avg_order_amount", mean_of(F.col("total_amount"), F.col("total_orders")))
    )


def _order_links(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_id) pairs: which customer each order belongs to."""
    return orders.where(F.col("order_id").isNotNull()).select("order_id", "customer_id").distinct()


def _per_order(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("order_id").agg(F.count(F.lit(1)).alias(name))


def payments_per_customer(payments: DataFrame, orders: DataFrame) -> DataFrame:
    return (
        _per_order(payments, "total_payments")
        .join(_order_links(orders), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("total_payments").cast(T.LongType()).alias("total_payments"))
    )


def deliveries_per_customer(delivery: DataFrame, orders: DataFrame) -> DataFrame:
    return (
        _per_order(delivery, "total_deliveries")
        .join(_order_links(orders), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("total_deliveries").cast(T.LongType()).alias("total_deliveries"))
    )


def customer_measures(orders: DataFrame, payments: DataFrame, delivery: DataFrame) -> DataFrame:
    """total_orders, total_amount, total_payments and total_deliveries per customer.

    Order rows and per-order payment and delivery counts are stacked and summed
    in a single aggregation by customer.
    """
    per_order = _per_order(payments, "p").join(_per_order(delivery, "d"), "order_id", "full")
    linked = per_order.join(_order_links(orders), "order_id").select(
        "customer_id",
        F.lit(0).cast("long").alias("o"),
        F.lit(None).cast(S.MONEY).alias("amount"),
        F.coalesce("p", F.lit(0)).cast("long").alias("p"),
        F.coalesce("d", F.lit(0)).cast("long").alias("d"),
    )
    own = orders.select(
        "customer_id",
        F.lit(1).cast("long").alias("o"),
        F.col("total_amount").alias("amount"),
        F.lit(0).cast("long").alias("p"),
        F.lit(0).cast("long").alias("d"),
    )
    return (
        own.unionByName(linked)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("o").alias("total_orders"),
            F.sum("amount").cast(REVENUE).alias("total_amount"),
            F.sum("p").alias("total_payments"),
            F.sum("d").alias("total_deliveries"),
        )
    )


def customer_agg(customers: DataFrame, orders: DataFrame, payments: DataFrame, delivery: DataFrame) -> DataFrame:
    """One row per silver customer, numeric gaps filled with 0 (dates and text stay NULL)."""
    joined = attach_metrics(customers, customer_measures(orders, payments, delivery), "customer_id")
    cols = []
    for c in S.CUSTOMERS.columns:
        if c.name in CUSTOMER_FILL:
            cols.append(F.coalesce(F.col(c.name), F.lit(0)).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.col(c.name))
    return joined.select(
        *cols,
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(mean_of(F.col("total_amount"), F.col("total_orders")), F.lit(0.0)).alias("avg_order_amount"),
        F.coalesce("total_payments", F.lit(0)).cast("long").alias("total_payments"),
        F.coalesce("total_deliveries", F.lit(0)).cast("long").alias("total_deliveries"),
    )


def sales_per_product(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("total_sold"), F.sum("total_amount").cast(REVENUE).alias("total_revenue"))
    )


def sales_with_catalog(orders: DataFrame, products: DataFrame) -> DataFrame:
    ids = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.lit(True).alias("in_catalog"))
    return (
        sales_per_product(orders)
        .join(ids, "product_id", "left")
        .select("product_id", "total_sold", "total_revenue", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
    )


def product_agg(products: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per silver product with its order count and revenue, 0 when unsold."""
    return attach_metrics(products, sales_per_product(orders), "product_id").select(
        *S.PRODUCTS.names,
        F.coalesce("total_sold", F.lit(0)).cast("long").alias("total_sold"),
        F.coalesce("total_revenue", F.lit(0).cast(REVENUE)).cast(REVENUE).alias("total_revenue"),
    )


CUSTOMER_AGG_SCHEMA = T.StructType(
    list(S.CUSTOMERS.schema.fields)
    + [
        T.StructField("total_orders", T.LongType()),
        T.StructField("avg_order_amount", T.DoubleType()),
        T.StructField("total_payments", T.LongType()),
        T.StructField("total_deliveries", T.LongType()),
    ]
)
PRODUCT_AGG_SCHEMA = T.StructType(
    list(S.PRODUCTS.schema.fields)
    + [T.StructField("total_sold", T.LongType()), T.StructField("total_revenue", REVENUE)]
)
GOLD_SCHEMAS = {"customer_agg": CUSTOMER_AGG_SCHEMA, "product_agg": PRODUCT_AGG_SCHEMA}
GOLD_KEYS = {"customer_agg": "customer_id", "product_agg": "product_id"}


def gold_tables(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "customer_agg": customer_agg(silver["customers"], silver["orders"], silver["payments"], silver["delivery"]),
        "product_agg": product_agg(silver["products"], silver["orders"]),
    }
