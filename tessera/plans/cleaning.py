"""Named queries of the bronze and silver layers, over a folder of raw tabs.

Each function takes a Spark session and the folder holding the raw tabs and
returns the named table, published on the way if the present tabs have none yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas as S
from tessera.operators import bronze as B
from tessera.operators import quality as Q
from tessera.plans.base import bronze_tables, cleaning, raw_tabs, run_time


def bronze_customers(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return bronze_tables(spark, tabs_dir)["customers"]


def bronze_products(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return bronze_tables(spark, tabs_dir)["products"]


def bronze_orders(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return bronze_tables(spark, tabs_dir)["orders"]


def bronze_payments(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return bronze_tables(spark, tabs_dir)["payments"]


def bronze_deliveries(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return bronze_tables(spark, tabs_dir)["delivery"]


def bronze_violations(spark: SparkSession, tabs_dir: str) -> DataFrame:
    raw = raw_tabs(spark, tabs_dir)
    return B.union_all([B.violations(raw[t.name], t) for t in S.ALL_TABLES])


def typing_losses(spark: SparkSession, tabs_dir: str) -> DataFrame:
    raw = raw_tabs(spark, tabs_dir)
    return B.union_all([B.typing_losses(raw[t.name], t) for t in S.ALL_TABLES])


def key_duplicates(spark: SparkSession, tabs_dir: str) -> DataFrame:
    raw = raw_tabs(spark, tabs_dir)
    return B.union_all([B.key_duplicates(raw[t.name], t) for t in S.ALL_TABLES])


def orphan_references(spark: SparkSession, tabs_dir: str) -> DataFrame:
    bronze = bronze_tables(spark, tabs_dir)
    stripped = {t.name: B.strip_table(bronze[t.name], t) for t in S.ALL_TABLES}
    return B.orphan_references(stripped)


def silver_customers(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return cleaning(spark, tabs_dir).silver("customers")


def silver_products(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return cleaning(spark, tabs_dir).silver("products")


def silver_orders(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return cleaning(spark, tabs_dir).silver("orders")


def silver_payments(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return cleaning(spark, tabs_dir).silver("payments")


def silver_deliveries(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return cleaning(spark, tabs_dir).silver("delivery")


def rejected_rows(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return cleaning(spark, tabs_dir).rejected_rows(run_time())


def rejection_summary(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return Q.rejection_summary(cleaning(spark, tabs_dir).rejected_rows(run_time()))


def silver_counts(spark: SparkSession, tabs_dir: str) -> DataFrame:
    """rows_in, rows_valid, rows_rejected and rows_dropped per table."""
    return cleaning(spark, tabs_dir).counts()


def silver_idempotence(spark: SparkSession, tabs_dir: str) -> DataFrame:
    """Runs the rules again over the silver tables, fed back in as bronze."""
    again = Q.Cleaning(cleaning(spark, tabs_dir).silver_tables())
    return again.counts()


def reject_cascade(spark: SparkSession, tabs_dir: str) -> DataFrame:
    """Orders, payments and deliveries that fall with each customer rejected for its age.

    Few orders fall, so payments and deliveries meet those orders first and only
    what is left of them is counted.
    """
    bronze = bronze_tables(spark, tabs_dir)
    st = {t.name: B.strip_table(bronze[t.name], t) for t in (S.CUSTOMERS, S.ORDERS, S.PAYMENTS, S.DELIVERY)}
    tagged = Q.tag(st["customers"], S.CUSTOMERS, Q.CUSTOMER_RULES)
    rejected = (
        tagged.where(F.col(Q.REASON) == "Invalid age")
        .groupBy("customer_id")
        .agg(F.lit("Invalid age").alias("reason"))
    )
    orders = st["orders"].where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    orders = orders.join(rejected.select("customer_id"), "customer_id", "left_semi")
    order_ids = orders.select("order_id", "customer_id").distinct()
    per_customer_orders = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))

    def through_orders(table: S.Table, name: str) -> DataFrame:
        rows = st[table.name].where(F.col(table.key).isNotNull()).select("order_id")
        return rows.join(order_ids, "order_id").groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))

    return (
        rejected.join(per_customer_orders, "customer_id", "left")
        .join(through_orders(S.PAYMENTS, "payments"), "customer_id", "left")
        .join(through_orders(S.DELIVERY, "deliveries"), "customer_id", "left")
        .select(
            "customer_id",
            "reason",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "payments", "deliveries")],
        )
    )
