"""Named queries of the gold layer: the published gold tables, and the measures they are made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import gold as G
from tessera.operators import orders as O
from tessera.plans.base import gold_tables, order_facts, silver_tables
from tessera.sources.csv import export_csv


def customer_agg(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return gold_tables(spark, tabs_dir)["customer_agg"]


def product_agg(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return gold_tables(spark, tabs_dir)["product_agg"]


def orders_per_customer(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return G.orders_per_customer(silver_tables(spark, tabs_dir)["orders"])


def payments_per_customer(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = silver_tables(spark, tabs_dir)
    return G.payments_per_customer(s["payments"], s["orders"])


def deliveries_per_customer(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = silver_tables(spark, tabs_dir)
    return G.deliveries_per_customer(s["delivery"], s["orders"])


def sales_per_product(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = silver_tables(spark, tabs_dir)
    return G.sales_with_catalog(s["orders"], s["products"])


def gold_order_facts(spark: SparkSession, tabs_dir: str) -> DataFrame:
    """The third gold table, one row per order; it is exported as CSV as well, for dashboards that read files."""
    table, export = order_facts(spark, tabs_dir)
    export_csv(table, export)
    return table


def order_reconciliation(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = silver_tables(spark, tabs_dir)
    return O.reconcile_orders(s["orders"], s["payments"], s["delivery"])
