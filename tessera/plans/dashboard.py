"""Named dashboard queries over the published silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import dashboard as D
from tessera.operators.dashboard_page import dashboard_page as page
from tessera.operators.dashboard_page import largest_brand
from tessera.plans.base import gold_tables, silver_tables
from tessera.sources.store import materialized

# Slicer values of the sample slice; None means no filter.
SAMPLE_SLICE = {"age_group_value": "26-35", "city": "Harlow Bay", "year": 2024, "brand": None}


def _s(spark, tabs_dir):
    return silver_tables(spark, tabs_dir)


def kpi_total_customers(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.kpi_total_customers(_s(spark, tabs_dir)["customers"])


def kpi_total_orders(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.kpi_total_orders(_s(spark, tabs_dir)["orders"])


def kpi_active_customers(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.kpi_active_customers(_s(spark, tabs_dir)["orders"])


def kpi_repeat_customers(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.kpi_repeat_customers(_s(spark, tabs_dir)["orders"])


def kpi_avg_order_amount(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.kpi_avg_order_amount(_s(spark, tabs_dir)["orders"])


def kpi_satisfaction(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = _s(spark, tabs_dir)
    return D.kpi_satisfaction(s["customers"], s["orders"], s["products"])


def new_customers_by_month(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.new_customers_by_month(_s(spark, tabs_dir)["customers"])


def order_frequency_segments(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = _s(spark, tabs_dir)
    return D.order_frequency_segments(s["customers"], s["orders"])


def orders_vs_deliveries_by_month(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = _s(spark, tabs_dir)
    return D.orders_vs_deliveries_by_month(s["orders"], s["delivery"])


def _product_agg(spark, tabs_dir):
    return gold_tables(spark, tabs_dir)["product_agg"]


def revenue_by_category_product(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.revenue_by_category_product(_product_agg(spark, tabs_dir))


def rating_by_category(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.rating_by_category(_s(spark, tabs_dir)["products"])


def net_revenue_by_brand(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.net_revenue_by_brand(_product_agg(spark, tabs_dir))


def net_revenue_by_product(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.net_revenue_by_product(_product_agg(spark, tabs_dir))


def kpis_for_slice(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = _s(spark, tabs_dir)
    return D.kpis_for_slice(s["customers"], s["orders"], s["products"], **SAMPLE_SLICE)


def order_kpis_cube(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = _s(spark, tabs_dir)
    return D.order_kpis_cube(s["customers"], s["orders"], s["products"])


def revenue_by_city_year(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = _s(spark, tabs_dir)
    return D.revenue_by_city_year(s["customers"], s["orders"])


def revenue_by_brand_year(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = _s(spark, tabs_dir)
    return D.revenue_by_brand_year(s["orders"], s["products"])


def customers_by_age_group(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = _s(spark, tabs_dir)
    return D.customers_by_age_group(s["customers"], s["orders"])


def satisfaction_by_city(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = _s(spark, tabs_dir)
    return D.satisfaction_by_city(s["customers"], s["orders"])


def cohort_retention(spark: SparkSession, tabs_dir: str) -> DataFrame:
    s = _s(spark, tabs_dir)
    return D.cohort_retention(s["customers"], s["orders"])


def dashboard_page(spark: SparkSession, tabs_dir: str) -> DataFrame:
    """The page for customers aged 26 to 35, the year 2024 and the largest brand."""
    s = _s(spark, tabs_dir)
    return page(s["customers"], s["products"], s["orders"], s["delivery"], materialized, age_group_value="26-35", year=2024,
                brand=largest_brand(s["products"]))
