"""Named queries over the quarantine log and over this run's rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas as S
from tessera.operators import audit as A
from tessera.operators import dashboard as D
from tessera.plans.base import cleaning, run_time, silver_tables


def quarantine_log(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tabs_dir}/{S.QUARANTINE_TAB}.parquet")


def quarantine_runs(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return A.quarantine_runs(quarantine_log(spark, tabs_dir))


def rejection_trend(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return A.rejection_trend(quarantine_log(spark, tabs_dir))


def recurring_rejections(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return A.recurring_rejections(quarantine_log(spark, tabs_dir))


def rejected_orders_detail(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return A.rejected_orders_detail(quarantine_log(spark, tabs_dir))


def new_rejections(spark: SparkSession, tabs_dir: str) -> DataFrame:
    current = cleaning(spark, tabs_dir).rejected_rows(run_time())
    return A.new_rejections(current, quarantine_log(spark, tabs_dir))


def quarantine_followup(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return A.quarantine_followup(quarantine_log(spark, tabs_dir), cleaning(spark, tabs_dir).tagged)


def approx_active_customers_by_month(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.approx_active_customers_by_month(silver_tables(spark, tabs_dir)["orders"])


def approx_order_amount_quantiles(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return D.approx_order_amount_quantiles(silver_tables(spark, tabs_dir)["orders"])
