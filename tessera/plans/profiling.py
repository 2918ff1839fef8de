"""Named profiling queries over the two published gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import profile as P
from tessera.operators.gold import GOLD_KEYS
from tessera.plans.base import gold_tables


def profile_info(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return P.profile_info(gold_tables(spark, tabs_dir))


def profile_describe(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return P.profile_describe(gold_tables(spark, tabs_dir))


def profile_nulls(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return P.profile_nulls(gold_tables(spark, tabs_dir))


def profile_shape(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return P.profile_shape(gold_tables(spark, tabs_dir))


def profile_correlation(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return P.profile_correlation(gold_tables(spark, tabs_dir))


def profile_histogram(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return P.profile_histogram(gold_tables(spark, tabs_dir))


def profile_kde(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return P.profile_kde(gold_tables(spark, tabs_dir))


def profile_boxplot(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return P.profile_boxplot(gold_tables(spark, tabs_dir))


def outlier_rows(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return P.outlier_rows(gold_tables(spark, tabs_dir), GOLD_KEYS)


def approx_quantiles(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return P.approx_quantiles(gold_tables(spark, tabs_dir))
