"""Key joins used by the rules and aggregates, each on one equality key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def semi_join(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key occurs in the parent (EXISTS)."""
    return child.join(parent.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def anti_join(child: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Child rows whose key does not occur in ``other``; NULL keys are kept, unlike NOT IN."""
    return child.join(other.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def chronology_violations(child: DataFrame, parent: DataFrame, key: str, child_date: str,
                          parent_date: str) -> DataFrame:
    """Child rows dated before a parent row of the same key: one row per such pair,
    the child's columns plus the parent's date."""
    parents = parent.select(key, parent_date).where(F.col(key).isNotNull() & F.col(parent_date).isNotNull())
    return child.join(parents, key).where(F.col(child_date) < F.col(parent_date))


def lookup_join(child: DataFrame, parent: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Left join that brings ``cols`` of the parent to each child row."""
    return child.join(parent.select(key, *cols), key, "left")


def attach_metrics(dim: DataFrame, metrics: DataFrame, key: str) -> DataFrame:
    """Left join of per-key aggregates onto a dimension, keeping members without any."""
    return dim.join(metrics, key, "left")
