"""Shared starting points of the named queries: raw tabs, and the published bronze, silver and gold tables.

Each layer's table is published the first time a query needs it, from the tabs it depends on and no others; later
queries read it back. A tab that was exported again leads to new tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas as S
from tessera.operators import bronze as B
from tessera.operators import gold as G
from tessera.operators import orders as O
from tessera.operators import quality as Q
from tessera.sources.published import Published
from tessera.sources.tabs import read_tab

#: The tables whose tabs decide each silver and gold table.
SOURCES = {
    "customers": ("customers",),
    "products": ("products",),
    "orders": ("customers", "orders"),
    "payments": ("customers", "orders", "payments"),
    "delivery": ("customers", "orders", "payments", "delivery"),
    "customer_agg": ("customers", "orders", "payments", "delivery"),
    "product_agg": ("customers", "orders", "products"),
}


def _tabs(name: str) -> tuple[str, ...]:
    return tuple(S.BY_NAME[source].tab for source in SOURCES[name])


def _by_name(make) -> Mapping[str, DataFrame]:
    return Q.LazyTables([t.name for t in S.ALL_TABLES], make)


def raw_tabs(spark: SparkSession, tabs_dir: str) -> Mapping[str, DataFrame]:
    return _by_name(lambda name: read_tab(spark, tabs_dir, S.BY_NAME[name]))


def _bronze(published: Published) -> Mapping[str, DataFrame]:
    raw = raw_tabs(published.spark, published.folder)

    def table(name: str) -> DataFrame:
        t = S.BY_NAME[name]
        return published.table(f"bronze_{name}", (t.tab,), t.schema, lambda: B.type_rows(B.distinct_stored_rows(raw[name], t), t))

    return _by_name(table)


def bronze_tables(spark: SparkSession, tabs_dir: str) -> Mapping[str, DataFrame]:
    return _bronze(Published(spark, tabs_dir))


def cleaning(spark: SparkSession, tabs_dir: str) -> Q.Cleaning:
    """The cleaning of the tabs in ``tabs_dir`` over published tables."""
    return _cleaning(Published(spark, tabs_dir))


def _cleaning(published: Published) -> Q.Cleaning:
    bronze = _bronze(published)

    def publish(name: str, build) -> DataFrame:
        return published.table(f"silver_{name}", _tabs(name), Q.TAGGED_SCHEMAS[name], build, (Q.OUTCOME,))

    hot = Q.LazyTables(list(Q.PARENT_KEY), lambda name: Q.hot_keys(bronze[name], Q.PARENT_KEY[name]))
    return Q.Cleaning(bronze, publish, hot)


def silver_tables(spark: SparkSession, tabs_dir: str) -> Mapping[str, DataFrame]:
    return cleaning(spark, tabs_dir).silver_tables()


def gold_tables(spark: SparkSession, tabs_dir: str) -> Mapping[str, DataFrame]:
    published = Published(spark, tabs_dir)
    silver = _cleaning(published).silver_tables()
    build = {
        "customer_agg": lambda: G.customer_agg(silver["customers"], silver["orders"], silver["payments"], silver["delivery"]),
        "product_agg": lambda: G.product_agg(silver["products"], silver["orders"]),
    }
    return Q.LazyTables(list(build), lambda name: published.table(name, _tabs(name), G.GOLD_SCHEMAS[name], build[name]))


def order_facts(spark: SparkSession, tabs_dir: str) -> tuple[DataFrame, str]:
    """The published table of orders with all that belongs to them, and the folder for its CSV export."""
    published = Published(spark, tabs_dir)
    s = _cleaning(published).silver_tables()

    def build() -> DataFrame:
        return O.order_facts(s["customers"], s["products"], s["orders"], s["payments"], s["delivery"])

    table = published.table("order_facts", tuple(t.tab for t in S.ALL_TABLES), O.ORDER_FACTS_SCHEMA, build)
    return table, published.export("order_facts")


def run_time() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
