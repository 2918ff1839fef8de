"""The whole dashboard page for one choice of the slicers: one slice, shared by all charts."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import dashboard as D
from tessera.operators import gold as G

#: The key columns of each chart; its other columns are its measures.
CHART_KEYS = {
    "new_customers_by_month": ("month",),
    "order_frequency_segments": ("segment",),
    "orders_vs_deliveries_by_month": ("month",),
    "revenue_by_category_product": ("category", "name"),
    "rating_by_category": ("category",),
    "net_revenue_by_brand": ("brand",),
}


def largest_brand(products: DataFrame) -> str | None:
    """The brand with most products; of several, the first in code-point order."""
    counts = products.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), "brand").first()
    return top["brand"] if top else None


def _measures(chart: str, df: DataFrame) -> DataFrame:
    """A chart as rows of (chart, label, sublabel, measure, value)."""
    keys = CHART_KEYS[chart]
    labels = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
    values = [F.struct(F.lit(f.name).alias("measure"), F.col(f.name).cast("double").alias("value"))
              for f in df.schema if f.name not in keys and isinstance(f.dataType, T.NumericType)]
    return df.select(F.lit(chart).alias("chart"), labels[0].alias("label"), labels[1].alias("sublabel"),
                     F.inline(F.array(*values)))


def dashboard_page(customers: DataFrame, products: DataFrame, orders: DataFrame, delivery: DataFrame,
                   keep: Callable[[DataFrame, str], DataFrame], age_group_value: str | None = None,
                   city: str | None = None, year: int | None = None, brand: str | None = None) -> DataFrame:
    """Every chart of the page over the same slice; a slicer that is None doesn't filter.

    Age group and city choose customers, the brand chooses products, and both choose orders. The year applies to the
    date that a chart is about: signup, order or delivery. ``keep`` stores the chosen orders, which most charts read.
    """
    selected = D.select_customers(customers, age_group_value, city)
    chosen = keep(D.slice_orders(orders, products, selected, None, brand), "sliced_orders")
    sliced = chosen if year is None else chosen.where(F.year("order_date") == year)
    delivered = delivery.join(chosen.select("order_id"), "order_id", "left_semi")
    if year is not None:
        delivered = delivered.where(F.year("deliver_date") == year)
    branded = products if brand is None else products.where(F.col("brand") == brand)
    sales = G.product_agg(branded, sliced)
    charts = {
        "new_customers_by_month": D.new_customers_by_month(D.customers_in_slice(selected, sliced, year, brand)),
        "order_frequency_segments": D.order_frequency_segments(selected, sliced),
        "orders_vs_deliveries_by_month": D.orders_vs_deliveries_by_month(sliced, delivered),
        "revenue_by_category_product": D.revenue_by_category_product(sales),
        "rating_by_category": D.rating_by_category(branded),
        "net_revenue_by_brand": D.net_revenue_by_brand(sales),
    }
    return reduce(DataFrame.unionByName, [_measures(name, df) for name, df in charts.items()])
