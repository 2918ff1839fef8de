"""Dashboard measures over the silver and gold tables.

Headline numbers, monthly trends, shares and slicer-driven breakdowns. Orders
are always aggregated to the grain a measure needs (per customer, per product
and year, ...) before they meet a dimension, so a customer with a tenth of all
orders reaches each join as a handful of rows. One-row headlines come out of a
single aggregation over stacked rows rather than from joins of one-row results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.slicers import AGE_GROUPS, age_group, month_start
from tessera.operators.gold import mean_of

REVENUE = T.DecimalType(38, 2)


def _n() -> Column:
    return F.count(F.lit(1))


def kpi_total_customers(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count_distinct("customer_id").alias("total_customers"))


def kpi_total_orders(orders: DataFrame) -> DataFrame:
    return orders.agg(_n().alias("total_orders"))


def kpi_active_customers(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_distinct("customer_id").alias("active_customers"))


def orders_by_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(_n().alias("n"), F.sum("total_amount").alias("amount"))


def kpi_repeat_customers(orders: DataFrame) -> DataFrame:
    return orders_by_customer(orders).agg(F.count_if(F.col("n") >= 2).alias("repeat_customers"))


def kpi_avg_order_amount(orders: DataFrame) -> DataFrame:
    return orders.agg(mean_of(F.sum("total_amount"), _n()).alias("avg_order_amount"))


def product_ratings(products: DataFrame) -> DataFrame:
    """Mean non-NULL rating per silver product id."""
    return (
        products.where(F.col("product_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("product_id")
        .agg(F.avg(F.col("rating").cast("double")).alias("rating"))
    )


def _rated_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: its order count and rating, for orders of rated silver products."""
    per_product = orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(_n().alias("n"))
    return per_product.join(product_ratings(products), "product_id")


def kpi_satisfaction(customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    rated = _rated_orders(orders, products).select(
        F.lit(None).cast("double").alias("score"), (F.col("rating") * F.col("n")).alias("r"), "n"
    )
    scores = customers.select(
        F.col("customer_satisfaction_score").cast("double").alias("score"),
        F.lit(None).cast("double").alias("r"),
        F.lit(None).cast("long").alias("n"),
    )
    return scores.unionByName(rated).agg(
        F.avg("score").alias("avg_customer_score"),
        F.try_divide(F.sum("r"), F.sum("n").cast("double")).alias("avg_order_rating"),
    )


def new_customers_by_month(customers: DataFrame) -> DataFrame:
    return (
        customers.where(F.col("signup_date").isNotNull())
        .groupBy(month_start("signup_date").alias("month"))
        .agg(_n().alias("new_customers"))
    )


SEGMENTS = ("Inactive", "Active", "Repeat")


def order_frequency_segments(customers: DataFrame, orders: DataFrame) -> DataFrame:
    counts = orders_by_customer(orders).select("customer_id", "n")
    seg = F.when(F.coalesce("n", F.lit(0)) == 0, "Inactive").when(F.col("n") == 1, "Active").otherwise("Repeat")
    per_segment = customers.join(counts, "customer_id", "left").groupBy(seg.alias("segment")).agg(_n().alias("customers"))
    spark = customers.sparkSession
    all_segments = spark.createDataFrame([(s,) for s in SEGMENTS], "segment string")
    whole = Window.partitionBy()
    return (
        all_segments.join(per_segment, "segment", "left")
        .select("segment", F.coalesce("customers", F.lit(0)).alias("customers"))
        .withColumn("share", F.try_divide(F.col("customers").cast("double"), F.sum("customers").over(whole)))
    )


def orders_vs_deliveries_by_month(orders: DataFrame, delivery: DataFrame) -> DataFrame:
    o = orders.where(F.col("order_date").isNotNull()).select(
        month_start("order_date").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("d")
    )
    d = delivery.where(F.col("deliver_date").isNotNull() & (F.col("delivery_status") == "Delivered")).select(
        month_start("deliver_date").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("d")
    )
    return (
        o.unionByName(d)
        .groupBy("month")
        .agg(F.sum("o").cast("long").alias("orders"), F.sum("d").cast("long").alias("delivered"))
    )


def revenue_by_category_product(product_agg: DataFrame) -> DataFrame:
    return product_agg.groupBy("category", "name").agg(
        _n().alias("products"),
        F.sum("total_sold").cast("long").alias("total_sold"),
        F.sum("total_revenue").cast(REVENUE).alias("revenue"),
    )


def rating_by_category(products: DataFrame) -> DataFrame:
    per_category = products.groupBy("category").agg(
        _n().alias("products"),
        F.count("rating").alias("rated"),
        mean_of(F.sum("rating"), F.count("rating")).alias("avg_rating"),
        F.sum("rating").alias("_points"),
    )
    # One row per category: the share is a window over the grouped result only.
    whole = Window.partitionBy()
    return per_category.withColumn(
        "rating_share", F.try_divide(F.col("_points").cast("double"), F.sum("_points").over(whole).cast("double"))
    ).drop("_points")


def net_revenue_by_brand(product_agg: DataFrame) -> DataFrame:
    return product_agg.groupBy("brand").agg(
        _n().alias("products"),
        F.sum("total_revenue").cast(REVENUE).alias("total_revenue"),
        F.sum("price").cast(REVENUE).alias("total_price"),
        mean_of(F.sum("price"), F.count("price")).alias("avg_price"),
    )


def net_revenue_by_product(product_agg: DataFrame) -> DataFrame:
    return product_agg.select("product_id", "name", "brand", "price", "total_sold", "total_revenue")


def _per_customer_year(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id", F.year("order_date").alias("year")).agg(
        _n().alias("n"), F.sum("total_amount").alias("amount")
    )


def revenue_by_city_year(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return (
        _per_customer_year(orders)
        .join(customers.select("customer_id", "city"), "customer_id")
        .groupBy("city", "year")
        .agg(
            F.sum("n").cast("long").alias("orders"),
            F.count_distinct("customer_id").alias("active_customers"),
            F.sum("amount").cast(REVENUE).alias("revenue"),
        )
    )


def revenue_by_brand_year(orders: DataFrame, products: DataFrame) -> DataFrame:
    per_product_year = orders.groupBy("product_id", F.year("order_date").alias("year")).agg(
        _n().alias("n"), F.sum("total_amount").alias("amount")
    )
    return (
        per_product_year.join(products.select("product_id", "brand"), "product_id")
        .groupBy("brand", "year")
        .agg(F.sum("n").cast("long").alias("orders"), F.sum("amount").cast(REVENUE).alias("revenue"))
        .withColumn("avg_order_amount", mean_of(F.col("revenue"), F.col("orders")))
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many customers of each month of signup order in that month and in every later one.

    Orders are summed per customer and month before they meet the customers. The grid has a row for every month up to
    that of the latest order, also where nobody ordered.
    """
    members = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(month_start(F.min("signup_date")).alias("cohort_month"))
        .where(F.col("cohort_month").isNotNull())
    )
    last = orders.agg(month_start(F.max("order_date"))).scalar()
    months = F.when(F.col("last") >= F.col("cohort_month"), F.sequence(F.lit(0), _months("cohort_month", "last")))
    grid = (
        members.groupBy("cohort_month").agg(_n().alias("cohort_size")).withColumn("last", last)
        .select("cohort_month", "cohort_size", F.explode(months).alias("month_number"))
    )
    monthly = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(_n().alias("n"), F.sum("total_amount").alias("amount"))
    )
    active = (
        monthly.join(members, "customer_id")
        .groupBy("cohort_month", _months("cohort_month", "month").alias("month_number"))
        .agg(_n().alias("active_customers"), F.sum("n").alias("orders"), F.sum("amount").alias("revenue"))
    )
    active_customers = F.coalesce("active_customers", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "cohort_size",
        active_customers.alias("active_customers"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
        (active_customers / F.col("cohort_size")).alias("retention"),
    )


def _months(start: str, end: str) -> Column:
    return F.months_between(end, start).cast("int")


def customers_by_age_group(customers: DataFrame, orders: DataFrame) -> DataFrame:
    counts = orders_by_customer(orders).select("customer_id", "n")
    return (
        customers.join(counts, "customer_id", "left")
        .groupBy(age_group("age").alias("age_group"))
        .agg(
            _n().alias("customers"),
            F.count_if(F.col("n") >= 1).alias("active_customers"),
            F.count_if(F.col("n") >= 2).alias("repeat_customers"),
            F.avg(F.col("customer_satisfaction_score").cast("double")).alias("avg_customer_score"),
        )
    )


def satisfaction_by_city(customers: DataFrame, orders: DataFrame) -> DataFrame:
    counts = orders_by_customer(orders)
    return (
        customers.join(counts, "customer_id", "left")
        .groupBy("city")
        .agg(
            _n().alias("customers"),
            F.avg(F.col("customer_satisfaction_score").cast("double")).alias("avg_customer_score"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orders"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE).alias("revenue"),
        )
    )


def select_customers(customers: DataFrame, age_group_value: str | None, city: str | None) -> DataFrame:
    out = customers
    if age_group_value is not None:
        if age_group_value not in AGE_GROUPS:
            raise ValueError(f"unknown age group {age_group_value!r}; expected one of {AGE_GROUPS}")
        out = out.where(age_group("age") == age_group_value)
    if city is not None:
        out = out.where(F.col("city") == city)
    return out


def slice_orders(orders: DataFrame, products: DataFrame, selected: DataFrame, year: int | None,
                 brand: str | None) -> DataFrame:
    out = orders.join(selected.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id",
                      "left_semi")
    if year is not None:
        out = out.where(F.year("order_date") == year)
    if brand is not None:
        branded = products.where(F.col("brand") == brand).select("product_id")
        out = out.join(branded, "product_id", "left_semi")
    return out


def customers_in_slice(selected: DataFrame, sliced: DataFrame, year: int | None, brand: str | None) -> DataFrame:
    """Selected customers who signed up in the year and, under a brand, have an order in the slice."""
    out = selected if year is None else selected.where(F.year("signup_date") == year)
    return out if brand is None else out.join(sliced.select("customer_id"), "customer_id", "left_semi")


def kpis_for_slice(customers: DataFrame, orders: DataFrame, products: DataFrame, age_group_value: str | None = None,
                   city: str | None = None, year: int | None = None, brand: str | None = None) -> DataFrame:
    """The six headlines under four optional slicers combined with AND."""
    selected = select_customers(customers, age_group_value, city)
    sliced = slice_orders(orders, products, selected, year, brand)
    in_slice = customers_in_slice(selected, sliced, year, brand)
    per_customer = orders_by_customer(sliced)
    rated = _rated_orders(sliced, products)
    rows = (
        in_slice.select(
            F.lit("c").alias("kind"), "customer_id", F.col("customer_satisfaction_score").cast("double").alias("score"),
            F.lit(None).cast("long").alias("n"), F.lit(None).cast(REVENUE).alias("amount"),
            F.lit(None).cast("double").alias("r"), F.lit(None).cast("long").alias("rn"),
        )
        .unionByName(per_customer.select(
            F.lit("o").alias("kind"), "customer_id", F.lit(None).cast("double").alias("score"), "n",
            F.col("amount").cast(REVENUE).alias("amount"), F.lit(None).cast("double").alias("r"),
            F.lit(None).cast("long").alias("rn"),
        ))
        .unionByName(rated.select(
            F.lit("r").alias("kind"), F.lit(None).cast("string").alias("customer_id"),
            F.lit(None).cast("double").alias("score"), F.lit(None).cast("long").alias("n"),
            F.lit(None).cast(REVENUE).alias("amount"), (F.col("rating") * F.col("n")).alias("r"),
            F.col("n").alias("rn"),
        ))
    )
    kind = F.col("kind")
    return rows.agg(
        F.count_distinct(F.when(kind == "c", F.col("customer_id"))).alias("total_customers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_orders"),
        F.count_if(kind == "o").alias("active_customers"),
        F.count_if((kind == "o") & (F.col("n") >= 2)).alias("repeat_customers"),
        mean_of(F.sum("amount"), F.sum("n")).alias("avg_order_amount"),
        F.avg("score").alias("avg_customer_score"),
        F.try_divide(F.sum("r"), F.sum("rn").cast("double")).alias("avg_order_rating"),
    )


def order_kpis_cube(customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order measures for all 16 groupings of age group, city, order year and brand.

    Orders are summed per (customer, product, year), then per (customer, brand,
    year), before the dimensions are attached, so the cube's expansion runs over
    pre-aggregated rows. Distinct customers are counted per grouping set.
    """
    per_product = orders.groupBy("customer_id", "product_id", F.year("order_date").alias("year")).agg(
        _n().alias("n"), F.sum("total_amount").alias("amount")
    )
    brands = products.where(F.col("product_id").isNotNull()).select("product_id", "brand")
    per_brand = (
        per_product.join(brands, "product_id", "left")
        .groupBy("customer_id", "year", "brand")
        .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    )
    dims = customers.select("customer_id", age_group("age").alias("age_group"), "city")
    enriched = per_brand.join(dims, "customer_id")
    keys = ["age_group", "city", "year", "brand"]
    return (
        enriched.cube(*keys)
        .agg(
            *[F.grouping(k).cast("boolean").alias(f"all_{k}") for k in keys],
            F.sum("n").cast("long").alias("orders"),
            F.count_distinct("customer_id").alias("active_customers"),
            F.sum("amount").cast(REVENUE).alias("revenue"),
        )
        .withColumn("avg_order_amount", mean_of(F.col("revenue"), F.col("orders")))
        .select(*keys, *[f"all_{k}" for k in keys], "orders", "active_customers", "revenue", "avg_order_amount")
    )


def approx_active_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact order counts and HyperLogLog++ distinct customers per order month."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(_n().alias("orders"), F.approx_count_distinct("customer_id", rsd).alias("active_customers"))
    )


AMOUNT_PROBS = (0.5, 0.9, 0.99)


def approx_order_amount_quantiles(orders: DataFrame, probs: tuple[float, ...] = AMOUNT_PROBS,
                                  accuracy: int = 10_000) -> DataFrame:
    """Quantile sketches of order amounts, overall ('*') and per payment type, in one rollup."""
    arr = F.array(*[F.lit(p) for p in probs])
    grouped = orders.rollup("payment_type").agg(
        F.grouping("payment_type").alias("_all"),
        _n().alias("n"),
        F.percentile_approx("total_amount", arr, accuracy).alias("qs"),
    )
    label = F.when(F.col("_all") == 1, F.lit("*")).otherwise(F.col("payment_type"))
    return grouped.select(
        label.alias("payment_type"), "n", F.explode(F.arrays_zip(arr.alias("p"), F.col("qs").alias("value"))).alias("z")
    ).select("payment_type", F.col("z.p").alias("p"), "n", F.col("z.value").cast(T.DecimalType(18, 2)).alias("value"))
