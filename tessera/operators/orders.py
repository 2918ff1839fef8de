"""Orders beside what belongs to them: customer, product, payments and deliveries.

Payments and deliveries are stacked and counted per order in one aggregation, so they never multiply each other and
each order meets a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas as S
from tessera.functions.slicers import age_group

#: Parent columns of an order fact: the name there, and the column that it comes from.
BUYER = {"age_group": None, "city": "city", "signup_date": "signup_date"}
PRODUCT = {"product_name": "name", "category": "category", "brand": "brand", "price": "price", "rating": "rating"}
_OWN = ("order_id", "customer_id", "product_id", "order_date", "total_amount", "order_status")
_BELONGING = {"payments": T.LongType(), "last_paymnt_date": T.DateType(), "deliveries": T.LongType(),
              "delivered": T.LongType(), "last_deliver_date": T.DateType()}

ORDER_FACTS_SCHEMA = T.StructType(
    [S.ORDERS.column(c).field for c in _OWN]
    + [T.StructField(name, S.CUSTOMERS.column(c).dtype if c else T.StringType()) for name, c in BUYER.items()]
    + [T.StructField(name, S.PRODUCTS.column(c).dtype) for name, c in PRODUCT.items()]
    + [T.StructField(name, dtype) for name, dtype in _BELONGING.items()]
)
COUNTS = ("payments", "paid", "deliveries", "delivered", "returned")


def fulfilment(payments: DataFrame, delivery: DataFrame) -> DataFrame:
    """One row per order id: payments, those paid for good (successful, not refunded), deliveries, those delivered and
    returned, and the last date of each."""
    status = F.col("status")
    stacked = payments.select(
        "order_id", F.lit(True).alias("is_payment"), F.col("paymnt_date").alias("date"),
        F.when(~F.col("refund_flag"), F.col("payment_status")).alias("status"),
    ).unionByName(
        delivery.select("order_id", F.lit(False).alias("is_payment"), F.col("deliver_date").alias("date"),
                        F.col("delivery_status").alias("status"))
    )
    paying = F.col("is_payment")
    return stacked.groupBy("order_id").agg(
        F.count_if(paying).alias("payments"),
        F.count_if(paying & (status == "Success")).alias("paid"),
        F.max(F.when(paying, F.col("date"))).alias("last_paymnt_date"),
        F.count_if(~paying).alias("deliveries"),
        F.count_if(~paying & (status == "Delivered")).alias("delivered"),
        F.count_if(~paying & (status == "Returned")).alias("returned"),
        F.max(F.when(~paying, F.col("date"))).alias("last_deliver_date"),
    )


def _the_only(rows: DataFrame, key: str, columns: dict[str, Column]) -> DataFrame:
    """One row per key with the given columns, which are NULL where several rows share the key."""
    found = rows.where(F.col(key).isNotNull()).select(key, *[c.alias(name) for name, c in columns.items()])
    alone = F.count(F.lit(1)) == 1
    return found.groupBy(key).agg(*[F.when(alone, F.max(name)).alias(name) for name in columns])


def order_facts(customers: DataFrame, products: DataFrame, orders: DataFrame, payments: DataFrame,
                delivery: DataFrame) -> DataFrame:
    """One row per order with its customer, product, payments and deliveries; every order stays exactly once.

    A customer or product whose key stands on several rows can't be told apart, so its columns are NULL.
    """
    buyer = _the_only(customers, "customer_id", {name: F.col(c) if c else age_group("age") for name, c in BUYER.items()})
    product = _the_only(products, "product_id", {name: F.col(c) for name, c in PRODUCT.items()})
    joined = orders.join(fulfilment(payments, delivery), "order_id", "left").join(buyer, "customer_id", "left")
    joined = joined.join(product, "product_id", "left")
    return joined.select(*[(F.coalesce(f.name, F.lit(0)) if f.name in COUNTS else F.col(f.name)).cast(f.dataType).alias(f.name)
                           for f in ORDER_FACTS_SCHEMA])


def reconcile_orders(orders: DataFrame, payments: DataFrame, delivery: DataFrame) -> DataFrame:
    """One row per order and issue where money and goods disagree.

    - ``cancelled_paid``, ``cancelled_delivered``: a cancelled order was paid, or was delivered;
    - ``delivered_unpaid``: goods arrived, but no payment holds;
    - ``paid_twice``: two or more payments hold;
    - ``returned_paid``: all goods came back, but a payment still holds.

    Each issue needs a payment or a delivery, so orders without either drop out at the join.
    """
    paid, delivered, returned = F.col("paid"), F.col("delivered"), F.col("returned")
    cancelled = F.coalesce(F.col("order_status") == "Cancelled", F.lit(False)) | F.col("cancellation_flag")
    issues = {
        "cancelled_paid": cancelled & (paid >= 1),
        "cancelled_delivered": cancelled & (delivered >= 1),
        "delivered_unpaid": (delivered >= 1) & (paid == 0),
        "paid_twice": paid >= 2,
        "returned_paid": (returned >= 1) & (delivered == 0) & (paid >= 1),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in issues.items()]))
    return orders.join(fulfilment(payments, delivery), "order_id").select(
        "order_id", "customer_id", "order_date", "total_amount", F.explode(found).alias("issue"), "paid", "delivered", "returned"
    )
