"""Synthetic raw tabs of any size, with about one dirty row in ten.

Every random value is a hash of (row number, seed, purpose), so the output is
the same under any partitioning and any number of executors. One draw per row
decides whether the whole row is dirty. Child rows recompute their parent's
dates from the parent's row number instead of joining to it: an order is dated
from its customer's signup, payment i belongs to order i and delivery i to
order i, dated from payment i.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas as S

START = date(2015, 1, 1)
_SCALE = 2**53

# Value lists of the generated shop, all invented: first names, last names, cities, mail domains.
FIRST_NAMES = ["Arlo", "Bexa", "Corin", "Dalia", "Eshan", "Fenna", "Galen", "Hesper", "Ivo", "Jory"]
LAST_NAMES = ["Ashvale", "Brindle", "Corrow", "Dunmere", "Elsworth", "Farrow", "Glenning", "Hollis", "Ivers", "Jessop"]
CITIES = ["Amberlow", "Brightmoor", "Caskhaven", "Dovecrest", "Elmsford", "Fallowmere", "Greywick", "Halberton",
          "Ironvale", "Juniper Cove"]
DOMAINS = ["example.com", "example.org", "example.net"]
# Product name parts, categories and brands (brands invented).
ADJECTIVES = ["Classic", "Urban", "Coastal", "Velvet", "Summit", "Breeze", "Ember", "Nomad"]
NOUNS = ["Tunic", "Jacket", "Sneaker", "Tote", "Watch", "Wrap", "Hoodie", "Jeans", "Scarf", "Loafer"]
CATEGORIES = ["Topwear", "Bottomwear", "Footwear", "Ethnic Wear", "Accessories", "Watches", "Bags", "Innerwear",
              "Sportswear", "Eyewear"]
BRANDS = ["Aldervane", "Brackwell", "Corvisa", "Dunlow", "Esterly", "Fernhold", "Gallowmark", "Hartwynn", "Ismera",
          "Junebrook"]
# Order, payment and delivery vocabularies.
PAYMENT_TYPES = ["Card", "Wallet", "Debit Card", "Cash on Delivery", "Bank Transfer"]
ORDER_STATUSES = ["Delivered", "Pending", "Cancelled"]
PAYMENT_STATUSES = ["Success", "Failed", "Pending"]
PARTNERS = ["Swiftline", "Parcelnest", "Courierly", "Boxroute"]
DELIVERY_STATUSES = ["Delivered", "In Transit", "Delayed", "Returned"]
FEEDBACK = ["Good", "Average", "Poor", "Excellent"]


KEY_PREFIX = {"customers": "CUST", "products": "PROD", "orders": "ORD", "payments": "PAY", "delivery": "DEL"}


class Draws:
    """Deterministic uniform draws keyed by a row-number column."""

    def __init__(self, seed: int):
        self.seed = seed

    def u(self, idx: Column, tag: str) -> Column:
        h = F.pmod(F.xxhash64(idx.cast("long"), F.lit(self.seed), F.lit(tag)), F.lit(_SCALE))
        return h.cast("double") / float(_SCALE)

    def int_between(self, idx: Column, tag: str, lo: int, hi: int) -> Column:
        return (F.lit(lo) + F.floor(self.u(idx, tag) * (hi - lo + 1))).cast("long")

    def money(self, idx: Column, tag: str, lo: float, hi: float) -> Column:
        return F.round(F.lit(lo) + self.u(idx, tag) * (hi - lo), 2)

    def pick(self, idx: Column, tag: str, values: list[str]) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), self.int_between(idx, tag, 1, len(values)).cast("int"))

    def date_between(self, idx: Column, tag: str, start: Column, end: Column) -> Column:
        span = F.datediff(end, start) + 1
        return F.date_add(start, F.floor(self.u(idx, tag) * span).cast("int"))

    def dirty(self, idx: Column, table: str, clean_ratio: float) -> Column:
        return self.u(idx, f"{table}:dirty") >= clean_ratio


def pad_id(prefix: str, idx: Column) -> Column:
    """A prefix and a number padded to at least three digits; longer numbers stay whole."""
    return F.format_string(f"{prefix}%03d", idx.cast("long"))


def _text(c: Column) -> Column:
    return c.cast("string")


#: Lists that may be replaced by the values of a real shop.
VALUES = {"city": CITIES, "category": CATEGORIES, "brand": BRANDS, "payment_type": PAYMENT_TYPES, "delivery_partner": PARTNERS}


class ShopGenerator:
    """``values`` replaces the lists of ``VALUES`` by column name."""

    def __init__(self, spark: SparkSession, customers: int, products: int, orders: int, seed: int = 42,
                 clean_ratio: float = 0.9, as_of: date = date(2026, 12, 31), values: dict[str, list[str]] | None = None):
        self.spark, self.n_c, self.n_p, self.n_o = spark, customers, products, orders
        self.d, self.clean = Draws(seed), clean_ratio
        self.as_of = F.lit(as_of)
        self.values = VALUES | (values or {})

    def _rows(self, n: int) -> DataFrame:
        return self.spark.range(1, n + 1).withColumnRenamed("id", "i")

    def draws(self) -> dict[str, DataFrame]:
        """Per table, each row's number, key and the one draw that decides whether the whole row is clean."""
        sizes = {"customers": self.n_c, "products": self.n_p, "orders": self.n_o, "payments": self.n_o, "delivery": self.n_o}
        return {
            name: self._rows(n).select(F.col("i").alias("row_number"), pad_id(KEY_PREFIX[name], F.col("i")).alias("row_key"),
                                       (~self.d.dirty(F.col("i"), name, self.clean)).alias("clean"))
            for name, n in sizes.items()
        }

    def signup(self, cust: Column) -> Column:
        return F.when(~self.d.dirty(cust, "customers", self.clean),
                      self.d.date_between(cust, "signup", F.lit(START), self.as_of))

    def order_customer(self, order: Column) -> Column:
        return self.d.int_between(order, "order_customer", 1, self.n_c)

    def order_dirty(self, order: Column) -> Column:
        return self.d.dirty(order, "orders", self.clean)

    def order_date(self, order: Column) -> Column:
        s = self.signup(self.order_customer(order))
        return F.when(~self.order_dirty(order), self.d.date_between(order, "order_date", s, self.as_of))

    def payment_date(self, i: Column) -> Column:
        o = self.order_date(i)
        return F.when(~self.d.dirty(i, "payments", self.clean), self.d.date_between(i, "paymnt_date", o, self.as_of))

    def customers(self) -> DataFrame:
        i, d = F.col("i"), self.d
        dirty = d.dirty(i, "customers", self.clean)
        first, last = d.pick(i, "first", FIRST_NAMES), d.pick(i, "last", LAST_NAMES)
        email = F.lower(F.concat(d.pick(i, "mail_first", FIRST_NAMES), d.pick(i, "mail_last", LAST_NAMES),
                                 _text(i), F.lit("@"), d.pick(i, "domain", DOMAINS)))
        bad_email = F.when(d.u(i, "bad_email") < 0.5, F.lit("invalid_email@@"))
        return self._rows(self.n_c).select(
            pad_id("CUST", i).alias("customer_id"),
            F.when(~dirty, first).alias("first_name"),
            F.when(~dirty, last).alias("last_name"),
            F.when(dirty, bad_email).otherwise(email).alias("email"),
            F.when(~dirty, d.pick(i, "city", self.values["city"])).alias("city"),
            _text(self.signup(i)).alias("signup_date"),
            _text(F.when(dirty, d.int_between(i, "age_bad", 100, 999)).otherwise(d.int_between(i, "age", 18, 70))).alias("age"),
            _text(F.when(~dirty, d.int_between(i, "score", 1, 10))).alias("customer_satisfaction_score"),
            _text(F.when(~dirty, d.int_between(i, "points", 0, 5000))).alias("loyalty_points"),
        )

    def products(self) -> DataFrame:
        i, d = F.col("i"), self.d
        dirty = d.dirty(i, "products", self.clean)
        name = F.concat_ws(" ", d.pick(i, "adj", ADJECTIVES), d.pick(i, "noun", NOUNS), _text(F.pmod(i, F.lit(100))))
        price = F.when(dirty, d.money(i, "price_bad", 10000, 99999)).otherwise(d.money(i, "price", 299, 4999))
        return self._rows(self.n_p).select(
            pad_id("PROD", i).alias("product_id"),
            F.when(dirty, F.lit("***")).otherwise(name).alias("name"),
            F.when(~dirty, d.pick(i, "category", self.values["category"])).alias("category"),
            F.format_string("%.2f", price).alias("price"),
            _text(F.when(~dirty, d.int_between(i, "stock", 0, 500))).alias("stock"),
            _text(F.when(~dirty, F.round(F.lit(1.0) + d.u(i, "rating") * 4.0, 1))).alias("rating"),
            _text(F.when(~dirty, d.int_between(i, "discount", 0, 50))).alias("discount_percent"),
            _text(F.when(~dirty, F.round(d.u(i, "returns") * 10.0, 1))).alias("return_rate"),
            F.when(~dirty, d.pick(i, "brand", self.values["brand"])).alias("brand"),
        )

    def orders(self) -> DataFrame:
        i, d = F.col("i"), self.d
        dirty = self.order_dirty(i)
        amount = F.when(dirty, d.money(i, "amount_bad", 10000, 99999)).otherwise(d.money(i, "amount", 299, 4999))

        def flag(tag: str, p: float) -> Column:
            return F.when(~dirty, F.when(d.u(i, tag) < p, F.lit("1")).otherwise(F.lit("0")))

        return self._rows(self.n_o).select(
            pad_id("ORD", i).alias("order_id"),
            F.when(~dirty, pad_id("CUST", self.order_customer(i))).alias("customer_id"),
            F.when(~dirty, pad_id("PROD", d.int_between(i, "order_product", 1, self.n_p))).alias("product_id"),
            _text(self.order_date(i)).alias("order_date"),
            F.format_string("%.2f", amount).alias("total_amount"),
            F.when(~dirty, d.pick(i, "pay_type", self.values["payment_type"])).alias("payment_type"),
            F.when(dirty, F.lit("***")).otherwise(d.pick(i, "status", ORDER_STATUSES)).alias("order_status"),
            flag("repeat", 0.3).alias("repeat_customer"),
            flag("cancel", 0.1).alias("cancellation_flag"),
        )

    def payments(self) -> DataFrame:
        i, d = F.col("i"), self.d
        dirty = d.dirty(i, "payments", self.clean)
        return self._rows(self.n_o).select(
            pad_id("PAY", i).alias("payment_id"),
            F.when(~dirty, pad_id("ORD", i)).alias("order_id"),
            _text(self.payment_date(i)).alias("paymnt_date"),
            F.when(dirty, F.lit("***")).otherwise(d.pick(i, "pay_type2", self.values["payment_type"])).alias("payment_type"),
            F.when(~dirty, d.pick(i, "pay_status", PAYMENT_STATUSES)).alias("payment_status"),
            F.when(~dirty, F.when(d.u(i, "refund") < 0.05, F.lit("1")).otherwise(F.lit("0"))).alias("refund_flag"),
        )

    def delivery(self) -> DataFrame:
        i, d = F.col("i"), self.d
        dirty = d.dirty(i, "delivery", self.clean)
        p = self.payment_date(i)
        return self._rows(self.n_o).select(
            pad_id("DEL", i).alias("delivery_id"),
            F.when(~dirty, pad_id("ORD", i)).alias("order_id"),
            _text(F.when(~dirty, d.date_between(i, "deliver_date", p, self.as_of))).alias("deliver_date"),
            F.when(~dirty, d.pick(i, "partner", self.values["delivery_partner"])).alias("delivery_partner"),
            F.when(dirty, F.lit("***")).otherwise(d.pick(i, "del_status", DELIVERY_STATUSES)).alias("delivery_status"),
            F.when(~dirty, d.pick(i, "feedback", FEEDBACK)).alias("customer_feedback"),
        )

    def tabs(self) -> dict[str, DataFrame]:
        return {"customers": self.customers(), "products": self.products(), "orders": self.orders(),
                "payments": self.payments(), "delivery": self.delivery()}


def write_tabs(tabs: dict[str, DataFrame], folder: str) -> None:
    for name, df in tabs.items():
        df.write.mode("overwrite").parquet(f"{folder}/{S.BY_NAME[name].tab}.parquet")
