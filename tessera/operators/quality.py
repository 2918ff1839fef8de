"""Silver: ordered quality rules, cascading rejections and the audit trail.

Within a table the rules run in order and the first failure decides a row's
fate: kept, rejected with an exact reason (audited), or removed without an audit
row. Children are checked against the cleaned parent tables: orders against
customers, payments against orders, deliveries against orders and payments.

Every table is tagged in one pass: a single ``when`` chain names the first
failing rule of each row, after one left join to its parent lookup. The lookup
holds one row per parent key (the key and the latest parent date), so repeated
parent keys cannot multiply child rows, and a heavily used key meets exactly one
parent row. Rows with a NULL foreign key cannot match, so they are spread over
many partitions by a salt instead of landing together in one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas as S
from tessera.functions.payload import PARENT_DATE, payload_key, row_json
from tessera.operators.bronze import strip_table, union_all
from tessera.operators.joins import chronology_violations

DROPPED = "(removed without audit)"
REASON, OUTCOME = "_reason", "outcome"
VALID, REJECTED, DROP = "valid", "rejected", "dropped"
PARENT_FOUND, PARENT_DATE_COL = "_parent_found", "_parent_date"

#: A tagged table: the cleaned rows with the reason and the outcome of the rules.
TAGGED_SCHEMAS = {
    t.name: T.StructType([*t.schema.fields, T.StructField(REASON, T.StringType()), T.StructField(OUTCOME, T.StringType())])
    for t in S.ALL_TABLES
}

# Salt buckets for rows whose foreign key is NULL, and for rows of a hot foreign key.
NULL_KEY_SALT = 64
HOT_KEY_SALT = 32


@dataclass(frozen=True)
class Rule:
    """One quality rule: rows where ``fails`` is true leave with ``reason``.

    A rule without a reason removes its rows silently. A NULL condition counts
    as passing, so each rule states its NULL policy explicitly.
    """

    reason: str | None
    fails: Callable[[], Column]


def _c(name: str) -> Column:
    return F.col(name)


def _fk_missing() -> Column:
    return ~F.coalesce(_c(PARENT_FOUND), F.lit(False))


# Reasons are output data: they must stay exactly as written here.
CUSTOMER_RULES = (
    Rule("NULL customer_id", lambda: _c("customer_id").isNull()),
    Rule("Invalid age", lambda: (_c("age") < 0) | (_c("age") > 100)),
)
PRODUCT_RULES = (
    Rule("NULL product_id", lambda: _c("product_id").isNull()),
    Rule(None, lambda: _c("price").isNull()),
    Rule("Invalid price", lambda: _c("price") <= 0),
    Rule(None, lambda: _c("stock").isNull()),
    Rule("Invalid stock", lambda: _c("stock") < 0),
)
ORDER_RULES = (
    Rule("NULL order_id", lambda: _c("order_id").isNull()),
    Rule("Invalid customer_id FK", _fk_missing),
    Rule(None, lambda: _c("total_amount").isNull()),
    Rule("Invalid total_amount", lambda: _c("total_amount") <= 0),
    Rule("order_date < signup_date", lambda: _c("order_date") < _c(PARENT_DATE_COL)),
)
PAYMENT_RULES = (
    Rule("NULL payment_id", lambda: _c("payment_id").isNull()),
    Rule("Invalid order_id FK", _fk_missing),
    Rule("paymnt_date < order_date", lambda: _c("paymnt_date") < _c(PARENT_DATE_COL)),
)
DELIVERY_RULES = (
    Rule("NULL delivery_id", lambda: _c("delivery_id").isNull()),
    Rule("Invalid order_id FK", _fk_missing),
    Rule("deliver_date < paymnt_date", lambda: _c("deliver_date") < _c(PARENT_DATE_COL)),
)

RULES = {
    "customers": CUSTOMER_RULES,
    "products": PRODUCT_RULES,
    "orders": ORDER_RULES,
    "payments": PAYMENT_RULES,
    "delivery": DELIVERY_RULES,
}

# Date rules: (child date, reason) per table; the parent date name is PARENT_DATE.
DATE_RULES = {
    "orders": ("order_date", "order_date < signup_date"),
    "payments": ("paymnt_date", "paymnt_date < order_date"),
    "delivery": ("deliver_date", "deliver_date < paymnt_date"),
}
# Foreign key of each child table.
PARENT_KEY = {"orders": "customer_id", "payments": "order_id", "delivery": "order_id"}


def hot_foreign_keys(raw: dict[str, DataFrame]) -> dict[str, list[str]]:
    """Hot foreign keys of each child tab, found from a sample of its raw key column."""
    return {name: hot_keys(raw[name], key) for name, key in PARENT_KEY.items()}


def first_failure(rules: tuple[Rule, ...]) -> Column:
    """The reason of the first failing rule, DROPPED for a silent removal, else NULL."""
    expr = None
    for r in rules:
        label = F.lit(r.reason if r.reason is not None else DROPPED)
        expr = F.when(r.fails(), label) if expr is None else expr.when(r.fails(), label)
    return expr


def outcome_of(reason: Column) -> Column:
    return F.when(reason.isNull(), VALID).when(reason == DROPPED, DROP).otherwise(REJECTED)


def tag(df: DataFrame, table: S.Table, rules: tuple[Rule, ...]) -> DataFrame:
    reason = first_failure(rules)
    return df.select(*table.names, reason.alias(REASON)).withColumn(OUTCOME, outcome_of(F.col(REASON)))


def parent_rows(silver: Mapping[str, DataFrame], name: str) -> DataFrame:
    """The silver rows that decide about a child table's rows: the parent's key and date.

    Every silver payment belongs to a silver order, so for deliveries both are stacked: an order without a payment
    still counts as found.
    """
    if name == "delivery":
        unpaid = silver["orders"].select("order_id", F.lit(None).cast(T.DateType()).alias("paymnt_date"))
        return unpaid.unionByName(silver["payments"].select("order_id", "paymnt_date"))
    parent = {"orders": "customers", "payments": "orders"}[name]
    return silver[parent].select(PARENT_KEY[name], PARENT_DATE[name])


def parent_lookup(rows: DataFrame, key: str, date: str | None) -> DataFrame:
    """One row per parent key with the latest parent date (partial aggregation)."""
    d = F.max(date) if date else F.lit(None).cast(T.DateType())
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(d.cast(T.DateType()).alias(PARENT_DATE_COL))


def attach_parent(child: DataFrame, lookup: DataFrame, key: str, hot: list[str] | None = None) -> DataFrame:
    """Left join of the child to a one-row-per-key lookup.

    NULL keys cannot match, so their rows are spread over salt buckets. Rows of
    a hot key (one that holds a large share of the child) are spread over salts
    as well, and that key's single lookup row is repeated once per salt, so no
    task receives the whole group.
    """
    cols = child.columns
    spread = F.xxhash64(*cols)
    hot = sorted(set(hot or []))
    salt = F.when(F.col(key).isNull(), F.pmod(spread, F.lit(NULL_KEY_SALT)))
    if hot:
        salt = salt.when(F.col(key).isin(hot), F.pmod(spread, F.lit(HOT_KEY_SALT)))
    left = child.withColumn("_salt", salt.otherwise(F.lit(0)).cast("int"))
    salts = F.array(F.lit(0))
    if hot:
        salts = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(HOT_KEY_SALT - 1))).otherwise(salts)
    right = lookup.withColumn("_salt", F.explode(salts)).withColumn("_salt", F.col("_salt").cast("int"))
    right = right.withColumn(PARENT_FOUND, F.lit(True))
    return left.join(right, [key, "_salt"], "left").drop("_salt")


def hot_keys(raw: DataFrame, column: str, share: float = 0.01, fraction: float = 0.01, seed: int = 17,
             most: int = 100) -> list[str]:
    """Keys holding at least ``share`` of a sample of the raw tab; at most ``most`` keys.

    Only the key column is scanned, and only a sample of it is counted, so the
    cost is a fraction of one pass; the list is bounded by ``most``.
    """
    from tessera.functions.cells import strip_text

    sampled = raw.select(strip_text(column).alias("k")).sample(fraction=fraction, seed=seed)
    top = (sampled.where(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc()).limit(most).collect())
    total = sum(r.n for r in top)
    if total == 0:
        return []
    seen = sampled.count()
    return [r.k for r in top if r.n >= max(5, share * seen)]


def valid(tagged: DataFrame, table: S.Table) -> DataFrame:
    return tagged.where(F.col(OUTCOME) == VALID).select(*table.names)


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drops rows in which every column is NULL. After the key rules no such row is
    left in silver, since its NULL key was rejected first."""
    return df.dropna(how="all")


#: Keeps a table: takes its name and a function that builds it, and returns the table to go on with.
Materialize = Callable[[str, Callable[[], DataFrame]], DataFrame]


def _as_is(_name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return build()


class Cleaning:
    """The tagged tables of one cleaning run, each built the first time it is needed.

    ``materialize`` decides how a tagged table is kept before its children use
    it: left lazy, or written to shared storage and read back. The latter cuts the
    lineage, so a table that feeds several children and writes is computed once.
    """

    def __init__(self, bronze: Mapping[str, DataFrame], materialize: Materialize = _as_is,
                 hot: Mapping[str, list[str]] | None = None):
        self._bronze = bronze
        self._materialize = materialize
        self._hot = {} if hot is None else hot
        self._tagged: dict[str, DataFrame] = {}
        self.tagged = _Tagged(self)

    def _stripped(self, name: str) -> DataFrame:
        return strip_table(self._bronze[name], S.BY_NAME[name])

    def _build(self, name: str) -> DataFrame:
        if name == "customers":
            return tag(self._stripped("customers"), S.CUSTOMERS, CUSTOMER_RULES)
        if name == "products":
            return tag(self._stripped("products"), S.PRODUCTS, PRODUCT_RULES)
        key, date = PARENT_KEY[name], PARENT_DATE[name]
        lookup = parent_lookup(parent_rows(self.silver_tables(), name), key, date)
        child = attach_parent(self._stripped(name), lookup, key, self._hot.get(name))
        return tag(child, S.BY_NAME[name], RULES[name])

    def tagged_table(self, name: str) -> DataFrame:
        if name not in self._tagged:
            self._tagged[name] = self._materialize(name, lambda: self._build(name))
        return self._tagged[name]

    def silver(self, name: str) -> DataFrame:
        return valid(self.tagged_table(name), S.BY_NAME[name])

    def silver_tables(self) -> Mapping[str, DataFrame]:
        """The five silver tables by name; each is built only when looked up."""
        return LazyTables([t.name for t in S.ALL_TABLES], self.silver)

    def _date_parents(self, name: str) -> DataFrame:
        parent = {"orders": "customers", "payments": "orders", "delivery": "payments"}[name]
        key, pdate = PARENT_KEY[name], PARENT_DATE[name]
        return self.silver(parent).select(key, pdate).where(F.col(key).isNotNull() & F.col(pdate).isNotNull())

    def audit_rows(self, name: str) -> DataFrame:
        """(table_name, reason, row_data) per rejection of one table.

        A date rule writes one row per parent row dated after the child, with the
        parent's date added to the payload.
        """
        table = S.BY_NAME[name]
        rejected = self.tagged_table(name).where(F.col(OUTCOME) == REJECTED)
        cols = table.names
        if name not in DATE_RULES:
            return rejected.select(F.lit(name).alias("table_name"), F.col(REASON).alias("reason"),
                                   row_json(cols).alias("row_data"))
        child_date, date_reason = DATE_RULES[name]
        key, pdate = PARENT_KEY[name], PARENT_DATE[name]
        plain = rejected.where(F.col(REASON) != date_reason).select(
            F.lit(name).alias("table_name"), F.col(REASON).alias("reason"), row_json(cols).alias("row_data")
        )
        dated = (
            chronology_violations(rejected.where(F.col(REASON) == date_reason).select(*cols),
                                  self._date_parents(name), key, child_date, pdate)
            .select(F.lit(name).alias("table_name"), F.lit(date_reason).alias("reason"),
                    row_json(cols + [pdate]).alias("row_data"))
        )
        return plain.unionByName(dated)

    def rejected_rows(self, run_time: datetime) -> DataFrame:
        """This run's audit rows with an id unique within the run and the run's time."""
        rows = union_all([self.audit_rows(t.name) for t in S.ALL_TABLES])
        return rows.select(
            F.monotonically_increasing_id().alias("id"),
            "table_name",
            "reason",
            "row_data",
            F.lit(run_time).cast(T.TimestampType()).alias("created_at"),
        )

    def counts(self) -> DataFrame:
        """rows_in, rows_valid, rows_rejected, rows_dropped per table."""
        frames = [
            self.tagged_table(t.name).select(F.lit(t.name).alias("table_name"), OUTCOME) for t in S.ALL_TABLES
        ]
        return (
            union_all(frames)
            .groupBy("table_name")
            .agg(
                F.count(F.lit(1)).alias("rows_in"),
                F.count_if(F.col(OUTCOME) == VALID).alias("rows_valid"),
                F.count_if(F.col(OUTCOME) == REJECTED).alias("rows_rejected"),
                F.count_if(F.col(OUTCOME) == DROP).alias("rows_dropped"),
            )
        )


class LazyTables(Mapping):
    """A read-only mapping whose values are produced on first lookup and kept."""

    def __init__(self, names: list[str], make: Callable[[str], object]):
        self._names, self._make, self._made = list(names), make, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._made:
            self._made[name] = self._make(name)
        return self._made[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class _Tagged:
    """Read access to the tagged tables by name, building each on first use."""

    def __init__(self, cleaning: Cleaning):
        self._cleaning = cleaning

    def __getitem__(self, name: str) -> DataFrame:
        return self._cleaning.tagged_table(name)


def rejection_summary(rejected_rows: DataFrame) -> DataFrame:
    """Audit rows and distinct rejected keys per table and reason."""
    return rejected_rows.groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(payload_key("table_name", "row_data")).alias("distinct_keys"),
    )
