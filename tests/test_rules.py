"""Every silver rule, boundary and NULL policy on the hand-written edge tabs."""

import json

import pytest
from pyspark.sql import functions as F

from tessera import schemas as S
from tessera.operators import bronze as B
from tessera.operators import gold as G
from tessera.operators.bronze import bronze_table
from tessera.operators.quality import Cleaning, rejection_summary
from tests.edge_tabs import raw_frames
from tessera.plans.base import run_time


@pytest.fixture(scope="module")
def cleaned(spark):
    raw = raw_frames(spark)
    return Cleaning({n: bronze_table(df, S.BY_NAME[n]) for n, df in raw.items()})


def keys(df, key):
    return sorted(r[0] for r in df.select(key).collect())


def test_silver_rows(cleaned):
    assert keys(cleaned.silver("customers"), "customer_id") == ["C1", "C2", "C3", "C4"]
    assert keys(cleaned.silver("products"), "product_id") == ["P1", "P2"]
    assert keys(cleaned.silver("orders"), "order_id") == ["O1", "O2", "O3"]
    assert keys(cleaned.silver("payments"), "payment_id") == ["Y1", "Y2", "Y5"]
    assert keys(cleaned.silver("delivery"), "delivery_id") == ["D1", "D4"]


def test_audit_rows_and_drops(cleaned):
    audit = cleaned.rejected_rows(run_time())
    per_table = {r.table_name: r["count"] for r in audit.groupBy("table_name").count().collect()}
    assert per_table == {"customers": 3, "products": 3, "orders": 5, "payments": 3, "delivery": 5}
    counts = {r.table_name: r for r in cleaned.counts().collect()}
    assert sum(r.rows_dropped for r in counts.values()) == 3
    for r in counts.values():
        assert r.rows_in == r.rows_valid + r.rows_rejected + r.rows_dropped
    assert counts["orders"].rows_in == 9  # the pasted row is loaded once


def test_first_failure_wins(cleaned):
    audit = {(r.table_name, json.loads(r.row_data).get(S.BY_NAME[r.table_name].key)): r.reason
             for r in cleaned.rejected_rows(run_time()).collect()}
    assert audit[("customers", None)] == "NULL customer_id"
    assert audit[("products", "P3")] == "Invalid price"
    assert audit[("orders", "O4")] == "Invalid customer_id FK"
    assert audit[("orders", "O5")] == "Invalid customer_id FK"
    assert audit[("orders", "O8")] == "order_date < signup_date"
    assert audit[("payments", "Y4")] == "Invalid order_id FK"
    assert audit[("delivery", "D5")] == "Invalid order_id FK"


def test_date_rule_payloads_carry_the_parent_date(cleaned):
    rows = cleaned.rejected_rows(run_time()).where(F.col("reason") == "deliver_date < paymnt_date").collect()
    pairs = sorted((json.loads(r.row_data)["delivery_id"], json.loads(r.row_data)["paymnt_date"]) for r in rows)
    assert pairs == [("D2", "2020-01-15"), ("D3", "2020-01-12"), ("D3", "2020-01-15")]
    o8 = cleaned.rejected_rows(run_time()).where(F.col("reason") == "order_date < signup_date").first()
    payload = json.loads(o8.row_data)
    assert payload["signup_date"] == "2020-01-10" and payload["total_amount"] == 10.0
    assert payload["repeat_customer"] is False and "payment_type" in payload


def test_summary_counts_audit_rows_and_keys(cleaned):
    s = {(r.table_name, r.reason): (r.rows, r.distinct_keys)
         for r in rejection_summary(cleaned.rejected_rows(run_time())).collect()}
    assert s[("delivery", "deliver_date < paymnt_date")] == (3, 2)
    assert s[("customers", "NULL customer_id")] == (1, 0)


def test_customer_agg(cleaned):
    s = cleaned.silver_tables()
    got = {r.customer_id: r for r in G.customer_agg(s["customers"], s["orders"], s["payments"], s["delivery"]).collect()}
    assert (got["C1"].total_orders, got["C1"].avg_order_amount, got["C1"].total_payments, got["C1"].total_deliveries) == (
        2, 75.0, 3, 1)
    assert (got["C3"].total_orders, got["C3"].avg_order_amount, got["C3"].total_payments, got["C3"].total_deliveries) == (
        1, 30.0, 0, 1)
    assert got["C4"].age == 0 and got["C4"].total_orders == 0 and got["C4"].avg_order_amount == 0.0
    assert got["C3"].signup_date is None
    assert got["C2"].city == "Nesbridge"


def test_product_agg(cleaned):
    s = cleaned.silver_tables()
    got = {r.product_id: (r.total_sold, float(r.total_revenue)) for r in G.product_agg(s["products"], s["orders"]).collect()}
    assert got == {"P1": (2, 130.0), "P2": (0, 0.0)}


def test_cleaning_twice_changes_nothing(cleaned):
    again = Cleaning(cleaned.silver_tables())
    for r in again.counts().collect():
        assert r.rows_valid == r.rows_in and r.rows_rejected == 0 and r.rows_dropped == 0
    for name in ("customers", "orders", "delivery"):
        assert sorted(again.silver(name).collect()) == sorted(cleaned.silver(name).collect())


def test_salting_hot_keys_changes_nothing(spark, cleaned):
    from tessera.operators.quality import hot_keys

    raw = raw_frames(spark)
    bronze = {n: bronze_table(df, S.BY_NAME[n]) for n, df in raw.items()}
    salted = Cleaning(bronze, hot={"orders": ["C1", "C5"], "payments": ["O1"], "delivery": ["O1", "O7"]})
    for name in ("orders", "payments", "delivery"):
        assert sorted(salted.tagged_table(name).collect(), key=str) == sorted(cleaned.tagged_table(name).collect(), key=str)
    assert hot_keys(raw["orders"], "customer_id", share=0.3, fraction=1.0) == ["C1"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_dealt_out_before_they_are_compared(spark):
    rows = spark.createDataFrame([("PAY1", "ORD1", None, "Card", "Success", "0")] * 3, S.raw_schema(S.PAYMENTS))
    distinct = B.distinct_rows(rows, S.PAYMENTS)
    assert "Aggregate" not in _plan(distinct).split("Exchange", 1)[1]
    assert distinct.count() == 1


def test_stored_rows_without_repeats_are_not_shuffled(spark, scratch, monkeypatch):
    def stored(name, rows):
        spark.createDataFrame(rows, S.raw_schema(S.PAYMENTS)).write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    once = [("P1", "O1", "2024-01-01", "Card", "Success", "0"), ("P1", "O1", "2024-01-01", "Card", None, "0"), (None,) * 6]
    alone = B.distinct_stored_rows(stored("once", once), S.PAYMENTS)
    assert "Exchange" not in _plan(alone) and {tuple(r) for r in alone.collect()} == set(once)
    repeated = stored("repeated", once * 3 + [("P2", None, None, "Card", None, None), ("P2", None, None, None, "Card", None)])
    for most in (B.MOST_REPEATED, 1):
        monkeypatch.setattr(B, "MOST_REPEATED", most)
        found = [tuple(r) for r in B.distinct_stored_rows(repeated, S.PAYMENTS).collect()]
        assert len(found) == 5 and set(found) == {tuple(r) for r in repeated.collect()}
