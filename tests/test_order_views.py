"""Order facts, reconciliation, cohorts, typing losses, follow-up and the dashboard page on rows written out by hand.

All rows are made up for the tests.
"""

from datetime import date
from decimal import Decimal

import pytest

from tessera import schemas as S
from tessera.operators import audit as A
from tessera.operators import bronze as B
from tessera.operators import dashboard as D
from tessera.operators import orders as O
from tessera.operators.dashboard_page import dashboard_page, largest_brand
from tessera.operators.quality import Cleaning


def frame(spark, table, rows):
    """A typed table from a few named columns per row; the others are NULL, flags false."""
    blank = {c.name: False if c.kind == S.FLAG else None for c in table.columns}
    return spark.createDataFrame([tuple({**blank, **row}.values()) for row in rows], table.schema)


@pytest.fixture(scope="module")
def shop(spark):
    d = date.fromisoformat
    return {
        "customers": frame(spark, S.CUSTOMERS, [
            dict(customer_id="C1", age=30, city="Harlow Bay", signup_date=d("2024-01-15")),
            dict(customer_id="C2", age=60, city="Nesbridge", signup_date=d("2024-01-20")),
            dict(customer_id="C3", age=30, signup_date=d("2024-02-01")),
            dict(customer_id="C3", age=31, signup_date=d("2024-03-01")),
            dict(customer_id="C4", age=30, signup_date=d("2024-05-01")),
            dict(customer_id="C5", age=30)]),
        "products": frame(spark, S.PRODUCTS, [
            dict(product_id="P1", name="Tee", category="Topwear", brand="B", price=Decimal("10.00"), stock=1),
            dict(product_id="P2", name="Cap", category="Hats", brand="A", price=Decimal("5.00"), rating=Decimal("4.0"), stock=1),
            dict(product_id="P3", name="Hat", category="Hats", brand="A", price=Decimal("6.00"), rating=Decimal("2.0"), stock=1)]),
        "orders": frame(spark, S.ORDERS, [
            dict(order_id="O1", customer_id="C1", product_id="P2", order_date=d("2024-01-31"), total_amount=Decimal("5.00"), order_status="Delivered"),
            dict(order_id="O2", customer_id="C1", product_id="P1", order_date=d("2024-03-01"), total_amount=Decimal("7.00"), order_status="Cancelled"),
            dict(order_id="O3", customer_id="C2", product_id="P9", order_date=d("2024-03-31"), total_amount=Decimal("1.00"), cancellation_flag=True),
            dict(order_id="O4", customer_id="C3", product_id=None, order_date=None, total_amount=Decimal("2.00")),
            dict(order_id="O4", customer_id="C3", product_id="P3", order_date=d("2024-03-02"), total_amount=Decimal("3.00"))]),
        "payments": frame(spark, S.PAYMENTS, [
            dict(payment_id="Y1", order_id="O1", paymnt_date=d("2024-02-01"), payment_status="Success"),
            dict(payment_id="Y2", order_id="O1", paymnt_date=None, payment_status="Success"),
            dict(payment_id="Y3", order_id="O2", payment_status="Success", refund_flag=True),
            dict(payment_id="Y4", order_id="O3", payment_status="Success"),
            dict(payment_id="Y5", order_id="O4", payment_status="success")]),
        "delivery": frame(spark, S.DELIVERY, [
            dict(delivery_id="D1", order_id="O1", deliver_date=d("2024-02-03"), delivery_status="Delivered"),
            dict(delivery_id="D2", order_id="O1", deliver_date=d("2025-01-01"), delivery_status="Delivered"),
            dict(delivery_id="D3", order_id="O3", delivery_status="Returned"),
            dict(delivery_id="D4", order_id="O4", delivery_status="Delivered")]),
    }


def test_every_order_has_one_row_of_facts(shop):
    found = O.order_facts(**shop)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in O.ORDER_FACTS_SCHEMA]
    rows = found.orderBy("order_id", "total_amount").collect()
    assert [(r.order_id, r.payments, r.deliveries, r.delivered) for r in rows] == [
        ("O1", 2, 2, 2), ("O2", 1, 0, 0), ("O3", 1, 1, 0), ("O4", 1, 1, 1), ("O4", 1, 1, 1)]
    assert [(r.age_group, r.city, r.brand) for r in rows] == [
        ("26-35", "Harlow Bay", "A"), ("26-35", "Harlow Bay", "B"), ("56+", "Nesbridge", None), (None, None, None), (None, None, "A")]
    assert rows[0].last_paymnt_date == date(2024, 2, 1) and rows[0].last_deliver_date == date(2025, 1, 1)
    assert sum(r.total_amount for r in rows) == Decimal("18.00")


def test_issues_of_orders(shop):
    found = O.reconcile_orders(shop["orders"], shop["payments"], shop["delivery"]).collect()
    assert sorted((r.order_id, r.issue, r.paid, r.delivered, r.returned) for r in found) == [
        ("O1", "paid_twice", 2, 2, 0), ("O3", "cancelled_paid", 1, 0, 1), ("O3", "returned_paid", 1, 0, 1),
        ("O4", "delivered_unpaid", 0, 1, 0), ("O4", "delivered_unpaid", 0, 1, 0)]


def test_cohorts_have_a_row_for_every_month(shop):
    found = D.cohort_retention(shop["customers"], shop["orders"]).collect()
    assert {(r.cohort_month.month, r.month_number): (r.cohort_size, r.active_customers, r.orders, r.revenue, r.retention) for r in found} == {
        (1, 0): (2, 1, 1, Decimal("5.00"), 0.5), (1, 1): (2, 0, 0, Decimal("0.00"), 0.0), (1, 2): (2, 2, 2, Decimal("8.00"), 1.0),
        (2, 0): (1, 0, 0, Decimal("0.00"), 0.0), (2, 1): (1, 1, 1, Decimal("3.00"), 1.0)}
    assert D.cohort_retention(shop["customers"], shop["orders"].where("false")).count() == 0


def test_lost_cells(spark):
    row = dict.fromkeys(S.PRODUCTS.names)
    cells = [dict(stock=" *** "), dict(stock="25.5"), dict(stock="99999999999"), dict(price="1.234"), dict(rating="12"), dict(name="***")]
    products = spark.createDataFrame([tuple({**row, "product_id": f"P{i}", **c}.values()) for i, c in enumerate(cells)], S.raw_schema(S.PRODUCTS))
    assert sorted(tuple(r) for r in B.typing_losses(products, S.PRODUCTS).collect()) == [
        ("products", "stock", "***", 1), ("products", "stock", "99999999999", 1)]
    assert [(r.column_name, r.rule) for r in B.violations(products, S.PRODUCTS).orderBy("row_key").collect()] == [("stock", "fraction"), ("rating", "precision")]
    row = dict.fromkeys(S.PAYMENTS.names)
    cells = [dict(refund_flag="yes"), dict(refund_flag="yes "), dict(refund_flag="TRUE"), dict(refund_flag="0.0"), dict(refund_flag="2"),
             dict(paymnt_date="2/30/2021"), dict(paymnt_date="2/3/2021 4:05:06")]
    payments = spark.createDataFrame([tuple({**row, "payment_id": f"Y{i}", **c}.values()) for i, c in enumerate(cells)], S.raw_schema(S.PAYMENTS))
    assert sorted(tuple(r)[1:] for r in B.typing_losses(payments, S.PAYMENTS).collect()) == [
        ("paymnt_date", "2/30/2021", 1), ("refund_flag", "2", 1), ("refund_flag", "yes", 2)]


def test_follow_up_of_quarantined_rows(spark, shop):
    bronze = shop | {"products": frame(spark, S.PRODUCTS, [dict(product_id="P1", price=Decimal("-1.00")), dict(product_id="P2")]),
                     "customers": frame(spark, S.CUSTOMERS, [dict(customer_id=" C1 ", age=30)])}
    log = [(1, "products", "Invalid stock", '{"product_id": "P1"}'), (2, "products", "Invalid price", '{"product_id": " P1"}'),
           (3, "products", "Invalid price", '{"product_id": "P2"}'), (4, "products", "Invalid price", '{"product_id": "P3"}'),
           (5, "customers", "Invalid age", '{"customer_id": "C1"}'), (6, "customers", "Invalid age", '{"customer_id": null}'),
           (7, "customers", "Invalid age", "no object")]
    logged = spark.createDataFrame([(*r, None) for r in log], S.AUDIT_SCHEMA)
    found = A.quarantine_followup(logged, Cleaning(bronze).tagged).collect()
    assert sorted((r.row_key, r.times, r.last_reason, r.status, r.current_reason) for r in found) == [
        ("C1", 1, "Invalid age", "fixed", None), ("P1", 2, "Invalid price", "rejected", "Invalid price"),
        ("P2", 1, "Invalid price", "dropped", None), ("P3", 1, "Invalid price", "gone", None)]


def test_all_charts_share_one_slice(shop):
    assert largest_brand(shop["products"]) == "A"
    tables = [shop[name] for name in ("customers", "products", "orders", "delivery")]
    page = dashboard_page(*tables, lambda df, name: df, age_group_value="26-35", year=2024, brand="A")
    found = {(r.chart, r.label, r.sublabel, r.measure): r.value for r in page.collect()}
    assert {k[1]: v for k, v in found.items() if k[0] == "new_customers_by_month"} == {"2024-01-01": 1, "2024-02-01": 1, "2024-03-01": 1}
    assert {k[1]: v for k, v in found.items() if k[3] == "customers"} == {"Inactive": 2, "Active": 4 - 1, "Repeat": 0}
    assert {(k[1], k[3]): v for k, v in found.items() if k[0] == "orders_vs_deliveries_by_month" and v} == {
        ("2024-01-01", "orders"): 1, ("2024-02-01", "delivered"): 1, ("2024-03-01", "orders"): 1}
    assert {k[2]: v for k, v in found.items() if k[3] == "revenue"} == {"Cap": 5, "Hat": 3}
    assert found["rating_by_category", "Hats", None, "avg_rating"] == 3 and found["net_revenue_by_brand", "A", None, "total_price"] == 11
