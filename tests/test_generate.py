"""The synthetic tabs: the same rows under any partitioning, about one dirty row in ten."""

import json

from tessera import schemas as S
from tessera.operators.bronze import bronze_table
from tessera.operators.generate import ShopGenerator
from tessera.operators.quality import Cleaning
from tessera.plans.base import raw_tabs
from tessera.plans.synthetic import generated_tabs


def test_partitioning_does_not_change_rows(spark):
    gen = ShopGenerator(spark, 300, 50, 900, seed=5)
    a = sorted(gen.orders().collect())
    b = sorted(gen.orders().repartition(7).collect())
    spark.conf.set("spark.default.parallelism", "3")
    c = sorted(ShopGenerator(spark, 300, 50, 900, seed=5).orders().collect())
    assert a == b == c
    assert sorted(ShopGenerator(spark, 300, 50, 900, seed=6).orders().collect()) != a


def test_rejection_rates_follow_the_dirty_share(spark):
    gen = ShopGenerator(spark, 4000, 1000, 8000, seed=1)
    tabs = gen.tabs()
    counts = {r.table_name: r for r in Cleaning({n: bronze_table(df, S.BY_NAME[n]) for n, df in tabs.items()}).counts().collect()}
    share = {n: 1 - r.rows_valid / r.rows_in for n, r in counts.items()}
    assert 0.08 < share["customers"] < 0.12
    assert 0.08 < share["products"] < 0.12
    assert 0.16 < share["orders"] < 0.22
    assert 0.24 < share["payments"] < 0.30


def test_children_are_dated_after_parents(spark):
    gen = ShopGenerator(spark, 200, 20, 600, seed=3)
    tabs = {n: bronze_table(df, S.BY_NAME[n]) for n, df in gen.tabs().items()}
    c = Cleaning(tabs)
    rejected = {r.reason for r in c.rejected_rows(None).collect()}
    assert "order_date < signup_date" not in rejected and "paymnt_date < order_date" not in rejected


def test_generated_tabs_load_and_keep_their_promises(spark, small):
    """Cities and the like come from the given tabs; dates follow each other or are blank."""
    found = generated_tabs(spark, small, rows=1000)
    rows = {(r.table_name, r.row_number): (r.clean, json.loads(r.row_data)) for r in found.collect()}
    assert len(rows) == 5000
    assert sorted(found.collect()) == sorted(generated_tabs(spark, small, rows=1000).repartition(3).collect())
    cities = {r[0].strip() for r in raw_tabs(spark, small)["customers"].select("city").distinct().collect() if r[0]}
    for (table, i), (clean, cells) in rows.items():
        if not clean:
            assert not [v for k, v in cells.items() if v and (k.endswith("_date") or k.endswith("_id") and k != S.BY_NAME[table].key)]
            assert table != "customers" or 100 <= int(cells["age"]) <= 999
        elif table == "customers":
            assert cells["city"] in cities
        elif table == "orders":
            signup = rows["customers", int(cells["customer_id"][4:])][1]["signup_date"]
            assert (cells["order_date"] or "") >= (signup or "") and bool(cells["order_date"]) == bool(signup)
        elif table in ("payments", "delivery"):
            before, date = {"payments": ("orders", "order_date"), "delivery": ("payments", "paymnt_date")}[table]
            own, earlier = cells["paymnt_date" if table == "payments" else "deliver_date"], rows[before, i][1][date]
            assert cells["order_id"] == f"ORD{i:03d}" and (own or "") >= (earlier or "") and bool(own) == bool(earlier)
    for table in S.BY_NAME:
        assert 850 < sum(clean for (name, _), (clean, _) in rows.items() if name == table) < 950
