from tessera import schemas as S
from tessera.operators import joins as J
from tessera.sources.store import Warehouse


def test_anti_join_keeps_null_keys_and_semi_join_drops_them(spark):
    child = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int")
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    assert sorted(r.v for r in J.anti_join(child, parent, "k").collect()) == [2, 3]
    assert [r.v for r in J.semi_join(child, parent, "k").collect()] == [1]


def test_chronology_violations_one_row_per_later_parent(spark):
    child = spark.createDataFrame([("a", "2020-01-05"), ("b", "2020-01-01")], "k string, d string") \
        .selectExpr("k", "to_date(d) AS d")
    parent = spark.createDataFrame([("a", "2020-01-06"), ("a", "2020-01-07"), ("a", "2020-01-01"), ("b", None)],
                                   "k string, pd string").selectExpr("k", "to_date(pd) AS pd")
    got = sorted((r.k, str(r.pd)) for r in J.chronology_violations(child, parent, "k", "d", "pd").collect())
    assert got == [("a", "2020-01-06"), ("a", "2020-01-07")]


def test_lookup_and_attach_keep_unmatched_rows(spark):
    dim = spark.createDataFrame([("a",), ("b",)], "k string")
    metrics = spark.createDataFrame([("a", 5)], "k string, n int")
    got = sorted(((r.k, r.n) for r in J.attach_metrics(dim, metrics, "k").collect()), key=str)
    assert got == [("a", 5), ("b", None)]
    assert J.lookup_join(dim, metrics, "k", ["n"]).count() == 2


def test_reset_publishes_empty_typed_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.reset("bronze", "v0", {t.name: t.schema for t in S.ALL_TABLES})
    assert wh.current_version("bronze") == "v0"
    df = wh.read("bronze", "orders", S.ORDERS.schema)
    assert df.count() == 0 and df.schema == S.ORDERS.schema
