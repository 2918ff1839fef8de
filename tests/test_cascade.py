"""What falls with a rejected customer."""

from tessera import schemas as S
from tessera.plans.cleaning import reject_cascade
from tests.edge_tabs import raw_frames


def test_cascade_needs_no_products_and_counts_through_orders(spark, scratch):
    # Made-up payments and deliveries of an order whose customer is too old.
    more = {"payments": [("Y8", "O4", None, None, None, None), ("Y9", "O4", None, None, None, None),
                         (None, "O4", None, None, None, None)],
            "delivery": [("D8", "O4", None, None, None, None)]}
    for name, df in raw_frames(spark).items():
        t = S.BY_NAME[name]
        if name in more:
            df = df.unionByName(spark.createDataFrame(more[name], S.raw_schema(t)))
        if name != "products":
            df.write.parquet(f"{scratch}/{t.tab}.parquet")
    rows = {r.customer_id: (r.orders, r.payments, r.deliveries) for r in reject_cascade(spark, scratch).collect()}
    assert rows == {"C5": (1, 2, 1), "C6": (0, 0, 0)}
