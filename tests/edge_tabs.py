"""Hand-written raw tabs covering every rule, boundary and NULL policy.

All rows are made up for the tests. Cells are text, as in the raw tabs.
"""

from tessera import schemas as S

CUSTOMERS = [
    ("C1", "Ana", "Lee, \"Jr\"", "a@example.com", "Harlow Bay", "2020-01-10", "30", "7", "100"),
    ("C2", "Bo", "Kim", "b@example.com", " Nesbridge\t", "2020-01-10", "0", "5", "10"),
    ("C3", "Cy", "Roe", "c@example.com", "Nesbridge", None, "100", "", ""),
    ("C4", "Di", "Fox", "d@example.com", "Harlow Bay", "1/10/2020", "", "9", "1"),
    ("C5", "Ed", "Ng", "e@example.com", "Nesbridge", "2020-01-10", "101", "3", "5"),
    ("C6", "Fa", "Wu", "f@example.com", "Nesbridge", "2020-01-10", "-1", "3", "5"),
    (None, "Gi", "Oz", "g@example.com", "Nesbridge", "2020-01-10", "200", "3", "5"),
]
PRODUCTS = [
    ("P1", "Tee", "Topwear", "10.00", "0", "4.25", "5", "1.0", "BrandA"),
    ("P2", "Cap", "Topwear", "20.00", "5", "3.0", "0", "0.5", "BrandB"),
    ("P3", "Hat", "Topwear", "0.00", "-1", "2.0", "0", "0.5", "BrandA"),
    ("P4", "Bag", "Bags", "10.00", "-1", "2.0", "0", "0.5", "BrandA"),
    ("P5", "Belt", "Bags", None, "-1", "2.0", "0", "0.5", "BrandA"),
    ("P6", "Sock", "Bags", "10.00", None, "2.0", "0", "0.5", "BrandA"),
    (None, "Scarf", "Bags", "10.00", "1", "2.0", "0", "0.5", "BrandA"),
]
ORDERS = [
    ("O1", "C1", "P1", "2020-01-10", "100.00", "UPI", "Delivered", "1", "0"),
    ("O2", "C1", "P3", None, "50.00", "Cash", "Cancelled", "0", "1"),
    ("O3", "C3", "P1", "2019-01-01", "30.00", "UPI", "Delivered", "1.0", "0"),
    ("O4", "C5", "P1", "2020-02-01", "0.00", "UPI", "Pending", "0", "0"),
    ("O5", None, "P1", "2020-02-01", "10.00", "UPI", "Pending", "0", "0"),
    ("O6", "C1", "P1", "2020-02-01", "0.00", "UPI", "Pending", "TRUE", "yes"),
    ("O7", "C1", "P1", "2020-02-01", None, "UPI", "Pending", "0", "0"),
    ("O8", "C1", "P1", "2020-01-09", "10.00", "UPI", "Pending", "0", "0"),
    (None, "C1", "P1", "2020-02-01", "10.00", "UPI", "Pending", "0", "0"),
    ("O1", "C1", "P1", "2020-01-10", "100.00", "UPI", "Delivered", "1", "0"),  # pasted twice
]
PAYMENTS = [
    ("Y1", "O1", "2020-01-12", "UPI", "Success", "0"),
    ("Y2", "O1", "2020-01-15", "UPI", "Failed", "0"),
    ("Y3", "O1", "2020-01-09", "UPI", "Success", "0"),
    ("Y4", "O8", "2020-02-01", "UPI", "Success", "0"),
    ("Y5", "O2", "2019-01-01", "Cash", "Success", "1"),
    (None, "O1", "2020-01-12", "UPI", "Success", "0"),
]
DELIVERY = [
    ("D1", "O1", "2020-01-15", "Carrier", "Delivered", "Good"),
    ("D2", "O1", "2020-01-13", "Carrier", "Delivered", "Good"),
    ("D3", "O1", "2020-01-11", "Carrier", "Returned", "Poor, \"torn\"\nsecond line"),
    ("D4", "O3", "2018-01-01", "Carrier", "Delivered", None),
    ("D5", "O7", "2020-03-01", "Carrier", "Delivered", "Good"),
    (None, "O1", "2020-01-20", "Carrier", "Delivered", "Good"),
]
TABS = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDERS, "payments": PAYMENTS, "delivery": DELIVERY}


def raw_frames(spark):
    return {name: spark.createDataFrame(rows, S.raw_schema(S.BY_NAME[name])) for name, rows in TABS.items()}


def write_tabs(spark, folder):
    for name, df in raw_frames(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{S.BY_NAME[name].tab}.parquet")
    spark.createDataFrame([], S.AUDIT_SCHEMA).write.mode("overwrite").parquet(f"{folder}/{S.QUARANTINE_TAB}.parquet")
