"""Writing tables of the layers."""

from tessera.sources.store import open_side_by_side


def test_rows_are_not_sorted_to_divide_them_among_folders(spark, scratch):
    spark.sql(f"CREATE TABLE divided (id LONG, outcome STRING) USING parquet PARTITIONED BY (outcome) LOCATION '{scratch}/divided'")
    try:
        with open_side_by_side(spark):
            plan = spark.sql("EXPLAIN INSERT INTO divided SELECT id, CAST(id % 3 AS STRING) FROM range(9)").first()[0]
            spark.sql("INSERT INTO divided SELECT id, CAST(id % 3 AS STRING) FROM range(9)")
        assert "Insert" in plan and "Sort" not in plan
        rows = spark.table("divided").collect()
        assert sorted((r.id, r.outcome) for r in rows) == [(i, str(i % 3)) for i in range(9)]
    finally:
        spark.sql("DROP TABLE divided")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
