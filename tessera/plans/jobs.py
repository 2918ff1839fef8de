"""Named queries that run the layer jobs and report what they wrote.

Each query keeps its layers in its own folder under the shared folder the
session names in ``spark.checkpoint.dir``, so repeated calls replace their own
output and never disturb another query's tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas as S
from tessera.operators import profile as P
from tessera.operators.gold import CUSTOMER_AGG_SCHEMA
from tessera.plans import layers as L
from tessera.plans.base import raw_tabs, run_time
from tessera.sources.store import job_root

RUN_ID = "run-0001"


def _layers(spark: SparkSession, name: str, tabs_dir: str) -> L.Layers:
    return L.Layers(spark, job_root(spark, name, tabs_dir))


def _history(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tabs_dir}/{S.QUARANTINE_TAB}.parquet")


def bronze_load(spark: SparkSession, tabs_dir: str) -> DataFrame:
    layers = _layers(spark, "bronze_load", tabs_dir)
    return L.load_bronze(layers, raw_tabs(spark, tabs_dir), L.new_version(RUN_ID))


def _through_silver(spark: SparkSession, tabs_dir: str, name: str):
    layers = _layers(spark, name, tabs_dir)
    layers.audit.seed(_history(spark, tabs_dir))
    version = L.new_version(RUN_ID)
    loaded = L.load_bronze(layers, raw_tabs(spark, tabs_dir), version)
    counts, audit_rows = L.build_silver(layers, version, RUN_ID, run_time())
    return layers, version, loaded, counts, audit_rows


def silver_build(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return _through_silver(spark, tabs_dir, "silver_build")[3]


def gold_build(spark: SparkSession, tabs_dir: str) -> DataFrame:
    layers, version, *_ = _through_silver(spark, tabs_dir, "gold_build")
    return L.build_gold(layers, version)


def gold_csv_export(spark: SparkSession, tabs_dir: str) -> DataFrame:
    layers, version, *_ = _through_silver(spark, tabs_dir, "gold_csv_export")
    L.build_gold(layers, version).collect()
    return L.export_gold(layers)


def gold_csv_roundtrip(spark: SparkSession, tabs_dir: str) -> DataFrame:
    """customer_agg exported as CSV and read back with inferred types."""
    layers, version, *_ = _through_silver(spark, tabs_dir, "gold_csv_roundtrip")
    L.build_gold(layers, version).collect()
    L.export_gold(layers).collect()
    back = L.read_export(layers, "customer_agg")
    cols = []
    for f in CUSTOMER_AGG_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == "signup_date":
            c = F.date_format(c, "yyyy-MM-dd") if dict(back.dtypes)[f.name] in ("date", "timestamp") else c.cast("string")
        cols.append(c.alias(f.name))
    return back.select(*cols)


def full_run(spark: SparkSession, tabs_dir: str) -> DataFrame:
    return L.full_run(_layers(spark, "full_run", tabs_dir), tabs_dir, RUN_ID, _history(spark, tabs_dir))


def audit_append(spark: SparkSession, tabs_dir: str) -> DataFrame:
    """The audit log after this run's rejected rows are appended to the history."""
    layers = _layers(spark, "audit_append", tabs_dir)
    layers.audit.seed(_history(spark, tabs_dir))
    from tessera.plans.base import cleaning

    c = cleaning(spark, tabs_dir)
    rows = reduce(lambda a, b: a.unionByName(b), [c.audit_rows(t.name) for t in S.ALL_TABLES])
    layers.audit.append(rows, RUN_ID, run_time())
    return layers.audit.read()


def layer_row_counts(spark: SparkSession, tabs_dir: str) -> DataFrame:
    layers, version, loaded, counts, audit_rows = _through_silver(spark, tabs_dir, "layer_row_counts")
    gold = L.build_gold(layers, version).collect()
    loaded_rows, count_rows = loaded.collect(), counts.collect()
    rejected = {r.table_name: r["count"] for r in audit_rows.groupBy("table_name").count().collect()}
    rows = []
    for r in loaded_rows:
        rows += [("raw", r.table_name, r.rows_read), ("bronze", r.table_name, r.rows_loaded)]
    for r in count_rows:
        rows += [("silver", r.table_name, r.rows_valid), ("dropped", r.table_name, r.rows_dropped),
                 ("rejected", r.table_name, int(rejected.get(r.table_name, 0)))]
    rows += [("gold", r.table_name, r.rows) for r in gold]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def gold_eda_report(spark: SparkSession, tabs_dir: str) -> DataFrame:
    """Every profile of both exported gold CSVs, read back with inferred types, in one long table.

    Columns: section, table_name, column_name, item, value, detail.
    """
    layers, version, *_ = _through_silver(spark, tabs_dir, "gold_eda_report")
    L.build_gold(layers, version).collect()
    L.export_gold(layers).collect()
    tables = {name: L.read_export(layers, name) for name in ("customer_agg", "product_agg")}
    keys = {"customer_agg": "customer_id", "product_agg": "product_id"}

    def rows(section, df, column, item, value, detail=None):
        return df.select(
            F.lit(section).alias("section"), "table_name", F.col(column).alias("column_name"),
            item.cast("string").alias("item"), value.cast("double").alias("value"),
            (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
        )

    def stats(df, names):
        return [rows("describe", df, "column_name", F.lit(n), F.col(n)) for n in names]

    info = P.profile_info(tables)
    parts = [rows("info", info, "column_name", F.lit("non_null"), F.col("non_null"), F.col("data_type"))]
    parts += stats(P.profile_describe(tables), ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])
    parts.append(rows("nulls", P.profile_nulls(tables), "column_name", F.lit("nulls"), F.col("nulls")))
    shape = P.profile_shape(tables).withColumn("column_name", F.lit(None).cast("string"))
    parts += [rows("shape", shape, "column_name", F.lit("rows"), F.col("rows")),
              rows("shape", shape, "column_name", F.lit("columns"), F.col("columns"))]
    parts.append(rows("correlation", P.profile_correlation(tables), "col_a", F.col("col_b"), F.col("r")))
    hist = P.profile_histogram(tables)
    parts.append(rows("histogram", hist, "column_name", F.col("bin"), F.col("count"),
                      F.format_string("[%s, %s)", F.col("bin_start"), F.col("bin_end"))))
    parts.append(rows("kde", P.profile_kde(tables), "column_name", F.col("point"), F.col("density"), F.col("x")))
    box = P.profile_boxplot(tables)
    parts += [rows("boxplot", box, "column_name", F.lit(n), F.col(n))
              for n in ("q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")]
    out = P.outlier_rows(tables, keys)
    parts.append(rows("outliers", out, "column_name", F.col("row_key"), F.col("value"), F.col("side")))
    return reduce(lambda a, b: a.unionByName(b), parts)
