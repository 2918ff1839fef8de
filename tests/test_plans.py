"""Plan checks: no Python in the hot path, pushdown into the scan, no cross joins."""

import io
from contextlib import redirect_stdout

import pytest

from tessera.plans import audit, cleaning, dashboard, gold, profiling


def plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", [gold.customer_agg, gold.product_agg, cleaning.rejected_rows, dashboard.order_kpis_cube,
                                   dashboard.kpis_for_slice, audit.quarantine_runs, audit.new_rejections])
def test_no_python_udf_or_cross_join(spark, small, query):
    text = plan(query(spark, small))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_filter_reaches_the_scan(spark, small):
    text = plan(audit.rejected_orders_detail(spark, small))
    assert "PushedFilters: [IsNotNull(table_name), EqualTo(table_name,orders)]" in text
    assert "ReadSchema: struct<id:bigint,table_name:string,reason:string,row_data:string,created_at:timestamp" in text


@pytest.mark.parametrize("query", [gold.customer_agg, gold.orders_per_customer, dashboard.kpi_repeat_customers, dashboard.dashboard_page,
                                   profiling.profile_describe, audit.approx_order_amount_quantiles])
def test_analysis_reads_published_tables_only(spark, small, query):
    text = plan(query(spark, small))
    assert "/published/" in text or "/materialized/" in text
    assert "shop_" not in text


def test_queries_need_only_their_own_tabs(spark, small, scratch):
    tab = spark.read.parquet(f"{small}/shop_customers.parquet")
    tab.write.parquet(f"{scratch}/shop_customers.parquet")
    before = dashboard.kpi_total_customers(spark, scratch).first()[0]
    assert cleaning.silver_customers(spark, scratch).count() >= before > 1
    tab.limit(1).write.mode("overwrite").parquet(f"{scratch}/shop_customers.parquet")
    assert dashboard.kpi_total_customers(spark, scratch).first()[0] <= 1
