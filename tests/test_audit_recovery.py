"""Run recovery, exact quantiles and audit retries at sizes where a wrong partition number would show."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.audit import quarantine_runs


@pytest.fixture(params=["true", "false"])
def reuse(spark, request):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_a_thousand_runs_are_recovered(spark, reuse):
    second = F.col("id") % 1000 * 3600 + F.floor(F.col("id") / 1000)
    log = spark.range(400_000).select(
        "id",
        F.lit("orders").alias("table_name"),
        F.lit("Invalid total_amount").alias("reason"),
        F.format_string('{"n": "%d"}', "id").alias("row_data"),
        F.timestamp_seconds(second + 1_700_000_000).alias("created_at"),
    )
    assert [tuple(r) for r in quarantine_runs(log).groupBy("rows").count().collect()] == [(400, 1000)]
