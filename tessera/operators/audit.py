"""Analyses of the quarantine log: runs, recurring rejections, unpacked payloads
and the comparison of a new run with what earlier runs logged.

Payloads are compared as JSON values through their canonical form. The run
recovery orders only the first and last time of each half hour, never the log.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas as S
from tessera.functions.cells import strip_text
from tessera.functions.payload import canonical_payload, payload_key
from tessera.operators.bronze import union_all
from tessera.operators.quality import DROP, OUTCOME, REASON, REJECTED

RUN_GAP_SECONDS = 30 * 60


def number_runs(log: DataFrame, gap_seconds: int = RUN_GAP_SECONDS) -> DataFrame:
    """Adds ``run_no``: in order of time, a gap over ``gap_seconds`` starts a new run.

    Rows within one stretch of ``gap_seconds`` are always of one run, so only the first and last time of each
    stretch are ordered: a small table, whatever the size of the log.
    """
    stretch = F.floor(F.unix_micros("created_at") / F.lit(gap_seconds * 1_000_000))
    rows = log.where(F.col("created_at").isNotNull()).withColumn("_stretch", stretch)
    stretches = rows.groupBy("_stretch").agg(
        F.min(F.unix_micros("created_at")).alias("_first"), F.max(F.unix_micros("created_at")).alias("_last")
    )
    order = Window.orderBy("_stretch")
    gap = F.col("_first") - F.lag("_last").over(order)
    starts = stretches.withColumn("_start", F.when(gap <= gap_seconds * 1_000_000, 0).otherwise(1).cast("long"))
    numbered = starts.select("_stretch", F.sum("_start").over(order).alias("run_no"))
    return rows.join(numbered, "_stretch").drop("_stretch")


def quarantine_runs(log: DataFrame, gap_seconds: int = RUN_GAP_SECONDS) -> DataFrame:
    numbered = number_runs(log, gap_seconds).withColumn("_payload", canonical_payload("row_data"))
    runs = numbered.groupBy("run_no").agg(F.min("created_at").alias("run_start"), F.max("created_at").alias("run_end"))
    per = numbered.groupBy("run_no", "table_name", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_payload").alias("distinct_payloads")
    )
    return per.join(runs, "run_no").select("run_start", "run_end", "table_name", "reason", "rows", "distinct_payloads")


def recurring_rejections(log: DataFrame) -> DataFrame:
    keyed = log.withColumn("_payload", canonical_payload("row_data"))
    return (
        keyed.groupBy("table_name", "reason", "_payload")
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.min("id").alias("first_id"),
            F.min("created_at").alias("first_logged"),
            F.max("created_at").alias("last_logged"),
        )
        .where(F.col("times") >= 2)
        .select("first_id", "table_name", "reason", payload_key("table_name", "_payload").alias("row_key"),
                "times", "first_logged", "last_logged")
    )


_NUMERIC_JSON = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def rejected_orders_detail(log: DataFrame) -> DataFrame:
    """Typed columns out of the payloads of rejected orders; other payloads give NULLs."""
    v = F.try_parse_json(F.col("row_data"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    obj = F.when(is_object, v)

    def text(name: str):
        return F.try_variant_get(obj, f"$.{name}", "string")

    def date(name: str):
        return F.to_date(F.try_to_timestamp(text(name), F.lit("yyyy-MM-dd")))

    amount_kind = F.schema_of_variant(F.try_variant_get(obj, "$.total_amount", "variant"))
    numeric = amount_kind.startswith("DECIMAL") | amount_kind.isin(*_NUMERIC_JSON)
    amount = F.when(numeric, F.try_variant_get(obj, "$.total_amount", "decimal(18,2)"))
    return log.where(F.col("table_name") == "orders").select(
        "id", "reason", "created_at", text("order_id").alias("order_id"), text("customer_id").alias("customer_id"),
        text("product_id").alias("product_id"), date("order_date").alias("order_date"),
        date("signup_date").alias("signup_date"), amount.cast(T.DecimalType(18, 2)).alias("total_amount"),
    )


def new_rejections(current: DataFrame, log: DataFrame) -> DataFrame:
    """Per (table_name, reason) of this run: rows, rows no earlier run logged, rows already known."""
    cur = current.groupBy("table_name", "reason", canonical_payload("row_data").alias("_payload")).agg(
        F.count(F.lit(1)).alias("n")
    )
    known = log.select("table_name", "reason", canonical_payload("row_data").alias("_payload")).distinct()
    known = known.withColumn("_known", F.lit(True))
    return (
        cur.join(known, ["table_name", "reason", "_payload"], "left")
        .groupBy("table_name", "reason")
        .agg(
            F.sum("n").cast("long").alias("current_rows"),
            F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).cast("long").alias("new_rows"),
        )
        .withColumn("known_rows", F.col("current_rows") - F.col("new_rows"))
    )


def quarantine_counts_by_day(log: DataFrame) -> DataFrame:
    return (
        log.where(F.col("created_at").isNotNull())
        .groupBy(F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int")).alias("day"),
                 "table_name", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def quarantine_followup(log: DataFrame, tagged: Mapping[str, DataFrame]) -> DataFrame:
    """What became of every key that was ever quarantined, judged by today's cleaned tables.

    ``gone``: no row has the key any more; ``rejected``: a row still fails a rule; ``dropped``: a row is left out
    without a word; ``fixed``: all its rows are valid. Log rows without a readable key are left out.
    """
    payload = F.try_parse_json("row_data")
    is_object = F.coalesce(F.schema_of_variant(payload).startswith("OBJECT"), F.lit(False))
    logged = (
        log.where(is_object).select("table_name", strip_text(payload_key("table_name", "row_data")).alias("row_key"), "id", "reason")
        .where(F.col("row_key").isNotNull())
        .groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("times"), F.max_by("reason", "id").alias("last_reason"))
    )
    outcome = F.col(OUTCOME)
    today = union_all([tagged[t.name].select(F.lit(t.name).alias("table_name"), F.col(t.key).alias("row_key"), OUTCOME, REASON)
                       for t in S.ALL_TABLES])
    states = today.where(F.col("row_key").isNotNull()).groupBy("table_name", "row_key").agg(
        F.min(F.when(outcome == REJECTED, F.col(REASON))).alias("current_reason"), F.max(outcome == DROP).alias("dropped")
    )
    status = (F.when(F.col("dropped").isNull(), "gone").when(F.col("current_reason").isNotNull(), "rejected")
              .when(F.col("dropped"), "dropped").otherwise("fixed"))
    return logged.join(states, ["table_name", "row_key"], "left").select(
        "table_name", "row_key", "times", "last_reason", status.alias("status"), "current_reason"
    )


def rejection_trend(log: DataFrame, gap_seconds: int = RUN_GAP_SECONDS) -> DataFrame:
    """Rejected rows per recovered run, table and reason, with the change since the
    previous run that logged the same table and reason (NULL for its first run).

    A growing number is a sheet problem getting worse. The window runs per
    (table_name, reason) over one row per run.
    """
    per_run = quarantine_runs(log, gap_seconds).select("run_start", "table_name", "reason", "rows")
    order = Window.partitionBy("table_name", "reason").orderBy("run_start")
    return per_run.select(
        "run_start", "table_name", "reason", "rows",
        F.lag("run_start").over(order).alias("previous_run"),
        (F.col("rows") - F.lag("rows").over(order)).alias("change"),
    )
