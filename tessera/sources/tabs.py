"""Reading the raw spreadsheet tabs.

A tab arrives either as a Parquet file of text columns or as a CSV export with a
header row. Columns are bound by header name, never by position: headers are
trimmed and lower-cased, a missing column becomes NULL and an unknown one fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas as S


class HeaderError(ValueError):
    """A tab has a column that its table does not define."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strips surrounding white space from column names and lower-cases them."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def bind_by_name(df: DataFrame, table: S.Table) -> DataFrame:
    """All-text columns of ``table`` in schema order, taken by normalized header."""
    df = normalize_headers(df)
    unknown = [c for c in df.columns if c not in table.names]
    if unknown:
        raise HeaderError(f"{table.tab}: unknown columns {unknown}")
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in table.names
        ]
    )


def read_tab(spark: SparkSession, tabs_dir: str, table: S.Table) -> DataFrame:
    """One raw tab stored as ``<tabs_dir>/<tab>.parquet``."""
    return bind_by_name(spark.read.parquet(f"{tabs_dir}/{table.tab}.parquet"), table)


def read_tabs(spark: SparkSession, tabs_dir: str) -> dict[str, DataFrame]:
    return {t.name: read_tab(spark, tabs_dir, t) for t in S.ALL_TABLES}


def read_sheet_export(spark: SparkSession, path: str, table: S.Table) -> DataFrame:
    """A tab exported as CSV with a header row; every cell stays text.

    The header decides the binding, so the file's column order is free. Quoted
    fields may hold commas, doubled quotes and line breaks. An empty field reads
    as NULL.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    return bind_by_name(df, table)
