"""Bronze: typing of raw tabs and the checks that must pass before a load.

A bronze table keeps one row per distinct raw row. The checks work on the raw
cells: declared widths, decimal precision, integers with a fraction and
duplicate keys. Each check is one pass over its tab with no driver-side loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas as S
from tessera.functions.cells import is_number, parse_decimal, strip_text, trimmed, type_cell, wide_number
from tessera.sources.store import materialized

#: Hashes of repeated rows that are sent to every task; a table with more of them is shuffled as a whole.
MOST_REPEATED = 1_000_000

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("rule", T.StringType()),
    ]
)


def distinct_rows(raw: DataFrame, table: S.Table) -> DataFrame:
    """Rows identical in every raw cell collapse into one."""
    return _distinct(raw.select(*table.names))


def distinct_stored_rows(raw: DataFrame, table: S.Table) -> DataFrame:
    """``distinct_rows`` for a tab in storage, which is cheaper to read again than to shuffle.

    A row whose hash occurs once has no equal. So only hashes are shuffled, and whole rows where they share one; all
    others stay where they were read. The number of partitions is fixed, since Spark would otherwise merge partitions of
    these short rows until a task has to count millions of them in memory.
    """
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = raw.select(F.xxhash64(*table.names).alias("_mark"), *table.names)
    marks = marked.select("_mark").repartition(parts, "_mark").groupBy("_mark").count()
    repeated = materialized(marks.where("count > 1").select("_mark"), "repeated_rows")
    found = repeated.count()
    if found == 0:
        return raw.select(*table.names)
    if found > MOST_REPEATED:
        return distinct_rows(raw, table)
    repeated = F.broadcast(repeated)
    once = marked.join(repeated, "_mark", "left_anti").select(*table.names)
    return once.unionByName(marked.join(repeated, "_mark", "left_semi").select(*table.names).distinct())


def _distinct(rows: DataFrame) -> DataFrame:
    """Distinct rows of a table that hardly repeats any.

    Spark would first look for repeats within each file split, and hold nearly all of its rows for that, which spills
    once splits are large. Dealt out by content first, each task holds only its small share.
    """
    return rows.repartition(*rows.columns).distinct()


def type_rows(raw: DataFrame, table: S.Table) -> DataFrame:
    """Types every cell by the table's schema, without removing repeats."""
    return raw.select(*[type_cell(c) for c in table.columns])


def bronze_table(raw: DataFrame, table: S.Table) -> DataFrame:
    """The typed bronze table: distinct raw rows, each cell typed."""
    return type_rows(distinct_rows(raw, table), table)


def strip_table(df: DataFrame, table: S.Table) -> DataFrame:
    """Strips surrounding white space from every text column; empty text becomes NULL."""
    return df.select(
        *[(strip_text(c.name) if c.kind == S.TEXT else F.col(c.name)).alias(c.name) for c in table.columns]
    )


def _broken_rules(c: S.Column) -> dict[str, Column]:
    """The rules that a raw cell of this column can break: rule name to condition."""
    cell, rules = F.col(c.name), {}
    if c.width is not None:
        # No text has more characters than bytes, so most cells need not be trimmed and counted.
        rules["width"] = (F.octet_length(cell) > c.width) & (F.length(trimmed(cell)) > c.width)
    if c.kind == S.DECIMAL:
        rules["precision"] = parse_decimal(cell, c.dtype).isNull() & is_number(cell)
    elif c.kind == S.INT:
        wide = wide_number(cell)
        rules["fraction"] = wide.isNotNull() & (wide != F.floor(wide)) & is_number(cell)
    return rules


def _cell_violations(table: S.Table) -> list[Column]:
    return [
        F.when(broken, F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).alias("value"), F.lit(rule).alias("rule")))
        for c in table.columns
        for rule, broken in _broken_rules(c).items()
    ]


def violation_count(table: S.Table) -> Column:
    """Number of rule-breaking cells in a raw row."""
    return F.size(F.filter(F.array(*_cell_violations(table)), lambda v: v.isNotNull()))


def violations(raw: DataFrame, table: S.Table, distinct: bool = True) -> DataFrame:
    """One row per raw cell that breaks a width, precision or integer rule.

    With ``distinct=False`` repeated raw rows are not collapsed first, which
    saves a shuffle when only the existence of a violation matters.
    """
    cells = F.filter(F.array(*_cell_violations(table)), lambda v: v.isNotNull())
    rows = distinct_rows(raw, table) if distinct else raw.select(*table.names)
    return (
        rows
        .select(strip_text(table.key).alias("row_key"), F.explode(cells).alias("v"))
        .select(
            F.lit(table.name).alias("table_name"),
            "row_key",
            F.col("v.column_name").alias("column_name"),
            F.col("v.value").alias("value"),
            F.col("v.rule").alias("rule"),
        )
    )


def typing_losses(raw: DataFrame, table: S.Table) -> DataFrame:
    """Cells with content that typing turns into NULL, or into false in a flag column: one row per column and value.

    Cells that break a rule are left out, since they stop the load instead.
    """
    lost = []
    for c in table.columns:
        if c.kind == S.TEXT:
            continue
        text = strip_text(c.name)
        if c.kind == S.FLAG:
            gone = ~F.coalesce(wide_number(c.name).isin(0, 1), F.lit(False)) & ~F.lower(text).isin("true", "false")
        else:
            gone = type_cell(c).isNull()
        for broken in _broken_rules(c).values():
            gone = gone & ~F.coalesce(broken, F.lit(False))
        lost.append(F.when(text.isNotNull() & gone, F.struct(F.lit(c.name).alias("column_name"), text.alias("value"))))
    return (
        distinct_rows(raw, table)
        .select(F.inline(F.array_compact(F.array(*lost))))
        .groupBy(F.lit(table.name).alias("table_name"), "column_name", "value")
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def key_duplicates(raw: DataFrame, table: S.Table) -> DataFrame:
    """Trimmed keys carried by two or more distinct raw rows.

    Rows are de-duplicated by their whole content, which spreads even a key held
    by a large share of the rows over many tasks; the per-key count then
    aggregates map-side before its shuffle.
    """
    keyed = raw.select(*table.names).withColumn("key_value", strip_text(table.key)).where(F.col("key_value").isNotNull())
    return (
        _distinct(keyed)
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
        .select(F.lit(table.name).alias("table_name"), "key_value", "rows")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Foreign references checked against the raw parent tab: (child, column, parent).
REFERENCES = (
    (S.ORDERS, "customer_id", S.CUSTOMERS),
    (S.ORDERS, "product_id", S.PRODUCTS),
    (S.PAYMENTS, "order_id", S.ORDERS),
    (S.DELIVERY, "order_id", S.ORDERS),
)


def orphan_references(stripped: dict[str, DataFrame]) -> DataFrame:
    """References that match no key of the parent table, valid or not.

    Child references are counted per value first, so a heavily used reference
    becomes one row before the anti join with the parent's keys.
    """
    out = []
    for child, column, parent in REFERENCES:
        refs = (
            stripped[child.name]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("ref_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        keys = stripped[parent.name].select(F.col(parent.key).alias("ref_value")).where(F.col("ref_value").isNotNull())
        out.append(
            refs.join(keys.distinct(), "ref_value", "left_anti").select(
                F.lit(child.name).alias("child_table"), F.lit(column).alias("column_name"), "ref_value", "rows"
            )
        )
    return union_all(out)
