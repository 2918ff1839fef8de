"""Synthetic shop tabs sized like a given set of tabs, and what cleaning them yields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas as S
from tessera.functions.cells import strip_text
from tessera.functions.payload import row_json
from tessera.operators.bronze import bronze_table, union_all
from tessera.operators.generate import VALUES, ShopGenerator, write_tabs
from tessera.operators.quality import Cleaning
from tessera.plans.base import raw_tabs
from tessera.sources.store import job_root


def synthetic_shop_tables(spark: SparkSession, tabs_dir: str, seed: int = 42) -> DataFrame:
    """Generates five tabs with as many customers, products and orders as the given
    tabs hold, cleans them, and reports per table the rows generated, kept,
    rejected and dropped, so the dirty share can be read off."""
    raw = raw_tabs(spark, tabs_dir)
    sizes = {
        name: raw[name].agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
        for name in ("customers", "products", "orders")
    }
    gen = ShopGenerator(spark, sizes["customers"], sizes["products"], sizes["orders"], seed=seed)
    tabs = gen.tabs()
    bronze = {name: bronze_table(df, S.BY_NAME[name]) for name, df in tabs.items()}
    return Cleaning(bronze).counts()


def shop_values(raw, most: int = 100) -> dict[str, list[str]]:
    """The ``most`` frequent values of the columns that a generated shop borrows from a real one."""
    out = {}
    for column in VALUES:
        table = next(t for t in S.ALL_TABLES if column in t.names)
        value = strip_text(column).alias("value")
        counts = raw[table.name].select(value).where((F.col("value") != "***")).groupBy("value").count()
        found = [r["value"] for r in counts.orderBy(F.col("count").desc(), "value").limit(most).collect()]
        out |= {column: found} if found else {}
    return out


def generated_tabs(spark: SparkSession, tabs_dir: str, rows: int = 52_000, seed: int = 42) -> DataFrame:
    """Writes five raw tabs of ``rows`` rows each, ready for a bronze load, and returns their rows as read back.

    Cities, categories, brands, payment types and delivery partners are those of the given tabs.
    """
    folder = f"{job_root(spark, 'generated_tabs', tabs_dir)}/{rows}-{seed}"
    generator = ShopGenerator(spark, rows, rows, rows, seed=seed, values=shop_values(raw_tabs(spark, tabs_dir)))
    write_tabs(generator.tabs(), folder)
    written, draws = raw_tabs(spark, folder), generator.draws()
    return union_all([
        written[t.name].select(F.col(t.key).alias("row_key"), row_json(t.names).alias("row_data"))
        .join(draws[t.name], "row_key")
        .select(F.lit(t.name).alias("table_name"), "row_number", "row_key", "clean", "row_data")
        for t in S.ALL_TABLES
    ])
