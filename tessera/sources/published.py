"""Tables derived from a folder of raw tabs, published once for each state of those tabs.

A table lives in a folder named after the files it was built from: their paths, sizes and times of change. As long as
the tabs stay the same, every query reads the published table; once a tab is exported again, the next query that needs
the table publishes it anew. Spark's own success marker, written last, tells a finished table from a broken one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.store import job_root, path_exists, write_table


def file_stamps(spark: SparkSession, folder: str, names: list[str]) -> dict[str, str]:
    """A stamp of the files behind each name; only their listing is read."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True)
        .load([f"{folder}/{name}.parquet" for name in names])
        .select("path", "modificationTime", "length")
    )
    name = F.regexp_extract("path", r"/([^/]+)\.parquet(?:/|$)", 1)
    stamp = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))
    rows = files.groupBy(name.alias("name")).agg(F.count("*").alias("files"), stamp.alias("stamp")).collect()
    return {r["name"]: f"{r['files']}.{r['stamp']}" for r in rows}


class Published:
    """The tables published from the tabs in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._root = job_root(spark, "published", folder)
        self._stamps: dict[str, str] = {}

    def _version(self, tabs: tuple[str, ...]) -> str:
        missing = [t for t in tabs if t not in self._stamps]
        if missing:
            self._stamps |= file_stamps(self.spark, self.folder, missing)
        return "_".join(self._stamps.get(t, "none") for t in tabs)

    def table(self, name: str, tabs: tuple[str, ...], schema: T.StructType, build: Callable[[], DataFrame],
              partition_by: tuple[str, ...] = ()) -> DataFrame:
        """The published table ``name``; ``build`` makes it from ``tabs`` if their present state has none yet."""
        path = f"{self._root}/{name}/{self._version(tabs)}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            write_table(build(), path, partition_by)
        return self.spark.read.schema(schema).parquet(path)

    def export(self, name: str) -> str:
        """The folder of a table's CSV export, the same for every version."""
        return f"{self._root}/export/{name}"
