"""A layered table store on a shared file system.

Each layer (bronze, silver, gold) keeps one folder per version and a commit log.
A job writes every table of a new version and then appends one commit record;
readers only see the latest committed version. A failed or half-finished job
therefore never shows through, and earlier versions stay as they were. Writing
the same version again replaces it, so a retry is safe.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


#: Files that one task keeps open at a time when it divides its rows among folders.
OPEN_FILES = 8


@contextmanager
def open_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Lets a task write to several folders at once.

    By default Spark sorts each task's rows by folder first, which spills once file splits are large.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Writes ``df`` as Parquet, replacing what is there, with one folder per value of ``partition_by``."""
    with open_side_by_side(df.sparkSession):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """A folder of one job over one source under the shared root.

    The source path and the library version are part of the folder name, so
    progress and state kept for one set of input tabs, or by a release with
    another state layout, are never resumed against another.
    """
    from tessera import __version__

    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/tessera/{__version__}/{job}/{digest}"


def materialized(df: DataFrame, label: str = "table") -> DataFrame:
    """Writes ``df`` once as Parquet under the shared folder and reads it back.

    This cuts the lineage like a checkpoint, but computes the plan only once and
    keeps the data columnar, so later scans prune columns and push filters.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/tessera/materialized/{uuid.uuid4().hex}/{label}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class Warehouse:
    """Versioned layers of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, version: str, name: str) -> str:
        return f"{self.root}/{layer}/{version}/{name}"

    def write(self, layer: str, version: str, name: str, df: DataFrame, partition_by: list[str] | None = None):
        write_table(df, self.path(layer, version, name), partition_by or ())

    def commit(self, version: str, *layers: str):
        """Makes the version current in all given layers at once: the records are one file."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        rec = self.spark.createDataFrame([(layer, version, now) for layer in layers], _COMMIT_SCHEMA)
        rec.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def reset(self, layer: str, version: str, schemas: dict[str, T.StructType]) -> None:
        """Publishes a version of ``layer`` holding only empty tables of the given schemas."""
        for name, schema in schemas.items():
            self.write(layer, version, name, self.spark.createDataFrame([], schema))
        self.commit(version, layer)

    def current_version(self, layer: str) -> str | None:
        if not path_exists(self.spark, f"{self.root}/_commits"):
            return None
        log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        row = (
            log.where(F.col("layer") == layer)
            .orderBy(F.col("committed_at").desc(), F.col("version").desc())
            .select("version")
            .limit(1)
            .collect()
        )
        return row[0][0] if row else None

    def read(self, layer: str, name: str, schema: T.StructType | None = None, version: str | None = None) -> DataFrame:
        version = version or self.current_version(layer)
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"no committed {layer} layer under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, version, name))
