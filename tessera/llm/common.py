"""Helpers that several operators of this package share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the key and the text, as ``doc_id`` and ``text``: other columns can't clash with an operator's own."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def held_out(id_col: str):
    """A fifth of all rows, chosen by key, that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, crop: int) -> list[tuple[bytes, object]]:
    """At most ``per_label`` texts of each label, cropped to ``crop`` characters, for fitting on the driver.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``. Rows are chosen by a hash of
    the key: the smallest in each of ``per_label`` hash buckets, so the choice depends neither on the order nor on
    the partitioning of the input. At most ``per_label`` rows per label reach the driver.
    """
    key = F.xxhash64("doc_id")
    chosen = (
        labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("label", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(per_label)).alias("bucket"))
        .agg(F.min(key).alias("key"))
        .collect()
    )
    label_of = {r["key"]: r["label"] for r in chosen}
    if not label_of:
        return []
    picked = docs.where(F.col("text").isNotNull()).withColumn("key", key).where(F.col("key").isin(*label_of))
    rows = picked.select("key", F.substring("text", 1, crop).alias("text")).dropDuplicates(["key"]).collect()
    return [(r["text"].encode(), label_of[r["key"]]) for r in sorted(rows, key=lambda r: r["key"])]


def arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def batch_of(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A batch from lists, numpy arrays or Arrow arrays, one for each field."""
    arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def gathered(schema: pa.Schema, parts: Iterable[tuple[np.ndarray, ...]], rows: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Joins the columns of many small parts into batches of about ``rows`` rows, which cost far less to hand over."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= rows:
            yield batch_of(schema, [np.concatenate(c) for c in zip(*held)])
            held, size = [], 0
    if held:
        yield batch_of(schema, [np.concatenate(c) for c in zip(*held)])
