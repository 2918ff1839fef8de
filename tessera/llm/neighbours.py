"""Nearest neighbours by cosine with one vantage-point tree per shard of the vectors.

A tree splits its vectors by their distance to a vantage point: the nearer half inside, the farther half outside.
By the triangle inequality a query can skip a half that lies farther away than its nearest finds so far. The tunable
``relax`` multiplies that gap: 1 skips only what can't matter and so finds the exact neighbours, larger values skip
more and may miss some. Distances are those of the vectors scaled to length one, which rank as the cosine does.

Shards hold a bounded number of vectors and queries travel in bounded blocks. Every block meets every shard by an
ordinary join on the shard's number; each pair returns the few best vectors per query, and a last small ranking
joins the shards' answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import arrow_schema, batch_of

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
LEAF_ROWS = 256
#: Slack for rounding: whatever comes this close to the last place is compared again in full.
NEAR = 1e-9

_PACKED = "shard int, size int, ids binary, vectors binary, radii binary"
_FOUND = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("vec_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id``, ``vector`` (double) and its ``size``, without null or zero vectors and odd components."""
    vector = F.col("vector")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0))
        .withColumn("size", F.size("vector"))
    )


def unit(x: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that neither huge nor tiny components are lost."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows in the tree, and the radius of each row that is a vantage point.

    A tree over places ``low`` to ``high`` has its vantage point at ``low``, then the inner half, then the outer.
    """
    order, radii = np.arange(len(x)), np.zeros(len(x))
    todo = [(0, len(x))]
    while todo:
        low, high = todo.pop()
        if high - low <= LEAF_ROWS:
            continue
        rest, middle = order[low + 1 : high], (low + 1 + high) // 2
        distance = _distance(x[rest] @ x[order[low]])
        by = np.argsort(distance, kind="stable")
        order[low + 1 : high] = rest[by]
        radii[low] = distance[by[middle - low - 1]]
        todo += [(low + 1, middle), (middle, high)]
    return order, radii


def search_tree(x: np.ndarray, radii: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0):
    """Pairs (query, place) that hold the ``k`` nearest of each query, and any others just as near."""
    best = np.full((len(queries), k), -2.0)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def offer(rows: np.ndarray, low: int, cosine: np.ndarray) -> None:
        row, column = np.nonzero(cosine >= best[rows, :1] - NEAR)
        found.append((rows[row], low + column, cosine[row, column]))
        best[rows] = np.partition(np.concatenate([best[rows], cosine], 1), cosine.shape[1], axis=1)[:, -k:]
        best[rows] = np.sort(best[rows], axis=1)

    def visit(low: int, high: int, rows: np.ndarray) -> None:
        if not len(rows) or low >= high:
            return
        if high - low <= LEAF_ROWS:
            return offer(rows, low, queries[rows] @ x[low:high].T)
        cosine, middle = queries[rows] @ x[low], (low + 1 + high) // 2
        offer(rows, low, cosine[:, None])
        gap = _distance(cosine) - radii[low]
        halves = (low + 1, middle), (middle, high)
        for mine, (near, far) in ((gap < 0, halves), (gap >= 0, halves[::-1])):
            visit(*near, rows[mine])
            reach = _distance(best[rows[mine], 0]) + 1e-7
            visit(*far, rows[mine][np.abs(gap[mine]) * relax <= reach])

    visit(0, len(x), np.arange(len(queries)))
    query, place, cosine = (np.concatenate(c) for c in zip(*found))
    keep = cosine >= best[query, 0] - NEAR
    return query[keep], place[keep]


def _pack(k: int | None):
    """One row per shard or block: with ``k`` a tree, else plain vectors in key order."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", kind="stable")
        ids, x = group["vec_id"].to_numpy(np.int64), np.stack(group["vector"].to_numpy()).astype(np.float64)
        radii = np.zeros(0)
        if k is not None:
            # Equal vectors tie everywhere and smaller keys win, so no more than the first k + 1 can be returned to
            # any query, one of which may be the query itself.
            _, same = np.unique(np.ascontiguousarray(x).view(f"V{x.shape[1] * 8}").ravel(), return_inverse=True)
            nth = pd.Series(same).groupby(same).cumcount().to_numpy()
            ids, x = ids[nth <= k], x[nth <= k]
            order, radii = build_tree(unit(x))
            ids, x = ids[order], x[order]
        row = (int(group["shard"].iloc[0]), x.shape[1], ids.tobytes(), x.tobytes(), radii.tobytes())
        return pd.DataFrame([row], columns=["shard", "size", "ids", "vectors", "radii"])

    return pack


def _search(k: int, relax: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema(_FOUND)
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                raw, asked = (np.frombuffer(row[c]).reshape(-1, row["size"]) for c in ("vectors", "query_vectors"))
                x, q = unit(raw), unit(asked)
                # One more than asked for, since a query may find itself.
                query, place = search_tree(x, np.frombuffer(row["radii"]), q, min(k + 1, len(x)), relax)
                other = own[query] != ids[place]
                query, place = query[other], place[other]
                score = np.empty(len(query))
                for i in range(0, len(query), 8192):
                    part = slice(i, i + 8192)
                    score[part] = (q[query[part]] * x[place[part]]).sum(1)
                by = np.lexsort((ids[place], -score, query))
                query, place, score = query[by], place[by], score[by]
                first = np.searchsorted(query, query)
                top = np.arange(len(query)) - first < k
                yield batch_of(schema, [own[query[top]], ids[place[top]], score[top]])

    return search


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relax: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    A query never finds its own key. Ties go to the smaller key; with fewer candidates, all are returned. Vectors
    that are null, zero or hold null or non-finite components take no part, and only vectors of one length meet.
    With ``relax`` above 1 the search is faster and approximate. Other columns are ignored.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    n, m = rows.count(), asked.count()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-m // BLOCK_ROWS))
    key = F.xxhash64("vec_id")
    trees = (
        rows.withColumn("shard", F.pmod(key, F.lit(shards)).cast("int")).groupBy("shard", "size").applyInPandas(_pack(k), _PACKED)
    )
    asked = (
        asked.withColumn("shard", F.pmod(key, F.lit(blocks)).cast("int"))
        .groupBy("shard", "size")
        .applyInPandas(_pack(None), _PACKED)
        .select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    # Spark's estimate knows nothing of the copies of each block, one for every shard: without the hint it may gather
    # them all on the driver for a broadcast.
    found = trees.join(asked.hint("merge"), ["shard", "size"]).mapInArrow(_search(k, relax), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
