"""Posting lists: for each value, the documents of one chunk that hold it and how often.

Joining per-document frequencies with a table of values needs them dealt out by value. As lists, a value that stands in
every document costs one row per chunk of documents instead of one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

#: Text in one chunk, in bytes: bounds a task's memory, while lists stay long.
CHUNK = 32 << 20
#: Documents in one chunk at most, and the largest count in one entry: both fit 16 bits, which keeps shuffles small.
_ROWS, _MOST = 1 << 15, (1 << 15) - 1


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Joins rows until ``column`` holds ``limit`` bytes; each chunk comes with a number for its first row, unique in
    the job. A longer text makes a chunk of its own."""
    first, held, nbytes, rows = TaskContext.get().partitionId() << 28, [], 0, 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        start = 0
        for stop, size in enumerate(sizes):
            if rows == _ROWS or nbytes and nbytes + size > limit:
                held.append(batch.slice(start, stop - start))
                yield first, _joined(held)
                first, held, nbytes, rows, start = first + rows, [], 0, 0, stop
            nbytes, rows = nbytes + int(size), rows + 1
        held.append(batch.slice(start))
    if rows:
        yield first, _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.concat_batches([b for b in batches if b.num_rows])


def lists(codes: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Rows and counts as one list each per code, for ``codes`` in ascending order.

    Returns where each code starts, and the lists. A count too large for one entry takes several.
    """
    times = (counts + _MOST - 1) // _MOST
    if times.max(initial=1) > 1:
        last = np.cumsum(times) - 1
        codes, rows, rest = np.repeat(codes, times), np.repeat(rows, times), counts - (times - 1) * _MOST
        counts = np.full(len(codes), _MOST)
        counts[last] = rest
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    offsets = pa.array(np.append(starts, len(codes)), pa.int32())
    return starts, *(pa.ListArray.from_arrays(offsets, pa.array(c.astype(np.int16))) for c in (rows, counts))
