"""Removal of byte strings that the corpus already has at an earlier place, by sorting suffixes bucket by bucket.

A suffix array of all documents would need a row for each byte. Two of its suffixes matter here only if they agree in
their first ``length`` bytes, so a sample of places stands in for most of them: in each string of that length, the
``GRAM`` bytes with the smallest hash are its anchor. Like a difference cover, the sample has a place at the same offset
in any two equal strings; unlike one, it depends on the content alone, so shifted copies have the same sample. About
every fortieth byte is an anchor.

1. Successive strings with one anchor are a run. Runs whose anchor occurs once hold nothing repeated and end here.
2. Runs that are equal as a whole are ranked by place: all but the first are repeated.
3. What is left are first runs that share an anchor but differ around it. The suffixes of one anchor are a bucket; buckets
   are sorted one after the other, each in memory. Anchors with more than ``BUCKET`` different runs are too common for
   that: their suffixes are compared as rows.

Strings are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.anchors import fingerprint, running_sums, runs, unshift
from tessera.llm.common import arrow_schema, batch_of, gathered, text_rows, utf8
from tessera.llm.words import mixed
from tessera.sources.store import materialized

#: Bytes of an anchor.
GRAM = 20
#: Different runs around one anchor that are sorted in memory.
BUCKET = 1000
_SYMBOLS = mixed(np.arange(1, 257))



def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


_LONG, _INT = T.LongType(), T.IntegerType()
_MARKS = _columns(doc_id=_LONG, start=_INT, stop=_INT, print=_LONG)
_RUNS = _columns(anchor=_LONG, doc_id=_LONG, start=_INT, stop=_INT, print=_LONG)
_PIECES = _columns(anchor=_LONG, contexts=_LONG, doc_id=_LONG, start=_INT, piece=T.BinaryType())
_RESULT = _columns(doc_id=_LONG, n_bytes=_LONG, spans=T.ArrayType(_columns(start=_INT, stop=_INT)), kept=T.BinaryType())


def _bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", np.uint8)


def _find_runs(length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                if doc_id is not None:
                    for anchor, start, stop, whole in runs(_bytes(text), length, GRAM, _SYMBOLS):
                        yield anchor.view(np.int64), np.full(len(start), doc_id), start, stop, whole.view(np.int64)

    return lambda batches: gathered(arrow_schema(_RUNS), found(batches))


def _rows_of(text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The parts of a text as rows of one array, each followed by whatever comes after it."""
    places = start[:, None] + np.arange((stop - start).max())
    return text[np.minimum(places, len(text) - 1)]


def _same(text: np.ndarray, start: np.ndarray, stop: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which spans have the given fingerprint in this text; rows that share a key may have others."""
    same = stop <= len(text)
    for k in range(0, len(start), 4096):
        part = np.flatnonzero(same[k : k + 4096]) + k
        if len(part):
            sums = running_sums(_SYMBOLS[_rows_of(text, start[part], stop[part])])
            found = mixed(sums[np.arange(len(part)), stop[part] - start[part]])
            same[part] = found.view(np.int64) == known[part]
    return same


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pieces() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), batch.column("wanted")):
                if wanted.is_valid:
                    start, stop, known, anchor, contexts = (c.to_numpy() for c in wanted.values.flatten())
                    same = np.flatnonzero(_same(_bytes(text), start, stop, known))
                    cut = np.array([text[a:b] for a, b in zip(start[same].tolist(), stop[same].tolist())], object)
                    yield anchor[same], contexts[same], np.full(len(same), doc_id), start[same], cut

    return gathered(arrow_schema(_PIECES), pieces())


def _suffixes(batch: pa.RecordBatch | pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """Running sums of each piece, then row, offset and fingerprint of every string of ``length`` bytes in the pieces."""
    pieces = batch.column("piece").to_pylist()
    sizes = np.array([len(p) for p in pieces])
    width = sizes.max()
    texts = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
    sums = running_sums(_SYMBOLS[texts.reshape(-1, width)])
    offsets = np.arange(width - length + 1)
    row, offset = np.nonzero(offsets + length <= sizes[:, None])
    return sums, row, offset, fingerprint(sums, offsets, offsets + length)[row, offset]


def _sort_buckets(length: int):
    """Takes pieces in the order of their anchors; strings that occur at an earlier place of their bucket are repeated."""

    def repeated(bucket: pa.Table) -> pa.RecordBatch:
        sums, row, offset, prints = _suffixes(bucket, length)
        doc_id, start = (bucket.column(c).to_numpy() for c in ("doc_id", "start"))
        order = np.lexsort((start[row] + offset, doc_id[row], prints))
        doc, place, prints = doc_id[row][order], (start[row] + offset)[order], prints[order]
        head = np.concatenate([[True], prints[1:] != prints[:-1]])
        first = np.flatnonzero(head)[np.cumsum(head) - 1]
        again = np.zeros(len(order), bool)
        again[order] = (doc != doc[first]) | (place != place[first])
        row, offset = row[again], offset[again]
        cut = np.flatnonzero((np.diff(row) != 0) | (np.diff(offset) != 1)) + 1 if len(row) else np.zeros(0, int)
        head, tail = np.concatenate([[0], cut])[: len(row)], np.append(cut, len(row))[: len(row)] - 1
        row, begin, end = row[head], offset[head], offset[tail] + length
        whole = mixed((sums[row, end] - sums[row, begin]) * unshift(begin))
        return batch_of(arrow_schema(_MARKS), [doc_id[row], start[row] + begin, start[row] + end, whole.view(np.int64)])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            anchors = held.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if whole:
                yield repeated(held.slice(0, whole))
                held = held.slice(whole)
        if held:
            yield repeated(held)

    return sort


def _list_suffixes(length: int):
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, row, offset, prints = _suffixes(batch, length)
                start = batch.column("start").to_numpy()[row] + offset
                yield batch_of(arrow_schema(_MARKS), [batch.column("doc_id").to_numpy()[row], start, start + length, prints.view(np.int64)])

    return suffixes


def _without(text: bytes, marks: pa.ListScalar) -> tuple[list[dict], bytes]:
    """The marked spans of a text, joined where they meet, and the other bytes."""
    if not marks.is_valid:
        return [], text
    data = _bytes(text)
    start, stop, known = (c.to_numpy() for c in marks.values.flatten())
    same = _same(data, start, stop, known)
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, start[same], 1)
    np.add.at(change, stop[same], -1)
    gone = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2)
    return [{"start": a, "stop": b} for a, b in edges.tolist()], data[~gone[:-1]].tobytes()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(_RESULT)
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            texts = [text or b"" for text in utf8(batch.column("text"))]
            spans, kept = zip(*(_without(text, marks) for text, marks in zip(texts, batch.column("marks"))))
            yield batch_of(schema, [batch.column("doc_id"), [len(text) for text in texts], spans, kept])


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that have an equal one, by ``keys``, at an earlier place."""
    first = rows.groupBy(*keys).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first, keys).where(F.struct("doc_id", "start") > F.col("first")).select(_MARKS.names)


def without_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``spans`` (removed bytes of the UTF-8 text, end exclusive) and ``kept``.

    A byte is removed if it lies in ``length`` successive bytes that also start at an earlier place: in a document with
    a smaller key, or earlier in the same one; the two may overlap. Strings are judged on the input, not on what is
    left. ``kept`` is binary, as a cut may divide a character. ``length`` is at least ``GRAM``.

    Null texts are empty. Of rows with one key, only equal strings at different places count as repeats, so identical
    rows are treated alike. Documents without a key are neither changed nor compared. Other columns are ignored.
    """
    docs = text_rows(docs, id_col, text_col)
    found = docs.mapInArrow(_find_runs(length), _RUNS)
    common = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = materialized(found.join(common, "anchor"), "shared_runs")

    kinds = shared.groupBy("anchor", "print").agg(F.min(F.struct("doc_id", "start", "stop")).alias("first"))
    kinds = materialized(kinds.select("anchor", "print", "first.*"), "first_runs")
    contexts = kinds.groupBy("anchor").agg(F.count("*").alias("contexts")).where("contexts > 1")
    wanted = F.collect_list(F.struct("start", "stop", "print", "anchor", "contexts")).alias("wanted")
    wanted = kinds.join(contexts, "anchor").groupBy("doc_id").agg(wanted)
    pieces = materialized(docs.join(wanted, "doc_id", "left").mapInArrow(_cut_pieces, _PIECES), "pieces")

    buckets = pieces.where(F.col("contexts") <= BUCKET).repartition("anchor").sortWithinPartitions("anchor")
    suffixes = pieces.where(F.col("contexts") > BUCKET).mapInArrow(_list_suffixes(length), _MARKS)
    marks = (
        _repeated(shared, ["anchor", "print"])
        .unionByName(buckets.mapInArrow(_sort_buckets(length), _MARKS))
        .unionByName(_repeated(suffixes, ["print"]))
    )
    marks = marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "print")).alias("marks"))
    return docs.join(marks, "doc_id", "left").mapInArrow(_remove, _RESULT)
