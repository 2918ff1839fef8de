"""Removal of passages that an earlier document already has, by parsing documents relative to all others.

The reference is an index of all documents' windows of ``window`` successive words, dealt into blocks by hash. A document
is parsed greedily into factors: from a word whose window stands in an earlier document, a factor runs on for as long as
the next window does, too. Factors are at least one window long by construction, and their words are the repeated spans.

To keep the index small, successive windows that share an anchor are one entry (see ``anchors``). Entries whose anchor
stands in one document only can't be repeated, and those equal as a whole are decided at once. Only where an anchor has
different surroundings, at the edges of factors, are single windows looked up: those of the first document with each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.anchors import runs
from tessera.llm.common import arrow_schema, batch_of, gathered, text_rows, utf8
from tessera.llm.words import run_hashes, word_hashes
from tessera.sources.store import materialized

_ENTRIES = T.StructType([T.StructField(name, T.LongType()) for name in ("anchor", "entry", "doc_id")])
_WINDOWS = T.StructType([T.StructField("window", T.LongType()), T.StructField("doc_id", T.LongType())])
_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
_PARSED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(_SPAN)),
        T.StructField("kept", T.StringType()),
    ]
)


def factors(known: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Spans of words covered by known windows; factors that overlap or touch are one span."""
    spans: list[tuple[int, int]] = []
    for start in np.flatnonzero(known).tolist():
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], start + window)
        else:
            spans.append((start, start + window))
    return spans


def _entries(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first and last window of each entry of a document."""
    parts = list(runs(words, window, max(1, window // 3)))
    if not parts:
        return (np.zeros(0, np.int64),) * 4
    anchor, start, stop, entry = (np.concatenate(c) for c in zip(*parts))
    return anchor.view(np.int64), entry.view(np.int64), start, stop - window


def _within(n: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``n`` windows lie in the given entries."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    return np.cumsum(change)[:n] > 0


def _list_entries(window: int):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                if doc_id is not None:
                    anchor, entry, _, _ = _entries(word_hashes(text or b""), window)
                    yield anchor, entry, np.full(len(entry), doc_id)

    return lambda batches: gathered(arrow_schema(_ENTRIES), entries(batches))


def _list_windows(window: int):
    """The single windows of the entries in ``wanted``."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), batch.column("wanted")):
                if wanted.is_valid:
                    words = word_hashes(text or b"")
                    _, entry, first, last = _entries(words, window)
                    own, chosen = run_hashes(words, window).view(np.int64), np.isin(entry, wanted.values.to_numpy())
                    own = np.unique(own[_within(len(own), first[chosen], last[chosen])])
                    yield own, np.full(len(own), doc_id)

    return lambda batches: gathered(arrow_schema(_WINDOWS), windows(batches))


def _parse(window: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema(_PARSED)
        for batch in batches:
            sizes, found, kept = [], [], []
            for text, earlier in zip(utf8(batch.column("text")), batch.column("earlier")):
                words, spans = (text or b"").split(), []
                if earlier.is_valid:
                    hashes, known = word_hashes(text or b""), earlier.values.to_numpy()
                    _, entry, first, last = _entries(hashes, window)
                    own, whole = run_hashes(hashes, window).view(np.int64), np.isin(entry, known)
                    spans = factors(np.isin(own, known) | _within(len(own), first[whole], last[whole]), window)
                sizes.append(len(words))
                found.append([{"start": a, "stop": b} for a, b in spans])
                for a, b in reversed(spans):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
            yield batch_of(schema, [batch.column("doc_id"), sizes, found, kept])

    return parse


def _first(rows: DataFrame, key: str) -> DataFrame:
    """The first document of every key that stands in several."""
    found = rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return found.where("first < last").select(key, "first")


def without_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``spans`` (repeated words, end exclusive) and ``kept`` (the others).

    A word is repeated if it lies in ``window`` successive words that also stand in a document with a smaller key,
    whatever is removed there. Repeats within a document stay, as do those between rows of one key. Null and empty
    texts have no words; documents without a key are neither changed nor compared. Other columns are ignored.
    """
    docs = text_rows(docs, id_col, text_col)
    entries = docs.mapInArrow(_list_entries(window), _ENTRIES)
    shared = materialized(entries.join(_first(entries, "anchor").select("anchor"), "anchor"), "shared_entries")
    kinds = shared.groupBy("anchor", "entry").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    kinds = materialized(kinds, "first_entries")
    whole = shared.join(kinds.where("first < last"), ["anchor", "entry"]).where("doc_id > first")

    edges = kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchor")
    edges = edges.groupBy(F.col("first").alias("doc_id")).agg(F.collect_set("entry").alias("wanted"))
    windows = docs.join(edges, "doc_id", "left").mapInArrow(_list_windows(window), _WINDOWS)
    windows = materialized(windows, "edge_windows")
    single = windows.join(_first(windows, "window"), "window").where("doc_id > first")

    earlier = whole.select("doc_id", "entry").union(single.select("doc_id", "window"))
    earlier = earlier.groupBy("doc_id").agg(F.collect_set("entry").alias("earlier"))
    return docs.join(earlier, "doc_id", "left").mapInArrow(_parse(window), _PARSED)
