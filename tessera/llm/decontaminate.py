"""Benchmark decontamination: which words of a document also stand in a test item.

Texts are reduced to lower-case words of letters, digits and non-ASCII characters. Every run of ``window`` words
of an item (or the whole item, if shorter) is a pattern; one Aho-Corasick automaton over all patterns reads each
document once, and match ends are mapped back to word numbers. No shuffle is needed: documents stay where they are.

Benchmarks are small, but nothing here trusts that. Patterns are dealt into blocks of bounded size; each block is
one automaton, and a benchmark of several blocks takes several passes over the text, each adding to the result of
the one before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import arrow_schema, batch_of, text_rows, utf8

#: Pattern characters in one automaton, which takes about 60 bytes of memory for each.
BLOCK_CHARS = 4_000_000

_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_FOUND = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
_automata: dict[str, ahocorasick.Automaton] = {}


def words(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(_LETTERS).split()


def _line(tokens: list[bytes]) -> str:
    """Words between single spaces, one character per byte, so that a match always covers whole words."""
    return f" {b' '.join(tokens).decode('latin-1')} "


def item_patterns(items: Iterator[tuple[object, str | None]], window: int) -> dict[str, set[str]]:
    """The patterns of all items, each with the ids of the items that hold it."""
    patterns: dict[str, set[str]] = {}
    for item_id, text in items:
        tokens = words((text or "").encode())
        for i in range(max(1, len(tokens) - window + 1) if tokens else 0):
            patterns.setdefault(_line(tokens[i : i + window]), set()).add("" if item_id is None else str(item_id))
    return patterns


def _automaton(key: str, block: list[tuple[str, int, list[str]]]) -> ahocorasick.Automaton:
    """Built once per Python worker and kept for its later tasks."""
    if key not in _automata:
        _automata.clear()
        automaton = ahocorasick.Automaton()
        for pattern, n, ids in block:
            automaton.add_word(pattern, (n, ids))
        automaton.make_automaton()
        _automata[key] = automaton
    return _automata[key]


def _scan(block: list[tuple[str, int, list[str]]], last: bool):
    """A function for ``mapInArrow`` that adds one block's matches to those found before."""
    key = hashlib.sha1(repr(block).encode()).hexdigest()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, automaton = arrow_schema(_FOUND), _automaton(key, block) if block else None
        for batch in batches:
            texts, n_words, hits, items = utf8(batch.column("text")), [], [], []
            before = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for text, hit, ids in zip(texts, *before):
                tokens = words(text or b"")
                n_words.append(len(tokens))
                if automaton is not None and tokens:
                    line = _line(tokens)
                    if found := list(automaton.iter(line)):
                        spaces = np.cumsum(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                        covered = np.zeros(len(tokens) + 1, np.int32)
                        names = set(ids)
                        for end, (n, own) in found:
                            stop = spaces[end] - 1
                            covered[stop - n] += 1
                            covered[stop] -= 1
                            names.update(own)
                        covered = np.cumsum(covered[:-1]) > 0
                        covered[hit] = True
                        hit, ids = np.flatnonzero(covered).tolist(), sorted(names)
                hits.append(hit)
                items.append(ids)
            text = pa.nulls(len(texts), pa.string()) if last else batch.column("text")
            yield batch_of(schema, [batch.column("doc_id"), text, n_words, hits, items])

    return scan


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``hits`` (numbers of the words inside a match) and ``items`` (ids,
    sorted as strings, of the items with a match).

    Null or wordless texts have no words and no hits; null or wordless items match nothing; an item without an id
    counts as the item ``""``. Repeated documents each keep their row, and without documents or items the result is
    empty or free of hits. Other columns of either table are ignored.
    """
    rows = items.select(F.col(item_col), F.col(item_text_col)).toLocalIterator()
    blocks: list[list[tuple[str, int, list[str]]]] = [[]]
    size = 0
    for pattern, ids in sorted(item_patterns(rows, window).items()):
        if size + len(pattern) > BLOCK_CHARS:
            blocks.append([])
            size = 0
        size += len(pattern)
        blocks[-1].append((pattern, pattern.count(" ") - 1, sorted(ids)))
    found = text_rows(docs, id_col, text_col).select(
        F.col("doc_id").cast("long"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for k, block in enumerate(blocks):
        found = found.mapInArrow(_scan(block, last=k == len(blocks) - 1), _FOUND)
    return found.drop("text")


def contaminated(n_hit, n_words):
    """At least a twentieth of a document's words stand in test items."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
