"""Packing of tokenised documents into training sequences of a fixed length, with hardly any padding.

A document is a run of token ids closed by an end mark. Full lengths are cut off as sequences of their own; the
rest goes to a partly filled sequence by the sum-of-squares rule: choose the fill level after which the sum of
squared counts of open sequences per level is smallest, which keeps all levels equally likely and so finds a
partner for any later size. When a task's documents end, the sequences still open are joined by cutting their
pieces, so at most one sequence per task needs padding.

Each task packs its own partition: no shuffle, no shared state, and a lost task is simply packed again.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.common import arrow_schema, batch_of, text_rows

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)
#: How a byte-level vocabulary splits a text into words; possessive, since no word is ever split again.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_encodings: dict[str, object] = {}


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def encoding(path: str):
    """The byte-level vocabulary of a tokenizer file, read once per Python worker.

    Ids in these files follow the order of merges, so they serve as ranks for the faster of two equal encoders.
    """
    if path not in _encodings:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        _encodings[path] = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[path]


class Packer:
    """Places pieces of documents into sequences of ``size`` ids; ``rows`` gathers the finished pieces."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id, self.rows = size, first_id, []
        self.count = np.zeros(size + 1, np.int64)  # open sequences per fill level
        self.open: dict[int, list[list[tuple]]] = {}

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        n, whole = len(ids), len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self._close([(doc_id, start, ids[start : start + self.size], n)])
        if whole < n:
            self._place((doc_id, whole, ids[whole:].copy(), n))

    def _place(self, piece: tuple) -> None:
        k, count = len(piece[2]), self.count
        # Growth of the sum of squares when a sequence moves from level h to h + k; level 0 is a new sequence, and
        # a full one leaves the sum.
        growth = 2.0 * (count[k:] - count[: self.size - k + 1]) + 2
        growth[-1] = 1 - 2 * count[self.size - k]
        growth[count[: self.size - k + 1] == 0] = np.inf
        growth[0] = 2 * count[k] + 1
        level = int(np.argmin(growth))
        pieces = self._take(level) if level else []
        pieces.append(piece)
        if level + k == self.size:
            self._close(pieces)
        else:
            self.open.setdefault(level + k, []).append(pieces)
            count[level + k] += 1

    def _take(self, level: int) -> list[tuple]:
        self.count[level] -= 1
        return self.open[level].pop()

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, n in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids), n, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Fills the fullest open sequences with pieces cut from the emptiest."""
        left = [(level, x) for level in sorted(self.open, reverse=True) for x in self.open[level]]
        self.open, spare = {}, []
        first, last = 0, len(left) - 1
        while first <= last or spare:
            pieces = left[first][1] if first <= last else []
            first += 1
            room = self.size - sum(len(p[2]) for p in pieces)
            while room and (spare or first <= last):
                if not spare:
                    spare, last = left[last][1], last - 1
                doc_id, start, ids, n = spare.pop()
                pieces.append((doc_id, start, ids[:room], n))
                if len(ids) > room:
                    spare.append((doc_id, start + room, ids[room:], n))
                room -= min(room, len(ids))
            self._close(pieces)


def _pack(path: str, size: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, encode = arrow_schema(PIECES), encoding(path).encode_to_numpy
        packer = Packer(size, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "", allowed_special="all")
                packer.add(doc_id, np.concatenate([ids, end], dtype="<u4", casting="unsafe"))
            if packer.rows:
                yield batch_of(schema, list(zip(*packer.rows)))
                packer.rows.clear()
        packer.finish()
        if packer.rows:
            yield batch_of(schema, list(zip(*packer.rows)))

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    size: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it starts in the document, its length, a checksum of its ids, the
    document's number of ids, and its sequence and place there.

    Null and empty texts are documents of the end mark alone; repeated rows are packed each by itself; an empty
    table gives no rows. Sequence ids are unique, not dense, and follow the input's partitions. A sequence of fewer
    than ``size`` ids is to be padded.
    """
    return text_rows(docs, id_col, text_col).mapInArrow(_pack(tokenizer_file, size, end_id), PIECES)
