"""Which tokens of one tokenizer stand for which tokens of another, counted over a whole corpus.

Both tokenizers cut the same bytes. Where both end a token, a group ends; within a group, every token of one side is
linked with every token of the other. A corpus holds many copies of the same text, so texts are first gathered by their
full content, each distinct one is encoded and aligned once, and its pairs count once for every copy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import arrow_schema, batch_of, text_rows
from tessera.llm.packing import encoding
from tessera.llm.postings import chunks, lists
from tessera.sources.store import materialized

#: Text aligned at a time, in bytes, and links listed at a time: these bound a task's memory.
_CHUNK, _LINKS = 4 << 20, 1 << 22
#: Bits of a token id of the second tokenizer within a pair's number.
_B_BITS = 20

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
#: Rows of two kinds: those with a pair list the texts that have it, the others describe one text each.
ALIGNED = T.StructType(
    [
        T.StructField("pair", T.LongType()),
        T.StructField("first", T.LongType()),
        T.StructField("rows", T.ArrayType(T.ShortType(), False)),
        T.StructField("counts", T.ArrayType(T.ShortType(), False)),
        T.StructField("docs", T.LongType()),
        T.StructField("key", T.BinaryType()),
        *[T.StructField(name, T.LongType()) for name in MEASURES],
        T.StructField("groups_sha256", T.StringType()),
    ]
)
_models: dict[tuple[str, str], "Pair"] = {}


class Pair:
    """Two tokenizers: a byte-level one, given the text after a space, and a sentencepiece one that adds that space."""

    def __init__(self, byte_level_file: str, sentencepiece_file: str):
        import sentencepiece

        self.a = encoding(byte_level_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_file)
        a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.b_bytes = [_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (a_bytes, self.b_bytes))
        # Decimal ids with what may follow them where groups are written out: a,a|b,b;
        names = [f"{i}{mark}" for side, marks in ((a_bytes, ",|"), (self.b_bytes, ",;")) for mark in marks for i in range(len(side))]
        self.names = pa.array(names, pa.large_string())

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, list[int]] | None]:
        """The ids of both sides, or None for a text that is empty or that the second side changes."""
        found = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            same = text and b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode()
            found.append((self.a.encode_to_numpy(" " + text, disallowed_special=()), b) if same else None)
        return found


def _piece_bytes(piece: str) -> bytes:
    byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


def _joined(parts: list) -> np.ndarray:
    return np.concatenate([np.asarray(p, np.int64) for p in parts]) if parts else np.zeros(0, np.int64)


class Alignment:
    """The groups of many texts at once, laid end to end."""

    def __init__(self, pair: Pair, encoded: list[tuple[np.ndarray, list[int]]]):
        self.pair = pair
        self.ids = [_joined([e[side] for e in encoded]) for side in (0, 1)]
        self.lengths = [np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1)]
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip((pair.a_sizes, pair.b_sizes), self.ids)]
        closing = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
        self.closing = closing
        #: The group of each token, and how many tokens each group has, for both sides.
        self.group = [np.cumsum(c) - c for c in closing]
        self.members = [np.bincount(g) for g in self.group]
        text_of = np.repeat(np.arange(len(encoded)), self.lengths[0])
        self.a_text = text_of
        self.text = text_of[closing[0]]

    def measures(self) -> list[np.ndarray]:
        n = len(self.lengths[0])
        links = self.members[0] * self.members[1]
        return [*self.lengths, np.bincount(self.text, minlength=n), np.bincount(self.text, links, n).astype(np.int64)]

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as a,a|b,b; with decimal ids."""
        before = [np.cumsum(m) - m for m in self.members]
        place = [np.arange(len(self.ids[0])) + before[1][self.group[0]], np.arange(len(self.ids[1])) + (before[0] + self.members[0])[self.group[1]]]
        last = [np.append(np.diff(g) > 0, True) for g in self.group]
        n_a, n_b = len(self.pair.a_sizes), len(self.pair.b_sizes)
        names = np.empty(len(place[0]) + len(place[1]), np.int64)
        names[place[0]] = self.ids[0] + n_a * last[0]
        names[place[1]] = 2 * n_a + self.ids[1] + n_b * last[1]
        written = self.pair.names.take(pa.array(names))
        offsets, data = np.frombuffer(written.buffers()[1], np.int64), memoryview(written.buffers()[2])
        stops = offsets[np.cumsum(self.lengths[0] + self.lengths[1])]
        return [hashlib.sha256(data[a : b - 1]).hexdigest() for a, b in zip([0, *stops.tolist()], stops.tolist())]

    def links(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each pair of ids, the row of a text that has it, and how often; in order of pair and row."""
        group, (ids_a, ids_b), row = self.group[0], self.ids, rows[self.a_text]
        partners, first = self.members[1][group], (np.cumsum(self.members[1]) - self.members[1])[group]
        slices = np.searchsorted(np.cumsum(partners), np.arange(_LINKS, partners.sum() + _LINKS, _LINKS))
        found, start = [], 0
        for stop in [*(slices + 1).tolist(), len(ids_a)]:
            n = partners[start:stop]
            a = np.repeat(np.arange(start, start + len(n)), n)
            b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + first[a]
            found.append(np.unique((ids_a[a] << _B_BITS | ids_b[b]) << 15 | row[a], return_counts=True))
            start = max(start, stop)
        keys, where = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([c for _, c in found])).astype(np.int64)
        return keys >> 15, keys & 0x7FFF, counts


def _align(byte_level_file: str, sentencepiece_file: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, schema = (byte_level_file, sentencepiece_file), arrow_schema(ALIGNED)
        if files not in _models:
            _models[files] = Pair(*files)
        for first, chunk in chunks(batches, "text", _CHUNK):
            n, copies = chunk.num_rows, chunk.column("copies").to_numpy()
            encoded = _models[files].encode(chunk.column("text").to_pylist())
            rows = np.array([i for i, e in enumerate(encoded) if e], np.int64)
            measures, digests = np.zeros((len(MEASURES), n), np.int64), np.full(n, "", object)
            if len(rows):
                aligned = Alignment(_models[files], [encoded[i] for i in rows])
                measures[:, rows], digests[rows] = aligned.measures(), aligned.digests()
                pairs, in_rows, counts = aligned.links(rows)
                starts = np.flatnonzero(np.diff(pairs, prepend=-1))
                docs = np.add.reduceat(copies[in_rows], starts)
                _, *found = lists(pairs, in_rows, counts)
                yield batch_of(schema, [pairs[starts], np.full(len(starts), first), *found, docs, *[pa.nulls(len(starts))] * 6])
            none = pa.nulls(n)
            yield batch_of(schema, [none, first + np.arange(n), none, none, none, chunk.column("key"), *measures, digests])

    return align


def align_tokens(docs: DataFrame, byte_level_file: str, sentencepiece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its tokens on both sides (``n_a``, ``n_b``), groups and links, a digest of the groups, and
    how common its links are. A pair of ids counts once for each document of the corpus in which it is linked:
    ``count_sum`` adds this up over the document's links, ``n_best`` are those links whose first id has no more common
    partner.

    Texts that are null or empty, or that the second tokenizer changes, have no tokens: zeros, and an empty digest.
    Repeated rows each get their row and count as documents of their own; an empty table gives no rows.
    """
    texts = text_rows(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    distinct = texts.groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", key)
    aligned = materialized(distinct.mapInArrow(_align(byte_level_file, sentencepiece_file), ALIGNED), "aligned_texts")

    listed = aligned.where(F.col("pair").isNotNull())
    pairs = listed.groupBy("pair", F.shiftright("pair", _B_BITS).alias("a")).agg(F.sum("docs").alias("count"))
    most = pairs.groupBy("a").agg(F.max("count").alias("most"))
    rated = pairs.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    times = F.col("e.counts")
    sums = (
        listed.join(rated, "pair")
        .select("first", "count", "best", F.explode(F.arrays_zip("rows", "counts")).alias("e"))
        .groupBy((F.col("first") + F.col("e.rows")).alias("first"))
        .agg(F.sum(F.col("best") * times).alias("n_best"), F.sum(F.col("count") * times).alias("count_sum"))
    )
    described = aligned.where(F.col("key").isNotNull()).select("first", "key", *MEASURES, "groups_sha256").join(sums, "first", "left")
    sums_or_none = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return texts.select("doc_id", key).join(described, "key").select("doc_id", *MEASURES, *sums_or_none, "groups_sha256")
