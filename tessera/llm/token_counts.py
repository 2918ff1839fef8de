"""Counting a corpus's tokens without encoding it.

A byte-level tokenizer never merges across a single space between two words, so a text falls into pre-tokens, most of
which occur again and again. Each distinct pre-token is encoded once in the whole corpus; a document's number of tokens
is the sum over its pre-tokens of frequency times pieces. No token id is ever stored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import arrow_schema, batch_of, text_rows
from tessera.llm.postings import chunks, lists

#: Only in each chunk's row of the empty pre-token, which every document has.
_DOCS = T.StructField("docs", T.ArrayType(T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_bytes", T.LongType())])))
_ROWS = T.StructField("rows", T.ArrayType(T.ShortType(), False))
FREQUENCIES = T.StructType([T.StructField("pretoken", T.StringType()), T.StructField("first", T.LongType()), _ROWS, _DOCS])
TOKENS = T.StructType([T.StructField("first", T.LongType()), _ROWS, T.StructField("tokens", T.ArrayType(T.ShortType(), False)), _DOCS])
COUNTS = T.StructType([T.StructField(name, T.LongType()) for name in ("doc_id", "n_bytes", "n_tokens")])
PRETOKENS = T.StructType([T.StructField("pretoken", T.StringType())])

_SPACE = r"[\t-\r\x{85}\p{Z}]"
#: A text in which a space follows white space and ends the text or is followed by more: a cut there could part what
#: merges. The mark for cuts must not occur in it either.
_HARD = f"{_SPACE} (?:{_SPACE}|$)|\x00"
_WORD_EDGE = re.compile(r"(?<=\S)(?= \S)")
_tokenizers: dict[str, object] = {}
#: Occurrences of pre-tokens that a task holds before it adds them up.
_HELD = 1 << 22


def check_tokenizer(path: str) -> None:
    """Raises unless texts may be cut before single spaces: the file must split words as byte-level ones do."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    split = model["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    added = [t for t in model["added_tokens"] if t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])]
    if not plain or model["normalizer"] or added:
        raise ValueError(f"{path}: only byte-level tokenizers whose added tokens hold no white space are supported")


def pretokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row and the text of every pre-token: cuts come before spaces, and between a letter and a mark after it."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    hard = pc.match_substring_regex(texts, _HARD).to_numpy(zero_copy_only=False)
    marked = pc.replace_substring_regex(pc.replace_substring(texts, " ", "\x00 "), r"(\p{L})([.,;:!?])", "\\1\x00\\2")
    parts = pc.split_pattern(marked, "\x00")
    rows = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    if not hard.any():
        return rows, parts.values
    plain = ~hard[rows]
    odd = [(row, part) for row in np.flatnonzero(hard) for part in _WORD_EDGE.split(texts[row].as_py())]
    odd_rows, odd_parts = zip(*odd)
    words = pa.concat_arrays([parts.values.filter(pa.array(plain)), pa.array(odd_parts, pa.large_string())])
    return np.append(rows[plain], odd_rows), words


def _in_order(words: pa.Array) -> pa.Array:
    """Sorted: neighbours then share their beginnings, which shuffles compress."""
    return words.take(pc.array_sort_indices(words))


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(PRETOKENS)
    for _, chunk in chunks(batches, "text"):
        yield batch_of(schema, [_in_order(pc.unique(pretokens(chunk.column("text"))[1]))])
    yield batch_of(schema, [[""]])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(FREQUENCIES)
    for first, chunk in chunks(batches, "text"):
        n, texts = chunk.num_rows, chunk.column("text")
        rows, words = pretokens(texts)
        distinct = _in_order(pc.unique(words))
        codes = pc.index_in(words, distinct).to_numpy().astype(np.int64)
        # A row stands in a pre-token's list as often as the pre-token stands in it.
        keys, ends = np.sort(codes * n + rows), np.cumsum(np.bincount(codes))
        listed = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array((keys % n).astype(np.int16)))
        yield batch_of(schema, [distinct, np.full(len(distinct), first), listed, pa.nulls(len(distinct))])
        sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
        every = pa.StructArray.from_arrays([chunk.column("doc_id"), sizes], ["doc_id", "n_bytes"])
        yield batch_of(schema, [[""], [first], [np.arange(n)], pa.ListArray.from_arrays([0, n], every)])


def _sum_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the pieces of each document as far as they have come together in this task."""
    schema, held, size = arrow_schema(TOKENS), [], 0

    def summed() -> pa.RecordBatch:
        keys, where = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        tokens = np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)
        some = tokens > 0
        _, rows, counts = lists(keys[some] >> 15, keys[some] & 0x7FFF, tokens[some])
        firsts = np.unique(keys[some] >> 15)
        return batch_of(schema, [firsts, rows, counts, pa.nulls(len(firsts))])

    for batch in batches:
        first, pieces, rows, docs = batch.columns
        named = docs.is_valid()
        if pc.any(named).as_py():
            kept = batch.filter(named)
            none = pa.array([np.zeros(len(r)) for r in kept.column("rows").to_pylist()], pa.list_(pa.int16()))
            yield batch_of(schema, [kept.column("first"), kept.column("rows"), none, kept.column("docs")])
        n = pc.list_value_length(rows).to_numpy()
        held.append((np.repeat(first.to_numpy(), n) << 15 | rows.flatten().to_numpy(), np.repeat(pieces.to_numpy(), n)))
        size += len(held[-1][0])
        if size >= _HELD:
            yield summed()
            held, size = [], 0
    if size:
        yield summed()


def _per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the sums of each chunk, whose rows follow each other, as one vector with a place for each document."""
    schema, chunk, docs, tokens = arrow_schema(COUNTS), None, None, np.zeros(1 << 15, np.int64)

    def counted() -> pa.RecordBatch:
        return batch_of(schema, [*docs.flatten(), tokens[: len(docs)]])

    for batch in batches:
        for k, first in enumerate(batch.column("first").to_pylist()):
            if first != chunk:
                if docs is not None:
                    yield counted()
                chunk, docs = first, None
                tokens[:] = 0
            _, rows, sums, named = (column[k] for column in batch.columns)
            np.add.at(tokens, rows.values.to_numpy(), sums.values.to_numpy())
            docs = named.values if named.is_valid else docs
    if docs is not None:
        yield counted()


def pieces_with(path: str):
    """A column function: the number of tokens that the tokenizer file makes of each text."""

    def count(texts: pa.Array) -> pa.Array:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path not in _tokenizers:
            _tokenizers[path] = Tokenizer.from_file(path)
        found = _tokenizers[path].encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return pa.array(map(len, found), pa.int64())

    return F.arrow_udf(count, "long")


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` of its text in UTF-8, and ``n_tokens``, its tokens without any
    that the tokenizer would add.

    Null and empty texts have no tokens; repeated rows are counted each by itself; an empty table gives no rows. The
    frequent pre-tokens arrive as one list per chunk of documents, and a join that is uneven all the same is split by
    adaptive execution, since every pre-token has one row on the other side.
    """
    check_tokenizer(tokenizer_file)
    texts = text_rows(docs, id_col, text_col)
    distinct = texts.select("text").mapInArrow(_distinct, PRETOKENS).distinct()
    pieces = distinct.withColumn("pieces", pieces_with(tokenizer_file)("pretoken"))
    found = texts.mapInArrow(_frequencies, FREQUENCIES).join(pieces, "pretoken").select("first", "pieces", "rows", "docs")
    sums = found.mapInArrow(_sum_tokens, TOKENS).repartition("first").sortWithinPartitions("first")
    return sums.mapInArrow(_per_document, COUNTS)
