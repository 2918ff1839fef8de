"""Language identification with a small convolutional network over bytes, trained here with numpy.

A text is cut into windows of ``WINDOW`` bytes that together cover all of it. In each window, filters of two, three
and four bytes slide over the text; the strongest answer of every filter (max pooling) feeds one softmax layer. The
text's language is the one with the highest mean log-probability over its windows.

A filter over bytes is a sum of table entries, one table for each of its positions. For prediction, the tables of
neighbouring positions are added up beforehand for all 65,536 pairs of bytes, which halves the work.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import arrow_schema, batch_of, labelled_sample, text_rows, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
UNKNOWN = "und"

_PREDICTED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)
_LATIN = re.compile(rb"[A-Za-z]")


@dataclass
class ByteNetwork:
    """Weights: ``tables[w][j, byte, f]`` of filter ``f`` of width ``w`` at position ``j``, then one dense layer."""

    labels: list[str]
    tables: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def paired(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables for pairs of bytes: for the first two positions of all filters, for the last two of the widest,
        and for the last byte of those of three."""

        def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (a[:, None, :] + b[None, :, :]).reshape(65536, -1)

        first = np.concatenate([pair(self.tables[w][0], self.tables[w][1]) for w in WIDTHS], axis=1)
        return first, pair(self.tables[4][2], self.tables[4][3]), self.tables[3][2]


def windows(text: bytes) -> np.ndarray:
    """All bytes of a text, A-Z in lower case, as rows of ``WINDOW``, the last one filled up with spaces."""
    size = max(1, -(-len(text) // WINDOW)) * WINDOW
    return np.frombuffer(text.lower().ljust(size), np.uint8).reshape(-1, WINDOW)


def train(sample: list[tuple[bytes, str]], epochs: int = 12, batch: int = 64, seed: int = 5) -> ByteNetwork:
    """Fits the network to labelled texts by Adam on the windows of all of them."""
    labels = sorted({label for _, label in sample})
    cut = [windows(text) for text, _ in sample]
    x = np.concatenate(cut).astype(np.int64)
    y = np.repeat([labels.index(label) for _, label in sample], [len(c) for c in cut])
    draw = np.random.default_rng(seed)
    net = {f"t{w}": draw.normal(0, 0.3, (w, 256, FILTERS)) for w in WIDTHS}
    net |= {"bias": np.zeros(len(WIDTHS) * FILTERS), "dense": draw.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(labels)))}
    net["dense_bias"] = np.zeros(len(labels))
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(x))
        for i in range(0, len(x), batch):
            rows = order[i : i + batch]
            gradient = _gradient(net, x[rows], y[rows])
            step += 1
            for k, g in gradient.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                net[k] -= 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    small = {k: v.astype(np.float32) for k, v in net.items()}
    return ByteNetwork(labels, {w: small[f"t{w}"] for w in WIDTHS}, small["bias"], small["dense"], small["dense_bias"])


def _gradient(net: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy. Only the place where a filter answers strongest passes a gradient back."""
    n, pooled, places = len(x), [], {}
    for w in WIDTHS:
        answers = sum(net[f"t{w}"][j][x[:, j : x.shape[1] - w + 1 + j]] for j in range(w))
        places[w] = answers.argmax(1)
        pooled.append(np.take_along_axis(answers, places[w][:, None, :], 1)[:, 0])
    raw = np.concatenate(pooled, 1) + net["bias"]
    hidden = np.maximum(raw, 0)
    logits = hidden @ net["dense"] + net["dense_bias"]
    p = np.exp(logits - logits.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    p[np.arange(n), y] -= 1
    p /= n
    back = (p @ net["dense"].T) * (raw > 0)
    out = {"dense": hidden.T @ p, "dense_bias": p.sum(0), "bias": back.sum(0)}
    for k, w in enumerate(WIDTHS):
        own, table = back[:, k * FILTERS : (k + 1) * FILTERS], np.zeros_like(net[f"t{w}"])
        for j in range(w):
            byte = np.take_along_axis(x, places[w] + j, 1)
            np.add.at(table[j], (byte, np.arange(FILTERS)[None, :]), own)
        out[f"t{w}"] = table
    return out


def log_probabilities(net: ByteNetwork, paired: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    """Per window (a row of ``x``) and language."""
    first, last, third = paired
    pair = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
    answers = np.take(first, pair, axis=0)
    answers[:, :-1, FILTERS : 2 * FILTERS] += np.take(third, x[:, 2:], axis=0)
    answers[:, :-2, 2 * FILTERS :] += np.take(last, pair[:, 2:], axis=0)
    # The last places hold unfinished sums of the wider filters, which don't count.
    answers[:, -1, FILTERS:] = -np.inf
    answers[:, -2, 2 * FILTERS :] = -np.inf
    logits = np.maximum(answers.max(1) + net.bias, 0) @ net.dense + net.dense_bias
    top = logits.max(1, keepdims=True)
    return logits - top - np.log(np.exp(logits - top).sum(1, keepdims=True))


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (bool(_LATIN.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "replace")))


def _predict(net: ByteNetwork, block: int = 512):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, paired = arrow_schema(_PREDICTED), net.paired()
        for batch in batches:
            texts = [t if has_letter(t) else None for t in utf8(batch.column("text"))]
            total = np.zeros((len(texts), len(net.labels)))
            held, owners, size = [], [], 0
            for i, text in enumerate([*texts, None]):
                if text:
                    held.append(windows(text))
                    owners.append(np.full(len(held[-1]), i))
                    size += len(held[-1])
                if held and (size >= block or i == len(texts)):
                    x, owner = np.concatenate(held), np.concatenate(owners)
                    for k in range(0, len(x), block):
                        np.add.at(total, owner[k : k + block], log_probabilities(net, paired, x[k : k + block]))
                    held, owners, size = [], [], 0
            n = np.array([max(1, -(-len(t or b"") // WINDOW)) for t in texts])
            p = np.exp(total / n[:, None])
            p /= p.sum(1, keepdims=True)
            best = p.argmax(1)
            names = [net.labels[b] if t else UNKNOWN for b, t in zip(best, texts)]
            score = [float(p[i, b]) if t else 0.0 for i, (b, t) in enumerate(zip(best, texts))]
            yield batch_of(schema, [batch.column("doc_id"), names, score])

    return predict


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 400, crop: int = 1024) -> ByteNetwork | None:
    """Trains on at most ``per_label`` texts of each language, each cropped to ``crop`` characters.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``. None without labelled texts.
    """
    sample = [(text, label) for text, label in labelled_sample(docs, labels, per_label, crop) if has_letter(text)]
    return train(sample) if sample else None


def identify(docs: DataFrame, net: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred`` and ``score``, the probability of that language.

    Null texts and texts without any letter are ``und`` with score 0, as is everything when nothing could be
    learned. Every byte of a text counts. Repeated documents keep their rows; an empty table gives an empty result.
    """
    rows = text_rows(docs, id_col, text_col)
    if net is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(_predict(net), _PREDICTED)
