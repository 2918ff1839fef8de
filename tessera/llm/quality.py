"""Quality scores by a vote of the nearest labelled documents in a latent semantic space.

A document's terms are hashed byte triples of its whole text and counts of stuttering words; damped, weighted by
rarity and projected on the leading singular vectors of a labelled sample, they become one short vector. Every
document is compared with all labelled vectors, block by block, and the labels of the most similar ones vote with
their similarity. The labelled sample is bounded, so it can be broadcast; the documents are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import arrow_schema, batch_of, labelled_sample, text_rows, utf8

TERMS = 4096  # hashed byte triples; four more terms count stuttering
DIMENSIONS = 48

_SCORED = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType())])


@dataclass
class LatentSpace:
    """The projection and the labelled vectors, all rows of length one."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def term_counts(text: bytes) -> np.ndarray:
    """Damped shares of hashed byte triples, then how often a word repeats the one before it, in four steps."""
    out = np.zeros(TERMS + 4, np.float32)
    if len(text) > 2:
        b = np.frombuffer(text, np.uint8).astype(np.uint32)
        h = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA77 + b[2:] * 0xC2B2AE3D) >> np.uint32(20)
        out[:TERMS] = np.sqrt(np.bincount(h, minlength=TERMS) / len(h))
    if len(words := text.split()) > 1:
        share = sum(map(bytes.__eq__, words, words[1:])) / (len(words) - 1)
        out[TERMS:] = share > np.array([0.02, 0.1, 0.3, 0.6])
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def build(sample: list[tuple[bytes, int]], prior: float) -> LatentSpace:
    """Singular vectors of the labelled sample; ``prior`` is the share of label 1 among all labelled rows."""
    x = np.stack([term_counts(text) for text, _ in sample])
    rarity = np.log1p(len(x) / (1 + (x > 0).sum(0))).astype(np.float32)
    x *= rarity
    # Subspace iteration: the leading singular vectors without the square matrix of all terms.
    axes = np.random.default_rng(7).normal(size=(x.shape[1], min(DIMENSIONS, *x.shape))).astype(np.float32)
    for _ in range(12):
        axes, _ = np.linalg.qr(x.T @ (x @ axes))
    return LatentSpace(rarity, axes, _unit(x @ axes), np.array([label for _, label in sample]), prior)


def vote(space: LatentSpace, terms: np.ndarray, neighbours: int) -> np.ndarray:
    """Scores of documents given as rows of term counts.

    The sample holds both labels about equally, so votes are weighted back to the labels' real shares.
    """
    cosine = _unit((terms * space.rarity) @ space.axes) @ space.vectors.T
    k = min(neighbours, cosine.shape[1])
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, near, 1), 0) ** 8 + 1e-9
    good = space.labels[near] == 1
    share = np.clip((space.labels == 1).mean(), 1e-6, 1 - 1e-6)
    weight *= np.where(good, space.prior / share, (1 - space.prior) / (1 - share))
    return (weight * good).sum(1) / np.maximum(weight.sum(1), 1e-12)


def _score(space: LatentSpace, neighbours: int, block: int = 256):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema(_SCORED)
        for batch in batches:
            texts, out = utf8(batch.column("text")), []
            for i in range(0, len(texts), block):
                out.append(vote(space, np.stack([term_counts(t or b"") for t in texts[i : i + block]]), neighbours))
            yield batch_of(schema, [batch.column("doc_id"), np.concatenate(out or [[]]).astype(float)])

    return score


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500, crop: int = 20_000) -> LatentSpace | None:
    """Learns from at most ``per_label`` documents of each label, each cropped to ``crop`` characters.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label`` (0 or 1). None without any.
    """
    sample = labelled_sample(docs, labels, per_label, crop)
    prior = labels.agg(F.avg(F.col("label").cast("double"))).first()[0]
    return build(sample, prior) if sample else None


def score_quality(
    docs: DataFrame, space: LatentSpace | None, neighbours: int = 15, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``doc_id`` and ``score`` from 0 to 1, higher for texts more like those labelled 1.

    Null and empty texts are scored like any other, by whichever labelled texts are nearest to having no terms; with
    nothing learned, every score is 0. Repeated documents keep their rows; an empty table gives an empty result.
    """
    rows = text_rows(docs, id_col, text_col)
    if space is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"))
    return rows.mapInArrow(_score(space, neighbours), _SCORED)
