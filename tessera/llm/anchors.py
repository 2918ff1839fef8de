"""Anchors: a sample of places in a sequence that depends on the content alone.

Of every ``length`` successive symbols, the ``gram`` symbols with the smallest hash are the anchor, so equal stretches of
that length have theirs at the same offset wherever they stand. Successive stretches with one anchor are a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tessera.llm.words import mixed

#: Long texts are read this many bytes at a time; places within a chunk fit into ``_PLACE``.
CHUNK = 1 << 20
_PLACE = np.uint64(CHUNK - 1)


def _powers(base: int) -> np.ndarray:
    powers = np.full(CHUNK + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def running_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums from which ``fingerprint`` takes the hash of any part of the sequence (or of each row of sequences)."""
    sums = np.zeros((*symbols.shape[:-1], symbols.shape[-1] + 1), np.uint64)
    np.cumsum(symbols * _UP[: symbols.shape[-1]], axis=-1, out=sums[..., 1:])
    return sums


def unshift(start):
    """What makes a difference of running sums independent of the place it starts at."""
    return _DOWN[start]


def fingerprint(sums: np.ndarray, start, stop) -> np.ndarray:
    """Hashes of the parts from ``start`` to ``stop``; equal parts have equal ones wherever they stand."""
    return mixed((sums[..., stop] - sums[..., start]) * unshift(start))


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` successive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        x = np.minimum(x[:-step], x[step:])
        size += step
    return x


def runs(sequence: np.ndarray, length: int, gram: int, symbols: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, start, stop and fingerprint of every run. ``symbols`` gives the hash of each value, if they aren't hashes."""
    for at in range(0, len(sequence) - length + 1, CHUNK - length):
        part = sequence[at : at + CHUNK - 1]
        sums = running_sums(part if symbols is None else symbols[part])
        places = np.arange(len(sums) - gram)
        grams = fingerprint(sums, places, places + gram)
        anchors = _smallest((grams & ~_PLACE) | places.astype(np.uint64), length - gram + 1) & _PLACE
        start = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
        stop = np.append(start[1:], len(anchors)) + length - 1
        yield grams[anchors[start].astype(np.int64)], start + at, stop + at, fingerprint(sums, start, stop)
