"""Words of a text as 64-bit hashes, for operators that compare runs of words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Long texts are split into words this many bytes at a time.
CHUNK = 1 << 20


def _chunks(text: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + CHUNK)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word; words are divided by ASCII white space."""
    parts = []
    for chunk in _chunks(text):
        if words := chunk.split():
            parts.append(pd.util.hash_array(np.array(words, object), categorize=False))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finishing step of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` successive words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mixed(out)
