"""PartEnum signatures: values that two sets share whenever they are similar enough.

Two sets whose Jaccard similarity reaches a limit differ in at most ``k`` elements, where ``k`` follows from their
sizes. Sizes are grouped into bands, each with its own ``k``; a set signs for its own band and, if a similar set could
lie there, for the next. The domain of elements is cut into ranges, and a signature is the hash of a set's elements in
some of them:

- Small sets: ranges come in groups of three, and every pair of ranges of a group is a signature. With more than
  ``k / 2`` groups, one group holds at most one difference, so one of its pairs is the same in both sets. A pair
  without elements says nothing, so there are some groups to spare, and the few sets that need more than those share
  one signature of sparse sets. Where a low limit would leave too many pairs empty, more than ``k`` single ranges sign.
- Large sets: single, longer ranges. Elements are hashes, so differences fall on ranges at random, and there are as
  many ranges as leave 25 without a difference on average. That none is left has a chance below e^-25.

``fine_signatures`` cut the domain into four times as many ranges as needed. Similar sets then share most of them, so
a set may do without its most common ones: as many as it has beyond ``k + 1``. Sets that just miss the limit differ in
more ranges than that, and need no common signature at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from math import comb

import numpy as np

from tessera.llm.words import mixed

#: Ranges without a difference that two similar large sets have on average, at least.
EXPECTED = 25
#: Fine ranges for each one that is needed.
FINE = 4


@dataclass(frozen=True)
class Band:
    """Sets of up to ``high`` elements, of which similar ones differ in up to ``differing``."""

    number: int
    high: int
    differing: int
    ranges: int
    #: Ranges in a group, of which each signature leaves one out; a group of one signs as it is.
    group: int
    #: Groups that may have an empty signature.
    spare: int


def _long_ranges(differing: int, smallest: int) -> int | None:
    n = np.arange(2, differing + 2)
    untouched = n * (1 - 1 / n) ** differing * (1 - (1 - 1 / n) ** smallest)
    enough = np.flatnonzero(untouched >= EXPECTED)
    return int(n[enough[0]]) if len(enough) else None


def _groups(group: int, differing: int, smallest: int) -> tuple[float, int, int]:
    """The fewest groups that hardly any set finds too sparse: that risk, their number and those to spare."""
    needed, signing = (differing // 2 + 1, 2) if group == 3 else (differing + 1, 1)

    def risk(spare: int) -> float:
        groups, empty = needed + spare, spare + 1
        return comb(groups, empty) * group**empty * (1 - signing * empty / (group * groups)) ** smallest

    tried = range(differing + 2)
    spare = next((s for s in tried if risk(s) < 1e-4), min(tried, key=risk))
    return risk(spare), needed + spare, spare


@cache
def _band(number: int, low: int, high: int, percent: int) -> Band:
    differing = 2 * high * (100 - percent) // (100 + percent)
    smallest = -(-low * percent // 100)
    if ranges := _long_ranges(differing, smallest):
        return Band(number, high, differing, ranges, 1, ranges)
    risk, groups, spare = _groups(3, differing, smallest)
    if risk < 1e-4:
        return Band(number, high, differing, 3 * groups, 3, spare)
    _, groups, spare = _groups(1, differing, smallest)
    return Band(number, high, differing, groups, 1, spare)


@cache
def bands_of(size: int, percent: int) -> tuple[Band, ...]:
    """The bands that a set of this size signs for; none where only equal sets are similar."""
    low, number, out = 1, 0, []
    while low * percent <= size * 100:
        following = max(low + 1, low * 4 // 3)
        if size < following:
            out.append(_band(number, low, following - 1, percent))
        low, number = following, number + 1
    return tuple(b for b in out if b.differing)


def _sums(own: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(own + np.uint64(1)))])


def _contents(own: np.ndarray, sums: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the elements in each range, and whether there are any."""
    edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // ranges)
    cut = np.concatenate([[0], np.searchsorted(own, edges), [len(own)]])
    return sums[cut[1:]] - sums[cut[:-1]], np.diff(cut) > 0


def _labelled(contents: np.ndarray, places: np.ndarray, band: Band, kind: int) -> np.ndarray:
    return mixed(contents + mixed(places.astype(np.uint64) + np.uint64((kind << 48) + (band.number << 32))))


def _sparse(band: Band, kind: int) -> np.ndarray:
    return _labelled(np.zeros(1, np.uint64), np.array([(1 << 32) - 1]), band, kind)


def signatures(own: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set of sorted hashes."""
    out, sums = [np.zeros(0, np.uint64)], _sums(own)
    for band in bands_of(len(own), percent):
        contents, filled = _contents(own, sums, band.ranges)
        contents, filled = contents.reshape(-1, band.group), filled.reshape(-1, band.group)
        if band.group > 1:
            contents = contents.sum(axis=1, keepdims=True) - contents
            filled = filled.sum(axis=1, keepdims=True) > filled
        if np.count_nonzero(~filled.all(axis=1)) > band.spare:
            out.append(_sparse(band, 0))
        contents, filled = contents.ravel(), filled.ravel()
        places = np.flatnonzero(filled)
        out.append(_labelled(contents[places], places, band, 0))
    return np.concatenate(out)


def fine_signatures(own: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Fine signatures of a set, each with its band (upper half) and how many of the band's the set can spare."""
    out, rooms, sums = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], _sums(own)
    for band in bands_of(len(own), percent):
        contents, filled = _contents(own, sums, FINE * (band.differing + 1))
        places = np.flatnonzero(filled)
        found = _labelled(contents[places], places, band, 1)
        largest = min(band.high, len(own) * 100 // percent)
        room = len(found) - (len(own) + largest) * (100 - percent) // (100 + percent) - 1
        if room < 0:
            found = np.append(found, _sparse(band, 1))
        out.append(found)
        rooms.append(np.full(len(found), (band.number << 32) + max(room, 0)))
    return np.concatenate(out), np.concatenate(rooms)
