"""Words, shingles and their 64-bit hashes for whole Arrow columns of text.

A word is a run of characters other than space and the control characters
from tab to carriage return. All words of a slice of a column are hashed at
once: the bytes of the slice are turned into random codes, summed with rising
powers of an odd number, and a word's hash is the difference of two of these
running sums. Nothing is decoded, and no Python loop runs over words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; the working arrays take about 50 times as much.
SLICE_BYTES = 4 << 20

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_U = np.uint64
_POWER = _U(0x9E3779B97F4A7C17)  # odd, and one less is not divisible by 4
_INVERSE = _U(pow(int(_POWER), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = mix(np.arange(1, 257, dtype=_U) * _U(0xD1342543DE82EF95))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """The words of several texts: hashes, byte ranges, and each text's first word."""

    hashes: np.ndarray  # one per word
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    firsts: np.ndarray  # text i has the words firsts[i] up to firsts[i + 1]
    data: np.ndarray  # the texts' bytes, one after the other


def _powers(base: np.uint64, n: int) -> np.ndarray:
    series = np.full(n, base, _U)
    series[:1] = 1
    return np.cumprod(series)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of text and the offsets of its rows; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text has a range of its own."""
    sizes = text_bytes(texts)[1]
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(sizes, sizes[lo] + limit, "right")) - 1)
        yield lo, hi
        lo = hi


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash all words of the texts; ``lower`` ignores the case of A to Z."""
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])  # words end where their text ends
    begins[offsets[filled]] = inside[offsets[filled]]
    stops[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * _powers(_POWER, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def windows(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """For every word the hash of the words at these distances after it; those past the end count as 0."""
    n = len(hashes)
    out = np.zeros(n, _U)
    for k, d in enumerate(offsets):
        factor = _U((int(_POWER) * (2 * k + 1) + 2 * k) & (2**64 - 1) | 1)
        out[: max(0, n - d)] += hashes[d:] * factor
    return mix(out)


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` words in a row.

    A text with fewer words has all of them as its only shingle; one without
    words has none."""
    every = windows(found.hashes, tuple(range(size)))
    out = []
    for a, b in zip(found.firsts[:-1], found.firsts[1:], strict=True):
        if b - a >= size:
            one = np.sort(every[a : b - size + 1])
            out.append(one[np.concatenate(([True], one[1:] != one[:-1]))])
        else:
            out.append(windows(found.hashes[a:b], tuple(range(size)))[:1])
    return out


class Lines(NamedTuple):
    """The lines of several texts; line i has the words begins[i] up to ends[i]."""

    texts: np.ndarray  # the text's index
    numbers: np.ndarray  # from 0 within the text
    begins: np.ndarray
    ends: np.ndarray


def lines(texts: pa.Array, found: Words) -> Lines:
    """Cut the texts at newlines; an empty text has one line without words."""
    offsets = text_bytes(texts)[1]
    breaks = np.flatnonzero(found.data == ord("\n"))
    owner = np.concatenate((np.arange(len(texts)), np.searchsorted(offsets, breaks, "right") - 1))
    starts = np.concatenate((offsets[:-1], breaks + 1))
    order = np.lexsort((starts, owner))
    owner, starts = owner[order], starts[order]
    begins = np.searchsorted(found.starts, starts)
    return Lines(owner, np.arange(len(owner)) - np.searchsorted(owner, owner), begins, np.append(begins[1:], len(found.starts)))
