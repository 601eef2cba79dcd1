"""Words and word windows of Arrow text columns as 64-bit hashes, without Python loops.

A word is a run of bytes other than space and the control characters 9 to 13, or
other than the separators that the caller names.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
# All of ASCII but letters and digits.
SYMBOLS = bytes(c for c in range(128) if not chr(c).isalnum())
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SPAN = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each input bit affects each output bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PLACE = mix(np.arange(1000, 1000 + 4096)) | np.uint64(1)


@lru_cache(maxsize=8)
def _byte_hashes(separators: bytes) -> np.ndarray:
    """What each byte adds to the hash of its word: 0 for separators."""
    hashes = mix(np.arange(1, 257))
    hashes[list(separators)] = 0
    return hashes


class Words(NamedTuple):
    """The words of a column of texts, in order."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    counts: np.ndarray  # words per text
    hashes: np.ndarray


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def split_words(column: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE) -> Words:
    """Words of each text; with ``lower``, A to Z count as a to z. A null text has none."""
    data, ends = _bytes(column)
    if lower:
        data = _LOWER[data]
    hashes = _byte_hashes(separators)
    solid = (hashes != 0)[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    filled = ends[:-1] < ends[1:]
    first, last = ends[:-1][filled], ends[1:][filled] - 1
    begins[first], stops[last] = solid[first], solid[last]
    starts, word_ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    counts = np.diff(np.searchsorted(starts, ends))
    return Words(data, starts, word_ends, counts, _hashes(data, starts, word_ends, hashes))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, of_byte: np.ndarray) -> np.ndarray:
    found = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SPAN, "right")))
        begin = starts[i:j] - starts[i]
        size = int(ends[j - 1] - starts[i])
        place = np.arange(size) - np.repeat(begin, np.diff(begin, append=size))
        values = of_byte[data[starts[i]:ends[j - 1]]] * _PLACE[place & 4095]
        if size > 4096:
            values *= (2 * (place >> 12) + 1).astype(np.uint64)
        found[i:j] = np.add.reduceat(values, begin)
        i = j
    return mix(found) | np.uint64(1)


def windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` words, and the index of its first word.

    Windows never span two texts; a text with fewer words has none.
    """
    if len(hashes) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total += hashes[j:j + n] * _PLACE[j]
    left = np.repeat(np.cumsum(counts), counts)[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at


def short_texts(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the whole word sequence of each text of 1 to ``size - 1`` words, and the text's index."""
    rows = np.flatnonzero((counts > 0) & (counts < size))
    begin = np.cumsum(counts)[rows] - counts[rows]
    total = np.zeros(len(rows), np.uint64)
    for j in range(size - 1):
        there = counts[rows] > j
        total[there] += hashes[begin[there] + j] * _PLACE[j]
    return mix(total), rows
