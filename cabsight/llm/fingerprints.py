"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by their counts. Each of the fingerprint's
places samples one weighted word with gamma-distributed numbers that depend only
on the word and the place. Two documents agree in a place with a probability equal
to their generalised Jaccard similarity: the sum of smaller weights over the sum
of larger ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cabsight.llm.words import mix, split_words

PLACES = 64

_ENTRIES = 1 << 15  # weighted words looked at together
_EMPTY = np.uint32(0xFFFFFFFF)


_RATES = mix(np.arange(1, PLACES + 1)) | np.uint64(1)
# Minus the logarithm of 8192 evenly spaced numbers in (0, 1): exponential variates.
_EXPONENTIAL = -np.log((np.arange(8192, dtype=np.float32) + np.float32(0.5)) / 8192)


def _samples(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each weighted word and place, its order (high half) and its name (low half); least order wins."""
    bits = words[:, None] * _RATES
    bits ^= bits >> np.uint64(32)
    bits *= np.uint64(0xD6E8FEB86659FD93)
    bits ^= bits >> np.uint64(32)
    fields = [(bits >> np.uint64(shift)).astype(np.int32) & 8191 for shift in (0, 13, 26, 39)]
    draws = [_EXPONENTIAL[f] for f in fields]
    rate, log_c = draws[0] + draws[1], np.log(draws[2] + draws[3])  # gamma with shape 2
    shift = (bits >> np.uint64(52)).astype(np.float32) / 4096
    step = np.floor(np.log(weights.astype(np.float32))[:, None] / rate + shift)
    order = log_c - rate * (step - shift + 1)
    # Floats order like integers once the sign is folded in.
    order = order.view(np.int32)
    order = (order ^ ((order >> 31) | np.int32(-2**31))).view(np.uint32)
    name = (words[:, None] + step.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return order.astype(np.uint64) << np.uint64(32) | name


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``PLACES`` 32-bit samples per text. A text without words has its own constant row."""
    found = np.full((len(texts), PLACES), _EMPTY, np.uint32)
    words = split_words(texts)
    rows = np.repeat(np.arange(len(texts)), words.counts)
    if not len(rows):
        return found
    vocabulary, code = np.unique(words.hashes, return_inverse=True)
    entries = np.sort(rows * len(vocabulary) + code)
    first = np.flatnonzero(np.diff(entries, prepend=-1))
    row, code = np.divmod(entries[first], len(vocabulary))
    # Most weighted words occur in many texts of a block: sample each once.
    pairs, entry = np.unique(code << 32 | np.diff(first, append=len(entries)), return_inverse=True)
    table = np.concatenate([_samples(vocabulary[p >> 32], p & 0xFFFFFFFF)
                            for p in np.array_split(pairs, len(pairs) // 1024 + 1)])
    least = np.full((len(texts), PLACES), np.uint64(2**64 - 1))
    for i in range(0, len(row), _ENTRIES):
        part = row[i:i + _ENTRIES]
        begin = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        lowest = np.minimum.reduceat(table[entry[i:i + _ENTRIES]], begin, axis=0)
        least[part[begin]] = np.minimum(least[part[begin]], lowest)
    filled = words.counts > 0
    found[filled] = (least[filled] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated generalised Jaccard similarity of signatures, row by row."""
    return (a == b).mean(axis=1)


def to_text(signature: np.ndarray) -> list[str]:
    """Signatures as hexadecimal text, eight digits per place."""
    return [row.tobytes().hex() for row in signature.astype(">u4")]
