"""Hashes of the words of many texts at once, for operators that count or compare word sequences.

A word is a run of characters between ASCII white space, in lower case.  Arrow
buffers are hashed with array operations, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_UNSIGNED = np.uint64


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most_bytes`` of text and 2,048 rows, of one row at least."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, min(int(np.searchsorted(ends, before + most_bytes, "right")), start + 2048))
        yield start, end
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts and the last one ends."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return every[at[0]:at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> _UNSIGNED(32))) * _UNSIGNED(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _UNSIGNED(32))) * _UNSIGNED(0xD6E8FEB86659FD93)
    return x ^ (x >> _UNSIGNED(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """The values without repeats, in order."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


_powers = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and their inverses modulo 2**64."""
    if len(_powers[0]) < size:
        size = max(size, SLICE_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words start and the last ones end."""
    data, at = text_bytes(pc.utf8_lower(texts))
    if len(data) == 0:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~_BLANK[data]
    before = np.concatenate(([False], inside[:-1]))
    before[at[:-1][at[:-1] < len(data)]] = False
    after = np.concatenate((inside[1:], [False]))
    after[at[1:][at[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):  # blocks of whole words
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        high = ends[j - 1]
        power, inverse = _power_tables(high - low)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data[low:high] + _UNSIGNED(1)) * power[:high - low])))
        hashes[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * inverse[starts[i:j] - low]
        i = j
    return mix(hashes), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each text: their 52-bit hashes, counts, and where each text's part starts.

    A shorter text that has words is one run by itself.  Takes up to 4,096 texts.
    """
    words, at = hash_words(texts)
    many = np.diff(at)
    text_of = np.repeat(np.arange(len(texts)), many)
    end = at[1:][text_of]
    place = np.arange(len(words))
    whole = np.zeros(len(words), np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for k in range(size):
        whole = whole * _UNSIGNED(0xBF58476D1CE4E5B9) + np.where(place + k < end, padded[k:k + len(words)], _UNSIGNED(0))
    real = place <= np.maximum(end - size, at[:-1][text_of])
    keys = np.sort(mix(whole[real]) >> _UNSIGNED(12) | text_of[real].astype(np.uint64) << _UNSIGNED(52))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    counts = np.diff(np.concatenate((first, [len(keys)])))
    keys = keys[first]
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << _UNSIGNED(52)) if len(texts) < 4096 else \
        np.concatenate((np.searchsorted(keys, np.arange(4096, dtype=np.uint64) << _UNSIGNED(52)), [len(keys)]))
    return keys & _UNSIGNED((1 << 52) - 1), counts, starts
