"""Vectorised word and shingle hashes for Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Hashing works on the column's
UTF-8 bytes with NumPy, a bounded number of bytes at a time, so no Python
object is made per word and memory stays flat however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer single text is taken alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class WordHashes:
    """The words of consecutive rows: a 64-bit hash each, and where rows begin."""

    first_row: int
    #: Hash of every word, in order.
    words: np.ndarray
    #: ``offsets[i]:offsets[i + 1]`` are the words of row ``first_row + i``.
    offsets: np.ndarray
    #: Byte range of every word within ``data``.
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    table = np.full(max(length, 1), base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[WordHashes]:
    """Hash the words of a text column; null texts have none.

    ``lower`` folds A-Z to a-z first.  Yields runs of whole rows of about
    ``CHUNK_BYTES`` each.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    spans, row = [], 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        spans.append((row, min(stop, len(texts))))
        row = spans[-1][1]
    longest = max(int(bounds[stop] - bounds[row]) for row, stop in spans)
    powers = _power_table(_BASE, longest), _power_table(_INVERSE, longest)
    for row, stop in spans:
        yield _hash_rows(row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row], lower, *powers)


def _hash_rows(first_row: int, data: np.ndarray, bounds: np.ndarray, lower: bool,
               powers: np.ndarray, inverse: np.ndarray) -> WordHashes:
    rows = len(bounds) - 1
    if not len(data):
        none = np.zeros(0, np.int64)
        return WordHashes(first_row, np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64), none, none, data)
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = edges[1:] - 1
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if len(starts):
        weighted = (data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)] * inside
        words = mix(np.add.reduceat(weighted, starts) * inverse[starts])
    else:
        words = np.zeros(0, np.uint64)
    return WordHashes(first_row, words, np.searchsorted(starts, bounds), starts, ends, data)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; fewer words give none."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    factor = np.uint64(1)
    with np.errstate(over="ignore"):
        for shift in range(size):
            factor = factor * _STEP + np.uint64(2)
            total += words[shift : shift + count] * (factor | np.uint64(1))
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = 5, lower: bool = True) -> Iterator[np.ndarray]:
    """Sorted distinct ``size``-word shingle hashes of each text.

    A text of fewer words gives its whole word sequence as the one shingle; a
    text without words gives an empty set.
    """
    for part in word_hashes(texts, lower):
        windows = window_hashes(part.words, size)
        for begin, end in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist(), strict=True):
            count = end - begin
            if count >= size:
                yield np.unique(windows[begin : end - size + 1])
            elif count:
                yield window_hashes(part.words[begin:end], count) ^ np.uint64(count)
            else:
                yield np.zeros(0, np.uint64)
