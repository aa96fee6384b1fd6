"""Vectorised word and shingle hashing over Arrow text batches.

Words are maximal runs of bytes other than the six ASCII white-space bytes, with A-Z
lower-cased, so the rules need no Unicode tables and work on the UTF-8 buffer directly.
Every word gets a 64-bit polynomial hash from one prefix sum over the buffer; shingles
combine the hashes of consecutive words. Texts are handled in chunks of about one
megabyte, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INV = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACES = np.array([9, 10, 11, 12, 13, 32])
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (xor-shift and multiply) that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, length: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < length:
        table = np.full(max(length, CHUNK_BYTES * 2), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[name] = table
    return table


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of whole rows; nulls read as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first word of each row and one past the last) of all words of a chunk."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = _IS_WORD[data]
    breaks = np.zeros(n + 1, dtype=bool)
    breaks[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | breaks[1:n]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of every word, equal for words that differ only in the case of A-Z."""
    n = len(data)
    prefix = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power_table("up", _BASE, n + 1)[:n], out=prefix[1:])
    return mix((prefix[end] - prefix[start]) * _power_table("down", _BASE_INV, n + 1)[start])


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words and the row bounds among them.

    A row with fewer words gives its whole word sequence as one shingle, a row without
    words gives none.
    """
    counts = np.diff(bounds)
    full = np.maximum(counts - width + 1, 0)
    total = np.where(counts > 0, np.maximum(full, 1), 0)
    out_bounds = np.concatenate(([0], np.cumsum(total)))
    row = np.repeat(np.arange(len(counts)), total)
    first = bounds[row] + np.arange(out_bounds[-1]) - out_bounds[row]
    length = np.minimum(counts[row], width)
    value = length.astype(np.uint64) * _BASE
    for j in range(width):
        there = length > j
        term = words[np.minimum(first + j, max(len(words) - 1, 0))] * _BYTE_CODE[200 + j] if len(words) else value
        value = mix(value + np.where(there, term, np.uint64(0))) if j == width - 1 else value + np.where(there, term, np.uint64(0))
    return value, out_bounds


def distinct_sorted(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row's values and drop repeats; returns values and new row bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    if len(values) == 0:
        return values, bounds
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[bounds[:-1][bounds[:-1] < len(values)]] = True
    return values[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]
