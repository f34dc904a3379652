"""Words of Arrow text columns as 64-bit hashes, computed for many rows at once.

A word is a run of bytes other than blank, tab, line feed, VT, FF and CR.  Its
hash is a polynomial over its bytes, taken from running sums over the whole
slice of texts, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 to the 64."""
    key = f"{base}"
    if key not in _powers or len(_powers[key]) < n:
        size = max(n, SLICE_BYTES)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out = np.cumprod(steps)
        if size > SLICE_BYTES:
            return out
        _powers[key] = out
    return _powers[key][:n]


def weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for a polynomial over n values, and their inverses, which shift a range to the start."""
    return _power(_BASE, n), _power(pow(_BASE, -1, 1 << 64), n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, at least one row each."""
    texts = batch.column(column)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64) \
        if len(texts) else np.zeros(1, np.int64)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def hashed_words(texts: pa.StringArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: word hashes of all rows in order; row i has those from bounds[i] to bounds[i + 1]."""
    texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]: ends[-1]]
    ends = ends - ends[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    if lower:
        data = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
    word = (data != 32) & ((data < 9) | (data > 13))
    cut = np.zeros(len(data) + 1, bool)  # a row ends before this byte
    cut[ends] = True
    starts = np.flatnonzero(word & (cut[:-1] | ~np.concatenate(([False], word[:-1]))))
    stops = np.flatnonzero(word & (cut[1:] | ~np.concatenate((word[1:], [False])))) + 1
    up, down = weights(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up)))
    hashes = (sums[stops] - sums[starts]) * down[starts]
    return mix(hashes + (stops - starts).astype(np.uint64)), np.searchsorted(starts, ends)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + words[k: k + n])
    return out
