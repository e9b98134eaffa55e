"""Hashed n-grams of whole batches of texts, computed on their bytes with numpy.

A batch is worked on in pieces of about one megabyte, so memory does not grow
with the number of texts in it. No n-gram crosses the end of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
PIECE_ROWS = 2000

#: A to Z become a to z, every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Which bytes are ASCII white space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash's base, or of its inverse."""
    if len(_powers[kind]) < n:
        factors = np.full(max(n, PIECE_BYTES), _BASE if kind == "up" else _INVERSE, dtype=np.uint64)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:n]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch between texts: first row, bytes, and where each text begins (and the last ends).

    Null texts are empty. A text longer than ``size`` is a piece of its own.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        last = min(last, first + PIECE_ROWS, len(texts))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of bytes follows (see :func:`stretch`)."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _power("up", len(data)), out=sums[1:])
    return sums


def stretch(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``, equal for equal bytes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])


def words(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = SPACE):
    """Starts and ends of the words of a piece, and the row of each (from 0)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    follows, goes_on = inside[:-2].copy(), inside[2:].copy()
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    follows[edges], goes_on[edges - 1] = False, False
    inside = inside[1:-1]
    starts = np.flatnonzero(inside & ~follows)
    ends = np.flatnonzero(inside & ~goes_on) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def word_grams(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` neighbouring words of one text, and the row of each."""
    if len(hashes) < n:
        return hashes[:0], rows[:0]
    joined = np.full(len(hashes) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        joined = joined * _BASE + hashes[i:len(hashes) - n + 1 + i]
    same = rows[:len(rows) - n + 1] == rows[n - 1:]
    return mixed(joined[same]), rows[:len(rows) - n + 1][same]
