"""Whole texts as numpy arrays: words, n-grams and their hashes.

A column of texts arrives from Spark as one Arrow buffer of UTF-8 bytes with
offsets.  The functions here work on that buffer directly, so no Python object
is made per word.  A word is a run of bytes other than ASCII white space
(0x20, 0x09-0x0D) and never crosses a text's end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Gaps between bare words: every ASCII byte but letters and digits.
PUNCTUATION = np.arange(256) < 128
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)
_unpowers = np.ones(1, dtype=np.uint64)


def pieces(table: pa.Table | pa.RecordBatch, column: str = "text",
           limit: int = 1 << 20) -> Iterator[pa.Table | pa.RecordBatch]:
    """Slices of whole rows holding about ``limit`` bytes of text, to bound memory.

    A longer text makes a slice of its own.
    """
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy(zero_copy_only=False) \
        if isinstance(table, pa.RecordBatch) else \
        pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield table.slice(at, stop - at)
        at = stop


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``A``-``Z`` become ``a``-``z``; every other byte stays."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray,
          gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; ``gaps`` says which bytes part words."""
    inside = ~gaps[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edge = offsets[(offsets > 0) & (offsets < len(data))]
        first[edge] = inside[edge]
        last[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _unpowers
    if len(_powers) < n:
        size = max(n, 1 << 20)
        with np.errstate(over="ignore"):
            _powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, _BASE)])
            _unpowers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, _UNBASE)])
    return _powers, _unpowers


def _sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _tables(len(values))[0][:len(values)], out=out[1:])
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    sums = _sums(_BYTE[data])
    back = _tables(len(data) + 1)[1]
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` bytes in a row; equals ``span_hashes`` of the same bytes."""
    if len(data) < n:
        return np.zeros(0, np.uint64)
    sums = _sums(_BYTE[data])
    out = sums[n:] - sums[:-n]
    out *= _tables(len(out))[1][:len(out)]
    out += np.uint64(n)
    return mix(out)


def gram_hashes(items: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``n`` consecutive items of one owner, and the first item's position."""
    if len(items) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(owner[n - 1:] == owner[:len(owner) - n + 1])
    sums = _sums(items)
    return mix((sums[at + n] - sums[at]) * _tables(len(items) + 1)[1][at] + np.uint64(n)), at


def bounds(owner: np.ndarray, n: int) -> np.ndarray:
    """Where the items of each of ``n`` owners start in a sorted list of owners; ``n + 1`` values."""
    return np.searchsorted(owner, np.arange(n + 1))
