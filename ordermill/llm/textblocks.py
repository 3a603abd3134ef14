"""Byte-level views of text columns for NumPy code that runs inside Spark tasks.

A batch of texts is one run of UTF-8 bytes plus the positions where each text
starts.  Working on that run with array operations avoids a Python object per
word.  Batches are cut into small blocks, as such code holds many values for
each byte; a single text is never cut.

Strings are compared by 64-bit polynomial hashes.  With n different strings
the chance that any two share a hash is about n**2 / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

# Separators of whitespace-delimited words: space and the control characters 9 to 13.
BLANKS = np.zeros(256, bool)
BLANKS[[32, 9, 10, 11, 12, 13]] = True

# Everything but digits, lower-case a-z and the bytes of non-ASCII characters.
NOT_ALNUM = np.ones(256, bool)
NOT_ALNUM[48:58] = NOT_ALNUM[97:123] = NOT_ALNUM[128:] = False

# Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, up to exponent n."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        up, down = np.full(size, MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) for consecutive rows; text i of a block is bytes[bounds[i]:bounds[i + 1]].

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, raw[at[row] : at[last]], at[row : last + 1] - at[row]
        row = last


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (one more entry closes the last)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    inside = ~separators[data]
    full = bounds[1:] > bounds[:-1]
    first, last = bounds[:-1][full], bounds[1:][full] - 1
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[first] = inside[first]
    stops[:-1] &= ~inside[1:]
    stops[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which span_hashes takes the hash of any stretch."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_tables(len(data))[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each stretch starts[i]:ends[i]; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive values, by the position of its first value."""
    n = max(0, len(values) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(MULTIPLIER) + values[i : i + n]
    return mix(total)
