"""Words of whole Arrow columns at once: their places in the UTF-8 bytes and 64-bit hashes.

A word is a run of anything but blanks and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Base of the rolling word hash, its inverse modulo 2**64, and one random value per byte.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, dtype=np.uint64)
PIECE_BYTES = 2 << 20


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows, about ``most`` bytes at a time.

    Bounds memory whatever the batch; a longer text makes a piece of its own. Nulls are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pa.array(texts).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if len(texts) and texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of some texts: ``starts`` and ``ends`` in the bytes; text i has words first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> Words:
    """The words of the texts that ``offsets`` cuts out of ``data``; ``between`` marks the bytes that part them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    starts = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    starts[bounds] |= inside[bounds + 1]
    ends[bounds] |= inside[bounds]
    begin = np.flatnonzero(starts)
    return Words(begin, np.flatnonzero(ends), np.searchsorted(begin, offsets))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64, kept for the next piece."""
    if base not in _powers or len(_powers[base]) < n:
        values = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        values[0] = 1
        _powers[base] = np.cumprod(values)
    return _powers[base][:n]


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return _mix((sums[words.ends] - sums[words.starts]) * powers(INVERSE, len(data) + 1)[words.starts])


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes."""
    n = max(0, len(hashes) - length + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(BASE) + hashes[i:i + n]
    return _mix(runs)
