"""Texts of an Arrow batch as flat byte arrays, with words and hashes found by array operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; array work needs some fifty times as much memory.
SLICE_BYTES = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth table over the 256 byte values, true inside the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Everything but the six ASCII white-space characters.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# Digits, lower-case ASCII letters and every character outside ASCII.
LETTER_OR_DIGIT = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, 0 to n - 1 (kept up to the slice size)."""
    size = max(n, SLICE_BYTES + 1)
    found = _powers.get(size)
    if found is None:
        both = []
        for base in (_ODD, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        found = (both[0], both[1])
        if size == SLICE_BYTES + 1:
            _powers[size] = found
    return found


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives 64-bit hashes of the spans [start, end) of ``data``; equal spans hash alike in all arrays."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * down[start])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of ``data``; equal ones hash alike."""
    return span_hasher(data)(start, end)


@dataclass
class Texts:
    """Some rows of a batch: their numbers [first, last), bytes and offsets. Null texts are empty."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and each row's first word number (one more entry at the end)."""
        inside = np.zeros(len(self.data) + 1, dtype=bool)
        inside[:-1] = word_bytes[self.data]
        opens = inside[:-1].copy()
        opens[1:] &= ~inside[:-2]
        closes = inside[:-1] & ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return start, end, np.searchsorted(start, self.offsets)


def text_slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive rows of a string column in slices of about ``limit`` bytes (one long text is one slice)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        part = data[offsets[first] : offsets[last]]
        yield Texts(first, last, LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def binary_column(chunks: list[bytes | None]) -> pa.Array:
    """An Arrow column of byte strings."""
    return pa.array(chunks, type=pa.binary())


