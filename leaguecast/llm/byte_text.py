"""Numpy views of Arrow text columns: whole texts as one byte buffer, and hashes of any slice of it.

Texts are handled in chunks of about ``CHUNK_BYTES``, so a task's memory follows
its longest text, not its partition. Slice hashes are polynomial hashes modulo
2**64, mixed so that their bits are usable as random keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row + 1, bytes, offsets) for runs of texts; NULL texts are empty.

    ``offsets`` has one entry more than the run has texts and starts at 0.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class SliceHasher:
    """Hashes of slices of byte buffers; slices with equal bytes hash alike wherever they stand."""

    def __init__(self) -> None:
        self._table = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._power = self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._power) <= n:
            size = max(n + 1, CHUNK_BYTES + 1)
            for name, factor in (("_power", BASE), ("_inverse", BASE_INVERSE)):
                powers = np.full(size, factor, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def load(self, data: np.ndarray) -> None:
        """Take ``data`` as the buffer whose slices are hashed next."""
        self._grow(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._table[data] * self._power[:len(data)], out=self._sums[1:])

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each slice [start, stop)."""
        return mixed((self._sums[stop] - self._sums[start]) * self._inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """A 64-bit hash of every slice of ``width`` bytes, by its start."""
        n = len(self._sums) - width
        return mixed((self._sums[width:] - self._sums[:n]) * self._inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling the span."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span:width - span + n])
