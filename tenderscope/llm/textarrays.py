"""Whole texts as numpy byte arrays, with rolling hashes over them.

Arrow hands a task its texts as one byte buffer and row offsets. The helpers here work
on that buffer directly, so splitting into words and hashing any stretch of text costs a
few array operations per batch instead of Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once in one task; one longer text is handled alone.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (shift, multiply, shift)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64; kept and grown by doubling."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        size = 1 << max(16, int(n).bit_length())
        table = np.full(size, base, np.uint64)
        table[0] = 1
        with np.errstate(over="ignore"):
            table = np.multiply.accumulate(table)
        _powers[base] = table
    return table


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows (UTF-8 for text) end to end, and n + 1 row offsets; null counts as empty."""
    if pa.types.is_binary(column.type):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
    else:
        column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(column) else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0] if len(column) else np.zeros(1, np.int64)


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of about `max_bytes` of text (at least one row each)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class RollingHash:
    """Hashes of arbitrary stretches of one byte array, in constant time each."""

    def __init__(self, raw: np.ndarray):
        values = _BYTE_VALUES[raw]
        values *= _power_table(_BASE, len(raw))[: len(raw)]
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])
        self.inverse = _power_table(_INVERSE, len(raw) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A scrambled 64-bit hash of each stretch [start, end); equal bytes hash alike."""
        value = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(value + (ends - starts).astype(np.uint64))

    def all_of_length(self, k: int) -> np.ndarray:
        """The hash of every k-byte stretch, by start."""
        n = len(self.sums) - k
        return mix((self.sums[k:] - self.sums[:n]) * self.inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


def is_space(raw: np.ndarray) -> np.ndarray:
    """Space, tab, line feed, vertical tab, form feed and carriage return."""
    return (raw == 32) | ((raw >= 9) & (raw <= 13))


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without white space) and the first word of each row."""
    inside = ~is_space(raw)
    before = np.zeros(len(raw), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(raw)]] = False
    after = np.zeros(len(raw), bool)
    after[:-1] = inside[1:]
    last = offsets[1:] - 1
    after[last[last >= 0]] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, `counts` numbers each, end to end."""
    total = int(counts.sum())
    firsts = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - firsts, counts)
