"""Vectorised views of Arrow text columns: bytes, words and window fingerprints.

Operators that compare passages across a corpus work on whole Arrow batches at
a time. A batch is cut into slices of bounded size, so memory follows the slice
and the longest single text, never the batch. A *word* is a run of bytes
outside the six ASCII white-space characters, exactly ``bytes.split()``.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_SEED = 20240229
_RATIO = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_RATIO), -1, 1 << 64))

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Texts(NamedTuple):
    """The texts of one slice: their rows in the batch, joined bytes and bounds."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice: 64-bit hashes, byte spans and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive texts of ``column`` in slices of about ``size`` bytes; null reads as ''."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def give_back_memory() -> None:
    """Return freed memory to the system: workers outlive their tasks and would keep what the largest one took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)


_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, 0 to n at least."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for k, base in enumerate((_RATIO, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every span, equal for equal contents anywhere."""
    powers, inverses = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def byte_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` bytes, by its first byte."""
    n = max(len(data) - width + 1, 0)
    at = np.arange(n)
    return span_hashes(_byte_values()[data], at, at + width)


def words_of(texts: Texts) -> Words:
    """Split the texts of a slice into words and hash each word."""
    data, bounds = texts.data, texts.bounds
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edge] = inside[1:-1][edge]
    closes[edge - 1] = inside[1:-1][edge - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(span_hashes(_byte_values()[data], starts, ends), starts, ends, np.searchsorted(starts, bounds))


def full_windows(bounds: np.ndarray, width: int) -> np.ndarray:
    """First items of all windows of ``width`` items that stay inside one text."""
    fits = np.zeros(int(bounds[-1]) + 1, dtype=np.int32)
    long = np.diff(bounds) >= width
    np.add.at(fits, bounds[:-1][long], 1)
    np.add.at(fits, bounds[1:][long] - width + 1, -1)
    return np.flatnonzero(np.cumsum(fits[:-1]))


def owners(bounds: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Index of the text that each item belongs to."""
    return np.searchsorted(bounds, items, "right") - 1


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values
