"""Words and hashes of whole Arrow text columns as numpy arrays.

A column's texts lie behind each other in one byte buffer, so word limits and
word hashes of many documents are found with a few array operations instead of
a Python loop over words. Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)

#: Lower-cases A-Z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words: all but the space and the control characters from tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, kept and extended as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Texts:
    """The bytes of a block of texts; text i is data[limits[i]:limits[i + 1]]."""

    data: np.ndarray
    limits: np.ndarray

    def hash_sums(self, table: np.ndarray | None = None) -> np.ndarray:
        """Running sums from which ``span_hashes`` gets the hash of any stretch."""
        up, _ = _POWERS.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data if table is None else table[self.data]] * up[: len(self.data)], out=sums[1:])
        return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``starts`` to ``ends``; equal contents have equal hashes."""
    _, down = _POWERS.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def texts_of(column: pa.Array) -> Texts:
    """View of a text or binary column; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, limits, data = column.buffers()
    limits = np.frombuffer(limits, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[limits[0] : limits[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(data, limits - limits[0])


def words_of(texts: Texts, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of its first word (one more at the end)."""
    n = len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(texts.limits), np.int64)
    inside = word_bytes[texts.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    limits = texts.limits[(texts.limits > 0) & (texts.limits < n)]
    begins[limits] = inside[limits]
    stops[limits - 1] = inside[limits - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.limits)


def blocks(batches: Iterable[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts come to about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        limits = texts_of(batch.column(text)).limits
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(limits, limits[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
