"""A minimal perfect hash over 64-bit keys, built and read with array operations.

Level by level, every key left is hashed to one bit of an array twice as long
as the number of keys. Keys alone on their bit are settled there; the others go
to the next level. A key's number is the rank of its bit, so n keys get the
numbers 0 to n - 1, and a look-up reads a few words whatever n is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from firmlens.llm.text_arrays import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _bit(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        code = mix(keys.view(np.uint64) + _STEP * np.uint64(level + 1))
    return ((code >> np.uint64(32)) * np.uint64(64 * words) >> np.uint64(32)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key, stored beside its number to recognise keys that are not in the index."""
    with np.errstate(over="ignore"):
        return (mix(keys.view(np.uint64) ^ _STEP) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    """``words``: the levels' bit arrays behind each other; ``sizes``: words in each level."""

    sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Index distinct int64 keys."""
        left, sizes, levels = keys, [], []
        while len(left):
            words = len(left) // 32 + 1
            bit = _bit(left, len(sizes), words)
            hits = np.bincount(bit, minlength=64 * words)
            levels.append(np.packbits(hits == 1, bitorder="little").view(np.uint64))
            sizes.append(words)
            left = left[hits[bit] > 1]
        return cls(np.array(sizes, np.int32), np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some keys that are not indexed, the fingerprint tells for the others."""
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words).astype(np.int64))])
        found, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, words in enumerate(self.sizes.tolist()):
            bit = _bit(keys[open_], level, words)
            word, shift = base + (bit >> 6), (bit & 63).astype(np.uint64)
            there = (self.words[word] >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(self.words[word] & ((np.uint64(1) << shift) - np.uint64(1)))
            found[open_[there]] = (before[word] + below)[there]
            open_, base = open_[~there], base + words
        return found
