"""How far two places of a sequence agree, answered in a few array operations for many pairs at once.

Only suffixes that begin in a difference cover are sorted: among any ``COVER_SPAN``
shifts of two places there is one that puts both into the cover. A query compares the
few items before that shift and, if they agree, takes the least common length between
the two suffixes' ranks from a sparse table.
"""

from __future__ import annotations

import numpy as np

#: Residues of which every difference modulo COVER_SPAN occurs.
COVER = np.array([0, 1, 3, 9])
COVER_SPAN = 13


def _meeting_shifts() -> np.ndarray:
    """For two residues the smallest shift that takes both into the cover."""
    inside = np.isin(np.arange(2 * COVER_SPAN) % COVER_SPAN, COVER)
    a, b, shift = np.ogrid[:COVER_SPAN, :COVER_SPAN, :COVER_SPAN]
    return np.argmax(inside[a + shift] & inside[b + shift], axis=2)


_SHIFT = _meeting_shifts()


class CommonExtensions:
    """Lengths of the common stretches that begin at two places of ``codes``.

    The last item must differ from all others, so that no stretch runs past the end.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = np.concatenate([codes, np.zeros(COVER_SPAN, codes.dtype)])
        n = len(codes)
        places = np.flatnonzero(np.isin(np.arange(n) % COVER_SPAN, COVER))
        self._number = np.full(n + COVER_SPAN + 1, -1)
        self._number[places] = np.arange(len(places))
        self._levels = self._ranks(places, n)
        order = np.argsort(self._levels[-1])
        self._at = np.zeros(len(places) + 1, np.int64)
        self._at[order] = np.arange(len(order))
        self._table = self._minima(self._neighbours(places[order]))

    def _ranks(self, places: np.ndarray, n: int) -> list[np.ndarray]:
        """Ranks of the suffixes at ``places`` by their first span of items, then by twice as many, until all differ."""
        windows = np.lib.stride_tricks.sliding_window_view(self._codes, COVER_SPAN)[places]
        order = np.lexsort(windows.T[::-1])
        new = np.ones(len(order), np.int64)
        new[1:] = (windows[order[1:]] != windows[order[:-1]]).any(axis=1)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
        levels, step = [rank], COVER_SPAN
        while rank.max(initial=0) < len(places):
            # The suffix one step on begins in the cover too, or behind the end.
            later = places + step
            follows = np.where(later < n, rank[self._number[np.minimum(later, n)]], 0)
            rank = np.unique(rank * (len(places) + 1) + follows, return_inverse=True)[1] + 1
            levels.append(rank)
            step *= 2
        return levels

    def _neighbours(self, suffixes: np.ndarray) -> np.ndarray:
        """Common lengths of suffixes next to each other in sorted order: whole steps by rank, the rest item by item."""
        a, b = suffixes[:-1], suffixes[1:]
        found = np.zeros(len(a), np.int64)
        for k in range(len(self._levels) - 2, -1, -1):
            rank = self._levels[k]
            found += (rank[self._number[a + found]] == rank[self._number[b + found]]) * (COVER_SPAN << k)
        alive = np.ones(len(a), bool)
        for _ in range(COVER_SPAN - 1):
            alive &= self._codes[a + found] == self._codes[b + found]
            found += alive
        return found

    @staticmethod
    def _minima(lengths: np.ndarray) -> list[np.ndarray]:
        table = [lengths]
        while 2 ** len(table) <= len(lengths):
            half = 2 ** (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common lengths from each place of ``a`` and the different place of ``b`` beside it."""
        shift = _SHIFT[a % COVER_SPAN, b % COVER_SPAN]
        found = np.zeros(len(a), np.int64)
        alive = np.ones(len(a), bool)
        for k in range(COVER_SPAN - 1):
            alive &= (k < shift) & (self._codes[a + np.minimum(k, shift)] == self._codes[b + np.minimum(k, shift)])
            found += alive
        deep = np.flatnonzero(found == shift)
        x, y = self._at[self._number[a[deep] + shift[deep]]], self._at[self._number[b[deep] + shift[deep]]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            found[deep[at]] += np.minimum(self._table[k][low[at]], self._table[k][high[at] - 2**k])
        return found
