"""Suffix arrays by grouping.

Every suffix starts with a longest Lyndon word. In the first phase suffixes are put
into groups by that word: groups are taken in descending order, each member points
to the nearest earlier suffix of a lower group, and the suffixes pointed at move up
behind their own group, further the more members point at them. In the second phase
the order is emitted from the smallest suffix on: each one found places those whose
Lyndon word ends where it begins, by following the same pointers. Nothing is renamed
or sorted recursively, and the work is linear in the text.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of ``text`` (integers of 1 and more) in ascending order; a prefix comes first."""
    text = [*text, 0]
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    at = [0] * n
    group = [0] * n
    sizes = [0] * n
    first = 0
    for i, suffix in enumerate(order):
        if text[suffix] != text[order[first]]:
            first = i
        at[suffix], group[suffix] = i, first
        sizes[first] += 1
    before = [-1] * n

    high = n
    while high > 0:
        low = group[order[high - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[low:high]):
            earlier = suffix - 1
            while earlier >= 0 and group[earlier] >= low:
                earlier = before[earlier]
            before[suffix] = earlier
            if earlier >= 0:
                pointed[earlier] = pointed.get(earlier, 0) + 1
        _move_up(pointed, order, at, group, sizes)
        high = low

    free = list(range(n))
    result, placed = [0] * n, [False] * n
    result[0], placed[n - 1] = n - 1, True
    for i in range(n):
        suffix = result[i] - 1
        while suffix >= 0 and not placed[suffix]:
            slot = free[group[suffix]]
            free[group[suffix]] = slot + 1
            result[slot], placed[suffix] = suffix, True
            suffix = before[suffix]
    return result[1:]


def _move_up(pointed: dict[int, int], order: list[int], at: list[int], group: list[int], sizes: list[int]) -> None:
    """Split every group with suffixes in ``pointed``: those with the most pointers go last."""
    by_count: dict[int, list[int]] = {}
    for suffix, count in pointed.items():
        by_count.setdefault(count, []).append(suffix)
    for count in sorted(by_count, reverse=True):
        moved: dict[int, list[int]] = {}
        for suffix in by_count[count]:
            moved.setdefault(group[suffix], []).append(suffix)
        for mine, members in moved.items():
            sizes[mine] -= len(members)
            start = mine + sizes[mine]
            sizes[start] = len(members)
            for slot, suffix in enumerate(members, start):
                other, old = order[slot], at[suffix]
                order[slot], order[old] = suffix, other
                at[suffix], at[other] = slot, old
            for suffix in members:
                group[suffix] = start
