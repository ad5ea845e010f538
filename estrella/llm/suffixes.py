"""Suffix sorting in linear time by grouping."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order.

    ``symbols`` are whole numbers; the last one must be smaller than all others. First, suffixes
    are grouped by their Lyndon prefix: groups start from single symbols and are taken from the
    highest down, and every suffix points to the nearest one before it in a lower group. Suffixes
    that are pointed to move up behind their old group, further up the more often they were met,
    because their prefix grows by that many repeats. Then the groups are put in order from the
    lowest up: a placed suffix settles the one before it and all that the pointers reach from there.
    """
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[by_symbol]
    begin = np.flatnonzero(np.concatenate([[True], sorted_symbols[1:] != sorted_symbols[:-1]]))
    start = np.repeat(begin, np.diff(np.append(begin, n)))
    group_of = np.empty(n, np.int64)
    group_of[by_symbol] = start
    at = np.empty(n, np.int64)
    at[by_symbol] = np.arange(n)
    end_of = np.zeros(n + 1, np.int64)
    end_of[begin] = np.append(begin[1:], n)
    # A group is known by its first place in ``members``, so higher groups have higher numbers.
    members, group, place, end = by_symbol.tolist(), group_of.tolist(), at.tolist(), end_of.tolist()
    lower = [-1] * n
    top = n
    while top:
        low = group[members[top - 1]]
        met: dict[int, int] = {}
        for i in sorted(members[low:top]) if top - low > 1 else (members[low],):
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                met[j] = met.get(j, 0) + 1
        top = low
        if len(met) > 1:
            by_count: dict[int, list[int]] = {}
            for j, times in met.items():
                by_count.setdefault(times, []).append(j)
            rounds = [by_count[times] for times in sorted(by_count, reverse=True)]
        else:
            rounds = [list(met)]
        for moved in rounds:
            old_ends: dict[int, int] = {}
            for j in moved:
                g = group[j]
                last = end[g] - 1
                old_ends.setdefault(g, last + 1)
                end[g] = last
                other, here = members[last], place[j]
                members[here], place[other] = other, here
                members[last], place[j] = j, last
            for j in moved:
                group[j] = end[group[j]]
            for g, old in old_ends.items():
                end[end[g]] = old
    order, free, placed = [-1] * n, list(range(n)), bytearray(n)
    order[0], placed[n - 1] = n - 1, 1
    for i in range(n):
        j = order[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            order[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = lower[j]
    return np.array(order)
