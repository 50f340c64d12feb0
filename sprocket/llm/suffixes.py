"""Suffix arrays by grouping, in linear time and without recursion.

Suffixes are grouped by their Lyndon prefixes. Groups are processed in descending order:
each suffix of a group points to the nearest one before it that lies in a smaller group,
and those pointed to move to new groups behind their old ones, the more pointers the
further. The pointers then emit the order within each group.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of a sequence in ascending order; a prefix comes before what it begins."""
    n = len(symbols)
    # an end mark below all symbols stands last; the pointer -1 ("none before") meets it too
    order = np.concatenate([[n], np.argsort(symbols, kind="stable")]).astype(np.int64)
    ranked = np.asarray(symbols)[order[1:]]
    heads = np.concatenate([[0], 1 + np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))] if n else [[0]]).astype(np.int64)
    ends = np.append(heads[1:], n + 1)
    group = np.empty(n + 1, np.int64)
    group[order] = np.repeat(heads, ends - heads)
    # a group is named by the place of its first suffix in the result
    group, listed = group.tolist(), order.tolist()
    members = {h: set(listed[h:e]) for h, e in zip(heads.tolist(), ends.tolist(), strict=True)}
    head_before = dict(zip(ends.tolist(), heads.tolist(), strict=True))
    smaller = [-1] * (n + 1)

    end = n + 1
    while end > 1:
        head = head_before[end]
        pointed: dict[int, int] = {}
        for i in sorted(members[head]):
            j = i - 1
            while group[j] >= head:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        alike: dict[tuple[int, int], list[int]] = {}
        for j, count in pointed.items():
            alike.setdefault((count, group[j]), []).append(j)
        for (_, old), moved in sorted(alike.items(), reverse=True):
            stay = members[old]
            if len(moved) < len(stay):
                last = old + len(stay)
                stay.difference_update(moved)
                new = old + len(stay)
                members[new] = set(moved)
                head_before[last], head_before[new] = new, old
                for j in moved:
                    group[j] = new
        end = head

    # each suffix takes the first free place of its group when the one after it, or one that points to it, is placed
    free = list(range(n + 1))
    result, done = [n] * (n + 1), [False] * (n + 1)
    for i in range(n + 1):
        j = result[i] - 1
        while j >= 0 and not done[j]:
            done[j] = True
            result[free[group[j]]] = j
            free[group[j]] += 1
            j = smaller[j]
    return np.array(result[1:], np.int64)
