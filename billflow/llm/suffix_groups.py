"""Suffix array by linear grouping.

Suffixes are first grouped by their first symbol. Groups are then processed in descending order:
each suffix of a group points at the previous suffix of a smaller group, and the suffixes pointed at
leave their group for a new one right behind it, those pointed at more often further behind. In
the end a group holds the suffixes that share a Lyndon prefix, the longest start that is smaller
than all of its own ends. One pass in ascending order then places every suffix: placing one settles the
suffix before it and those that its pointers lead to. No text is renamed and sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> list[int]:
    """Start positions of the suffixes in order; ``text`` ends with its only smallest symbol."""
    size = len(text)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    first = np.searchsorted(ranked, ranked)
    group = np.empty(size, np.int64)
    group[order] = first
    lengths = np.zeros(size, np.int64)
    np.add.at(lengths, first, 1)
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    order, group, lengths, place = order.tolist(), group.tolist(), lengths.tolist(), place.tolist()

    before = [-1] * size
    end = size
    while end:
        start = group[order[end - 1]]
        members = order[start:end]
        if len(members) > 1:
            members.sort()
        pointed: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        end = start
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for _, old in sorted(moves) if len(moves) > 1 else moves:
            leaving = moves[_, old]
            count = lengths[old]
            if len(leaving) == count:
                continue
            tail = old + count
            for j in leaving:
                tail -= 1
                at, other = place[j], order[tail]
                order[at], order[tail], place[other], place[j] = other, j, at, tail
            for j in leaving:
                group[j] = tail
            lengths[old], lengths[tail] = count - len(leaving), len(leaving)

    free = list(range(size))  # the next place of each group, by its start
    out, placed = [-1] * size, [False] * size
    out[0], placed[size - 1] = size - 1, True
    for i in range(size):
        j = out[i] - 1
        while j >= 0 and not placed[j]:
            start = group[j]
            out[free[start]], placed[j] = j, True
            free[start] += 1
            j = before[j]
    return out
