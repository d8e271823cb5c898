"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections import Counter, defaultdict


def lyndon_groups(text: list[int]) -> tuple[list[int], list[int]]:
    """The group of each suffix and the last suffix before it of a smaller group (-1: none).

    Suffixes of one group begin with the same longest Lyndon word.  A group is
    known by the place in the suffix array where it begins.  The largest group
    is settled first: its word is appended to the word of each previous smaller
    suffix, which moves those suffixes to a group of their own.
    """
    order = sorted(range(len(text)), key=text.__getitem__)
    group, size = [0] * len(text), Counter()
    start = 0
    for at, i in enumerate(order):
        start = at if text[i] != text[order[start]] else start
        group[i] = start
        size[start] += 1
    place = [0] * len(text)
    for at, i in enumerate(order):
        place[i] = at
    smaller = list(range(-1, len(text) - 1))
    end = len(text)
    while end:
        start = group[order[end - 1]]
        times = Counter()
        for i in sorted(order[start:end]):
            before = i - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[i] = before
            times[before] += 1
        times.pop(-1, None)
        by_times = defaultdict(list)
        for i, n in times.items():
            by_times[n].append(i)
        for n in sorted(by_times, reverse=True):
            moved = Counter(group[i] for i in by_times[n])
            for i in by_times[n]:
                size[group[i]] -= 1
                last = group[i] + size[group[i]]
                other = order[last]
                order[place[i]], order[last] = other, i
                place[other], place[i] = place[i], last
            begin = {old: old + size[old] for old in moved}
            for old, new in begin.items():
                size[new] = moved[old]
            for i in by_times[n]:
                group[i] = begin[group[i]]
        end = start
    return group, smaller


def suffix_array(text: list[int]) -> list[int]:
    """Where the suffixes of ``text`` begin, in ascending order.

    A suffix is its Lyndon prefix and the next smaller suffix.  Suffixes of one
    group therefore come in the order of those next ones, so reading the array
    from its start fills each group from its front.
    """
    group, smaller = lyndon_groups(text)
    order, front, waiting = [len(text)] * len(text), {}, [True] * len(text)
    for at in range(-1, len(text)):
        i = (order[at] if at >= 0 else len(text)) - 1
        while i >= 0 and waiting[i]:
            slot = front.get(group[i], group[i])
            order[slot], front[group[i]], waiting[i] = i, slot + 1, False
            i = smaller[i]
    return order


def longest_matches(text: list[int], end: int = 0) -> list[int]:
    """For each suffix, the most symbols before the next ``end`` that it shares with the start of another suffix."""
    order = suffix_array(text)
    rank = [0] * len(text)
    for at, i in enumerate(order):
        rank[i] = at
    longest, same = [0] * len(text), 0
    for i, at in enumerate(rank):
        if not at:
            same = 0
            continue
        other = order[at - 1]
        while max(i, other) + same < len(text) and text[i + same] == text[other + same] != end:
            same += 1
        longest[i], longest[other] = max(longest[i], same), max(longest[other], same)
        same = max(same - 1, 0)
    return longest
