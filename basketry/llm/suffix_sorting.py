"""Linear-time suffix sorting by grouping.

Suffixes are first grouped by their longest Lyndon prefix. Groups are handled from the highest down: each suffix
of a group points to the nearest one before it that lies in a lower group, and suffixes pointed to move to a new
group just above their own, those with more pointers higher. Then the order
within groups follows from one pass over the result itself. No string of ranks is ever renamed and sorted again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_order(text: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order; a suffix sorts before its extensions."""
    symbols = [x + 1 for x in text] + [0]
    count = len(symbols)
    group, pointer = _lyndon_groups(symbols)

    order = [-1] * count
    free = {g: g for g in set(group)}
    placed = bytearray(count)
    order[0] = count - 1
    placed[count - 1] = 1
    for rank in range(count):
        at = order[rank] - 1
        while at >= 0 and not placed[at]:
            mine = group[at]
            order[free[mine]] = at
            free[mine] += 1
            placed[at] = 1
            at = pointer[at]
    return order[1:]


def _lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix, the rank at which its group starts and its previous smaller suffix (-1 for none)."""
    count = len(symbols)
    members: dict[int, list[int]] = {}
    by_symbol = defaultdict(list)
    for at, symbol in enumerate(symbols):
        by_symbol[symbol].append(at)
    group, size, start_of_end, start = [0] * count, {}, {}, 0
    for symbol in sorted(by_symbol):
        found = by_symbol[symbol]
        members[start], size[start], start_of_end[start + len(found)] = found, len(found), start
        for at in found:
            group[at] = start
        start += len(found)

    pointer = [-1] * count
    end = count
    while end:
        start = start_of_end[end]
        pointed: dict[int, int] = {}
        for at in sorted(x for x in members.pop(start) if group[x] == start):
            before = at - 1
            while before >= 0 and group[before] >= start:
                before = pointer[before]
            pointer[at] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        moves: dict[tuple[int, int], list[int]] = defaultdict(list)
        for at, times in pointed.items():
            moves[-times, group[at]].append(at)
        for (_, old), moved in sorted(moves.items()):
            if len(moved) == size[old]:
                continue
            last = old + size[old]
            new = last - len(moved)
            size[old], size[new] = size[old] - len(moved), len(moved)
            start_of_end[last], start_of_end[new] = new, old
            members[new] = moved
            for at in moved:
                group[at] = new
        end = start
    return group, pointer
