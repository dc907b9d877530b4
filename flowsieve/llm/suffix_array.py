"""Suffix arrays in linear time, by grouping suffixes with equal Lyndon prefixes.

The Lyndon prefix of a suffix is its longest prefix that is smaller than each of its own
proper suffixes.  Suffixes are first grouped by their first symbol.  Groups are then
processed from the greatest down: each suffix of a group extends the prefix of the nearest
suffix before it that lies in a smaller group, which moves that one up.  Once every group
is done, each holds the suffixes of one Lyndon prefix, and a pass over the result emits
the members of all groups in order.  No symbols are renamed and nothing is sorted again.
"""

from __future__ import annotations

from collections import defaultdict


class _Group:
    """Suffixes with one prefix so far, the length of it, and the groups next to this one."""

    __slots__ = ("members", "length", "smaller", "greater", "done", "free")

    def __init__(self, members: list[int], length: int, smaller: _Group | None, greater: _Group | None):
        self.members, self.length, self.smaller, self.greater = members, length, smaller, greater
        self.done, self.free = False, 0
        if smaller:
            smaller.greater = self
        if greater:
            greater.smaller = self


def suffix_array(symbols: list[int]) -> list[int]:
    """The starts of all suffixes of ``symbols``, in the order of the suffixes."""
    by_symbol: dict[int, list[int]] = defaultdict(list)
    for at, symbol in enumerate(symbols):
        by_symbol[symbol].append(at)
    current, group = None, [None] * len(symbols)
    for symbol in sorted(by_symbol):
        current = _Group(by_symbol[symbol], 1, current, None)
        for at in current.members:
            group[at] = current

    before = [-1] * len(symbols)  # the nearest suffix in front that is in a smaller group
    least = None
    while current:
        members = current.members = [at for at in current.members if group[at] is current]
        current.done = True
        times: dict[int, int] = {}
        for at in members:
            found = at - 1
            while found >= 0 and group[found].done:
                found = before[found]
            before[at] = found
            if found >= 0:
                times[found] = times.get(found, 0) + 1
        # Extended prefixes move right above their old group; the more often extended, the higher.
        moved: dict[int, dict[_Group, list[int]]] = defaultdict(dict)
        for at, count in sorted(times.items()):
            moved[count].setdefault(group[at], []).append(at)
        for count in sorted(moved, reverse=True):
            for old, ats in moved[count].items():
                new = _Group(ats, old.length + count * current.length, old, old.greater)
                for at in ats:
                    group[at] = new
        least, current = current, current.smaller
    return _emitted(group, before, least)


def _emitted(group: list[_Group], before: list[int], least: _Group | None) -> list[int]:
    """The members of all groups in order.

    Behind its Lyndon prefix, a suffix goes on with a smaller one.  So the suffixes whose
    prefixes end where an emitted suffix begins are the next of their groups.
    """
    free = 0
    while least:
        least.free = free
        free += len(least.members)
        least = least.greater
    out = [0] * len(group)
    for rank in range(-1, len(group) - 1):
        end = out[rank] if rank >= 0 else len(group)
        at = end - 1
        while at >= 0 and at + group[at].length == end:
            own = group[at]
            out[own.free] = at
            own.free += 1
            at = before[at]
    return out
