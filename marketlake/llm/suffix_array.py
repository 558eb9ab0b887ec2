"""Suffix array by linear grouping.

Suffixes begin in groups by their first symbol.  Groups are taken from the
highest down.  Each suffix of the group at hand finds the nearest suffix before
it that lies in a lower group, its previous smaller one; that one's known
beginning grows by the group's, so it moves to a new group right above its own.
In the end groups are ordered by the suffixes' longest Lyndon prefixes, and one
pass from the lowest up, along the same pointers, puts each group in order.
"""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of all suffixes of ``symbols`` in ascending order."""
    n = len(symbols)
    members: list[list[int]] = []
    group = [0] * n
    names: dict[int, int] = {}
    for symbol in sorted(set(symbols)):
        names[symbol] = len(members)
        members.append([])
    for at, symbol in enumerate(symbols):
        group[at] = number = names[symbol]
        members[number].append(at)
    lower = list(range(-1, len(members) - 1))
    upper = list(range(1, len(members) + 1))
    before = [-1] * n
    settled = bytearray(n)
    final: list[int] = []

    current = len(members) - 1
    while current >= 0:
        own = [at for at in members[current] if group[at] == current]
        if own:
            final.append(current)
            members[current] = own
            for at in own:
                settled[at] = 1
            followers: dict[int, int] = {}
            for at in own:
                smaller = at - 1
                while smaller >= 0 and settled[smaller]:
                    smaller = before[smaller]
                before[at] = smaller
                if smaller >= 0:
                    followers[smaller] = followers.get(smaller, 0) + 1
            for times in sorted(set(followers.values()), reverse=True):
                # fewer repetitions make a smaller beginning: they come right above the old group, below the others
                raised: dict[int, int] = {}
                for at, count in followers.items():
                    if count == times:
                        old = group[at]
                        new = raised.get(old)
                        if new is None:
                            new = raised[old] = len(members)
                            members.append([])
                            lower.append(old)
                            upper.append(upper[old])
                            lower[upper[old]] = upper[old] = new
                        group[at] = new
                        members[new].append(at)
        current = lower[current]

    starts, total = {}, 0
    for number in reversed(final):
        starts[number] = total
        total += len(members[number])
    order, placed = [0] * n, bytearray(n)
    for rank in range(-1, n):
        at = (order[rank] if rank >= 0 else n) - 1
        while at >= 0 and not placed[at]:
            number = group[at]
            order[starts[number]] = at
            starts[number] += 1
            placed[at] = 1
            at = before[at]
    return order
