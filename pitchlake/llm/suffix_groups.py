"""Suffix arrays of many short texts at once, by linear grouping.

Phase one groups the suffixes of a text by their Lyndon prefixes. Groups are taken in
descending order; each suffix of a group names its previous smaller suffix (the nearest
one before it in a lower group), whose prefix grows by the group's own. The named
suffixes therefore leave their group for new ones right behind it, ordered by how often
they were named. Phase two walks through the order from the smallest suffix up and puts
every suffix that ends where the current one starts at the front of its group. Nothing
is renamed and there is no recursion.

All texts of a batch take each step together, so numpy works on long arrays although
every text is short. Memory and work are linear in the batch.
"""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)


class SuffixGroups:
    """``symbols`` holds the texts one after the other, longest first. Each ends with its only 0."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        n = len(symbols) + 1  # Position 0 stands for "no earlier suffix".
        self.lengths, self.base = lengths, np.concatenate([[0], np.cumsum(lengths)[:-1]]) + 1
        text = np.repeat(np.arange(len(lengths)), lengths)
        key = text * (int(symbols.max()) + 1) + symbols
        self.order = np.concatenate([[0], np.argsort(key, kind="stable") + 1])
        self.place = np.empty(n, dtype=np.int64)
        self.place[self.order] = np.arange(n)
        ordered = key[self.order[1:] - 1]
        first = np.concatenate([[0], np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) + 1])
        sizes = np.diff(np.append(first, n))
        self.size = np.zeros(n, dtype=np.int64)
        self.size[first] = sizes
        self.group = np.empty(n, dtype=np.int64)  # A group's name is its first place in the order.
        self.group[self.order] = np.repeat(first, sizes)
        self.previous = np.arange(n) - 1
        self.wanted, self.held = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)

    def sort(self) -> np.ndarray:
        """The suffix array: positions in ``symbols``, text by text."""
        end, first = self.base + self.lengths, self.base
        while len(end):
            start = self.group[self.order[end - 1]]
            members = self.order[ranges(start, end - start)]
            self.split(*self.name_previous(members, np.repeat(first, end - start)))
            left = start > first
            end, first = start[left], first[left]
        return self.place_suffixes()

    def name_previous(self, members: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The previous smaller suffixes of a group's members and how often each is named."""
        own, seek = self.group[members], np.arange(len(members))
        while len(seek):
            at = self.previous[members[seek]]
            seek, at = (x[self.group[at] >= own[seek]] for x in (seek, at))
            self.previous[members[seek]] = self.previous[at]
        found = self.previous[members]
        return np.unique(found[found >= first], return_counts=True)

    def split(self, named: np.ndarray, times: np.ndarray) -> None:
        """Moves the named suffixes behind the rest of their groups, into new groups by ``times``."""
        if not len(named):
            return
        by = np.lexsort((times, self.group[named]))
        named, times, old = named[by], times[by], self.group[named[by]]
        run = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
        lengths = np.diff(np.append(run, len(named)))
        rest = self.size[old[run]] - lengths
        to = ranges(old[run] + rest, lengths)
        source = self.place[named]
        self.wanted[to], self.held[source] = True, True
        evicted, vacant = self.order[to[~self.held[to]]], source[~self.wanted[source]]
        self.wanted[to], self.held[source] = False, False
        self.order[vacant], self.place[evicted] = evicted, vacant
        self.order[to], self.place[named] = named, to
        new = np.flatnonzero(np.concatenate([[True], (old[1:] != old[:-1]) | (times[1:] != times[:-1])]))
        sizes = np.diff(np.append(new, len(named)))
        self.size[old[run]] = rest
        self.size[to[new]] = sizes
        self.group[named] = np.repeat(to[new], sizes)

    def place_suffixes(self) -> np.ndarray:
        n = len(self.order)
        out, front, placed = np.zeros(n, dtype=np.int64), np.arange(n), np.zeros(n, dtype=bool)
        placed[0] = True
        last = self.base + self.lengths - 1
        out[self.base], placed[last] = last, True
        for step in range(int(self.lengths[0])):
            active = int(np.searchsorted(-self.lengths, -step))  # Longest first: those with more suffixes.
            first = self.base[:active]
            at = out[first + step] - 1
            while len(at):
                ok = (at >= first) & ~placed[at]
                at, first = at[ok], first[ok]
                group = self.group[at]
                out[front[group]] = at
                front[group] += 1
                placed[at] = True
                at = self.previous[at]
        return out[1:] - 1
