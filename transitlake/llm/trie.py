"""Finding similar sets with a prefix tree.

Sets are stored as sequences in one global order, so that sets with the same
beginning share nodes and their overlap with a query is computed once. A
subtree is left as soon as the elements missed so far, and the sizes of the
sets below it, rule out every set in it.
"""

from __future__ import annotations

import numpy as np


class Node:
    """A run of elements that all sets below it share, after those of the nodes above."""

    __slots__ = ("elements", "children", "ends", "least", "most", "member", "uniform")

    def __init__(self, elements: np.ndarray, member: int, size: int):
        self.elements = elements
        self.children: dict[int, Node] = {}
        self.ends: list[int] = []
        self.least = self.most = size  # sizes of the sets below
        self.member, self.uniform = member, True  # one of them, and whether all are known to be linked to it


class SimilarityTree:
    """Groups sets that are linked: 100 * intersection >= percent * union, directly or through others."""

    def __init__(self, sets: list[np.ndarray], percent: int, labels: list[int] | None = None):
        """``sets`` holds sorted arrays of unique numbers; the largest number is the first in the global order.

        Sets of equal label, if there are labels, are connected from the start.
        """
        self.percent = percent
        self.sizes = [len(s) for s in sets]
        everything, dense = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_inverse=True)
        dense = len(everything) - 1 - dense
        cuts = np.cumsum([0, *self.sizes])
        self.sets = [dense[a:b][::-1] for a, b in zip(cuts, cuts[1:])]
        self.marked = np.zeros(len(everything), bool)
        first: dict[int, int] = {}
        self.group = [first.setdefault(label, i) for i, label in enumerate(labels or range(len(sets)))]
        self.root = Node(np.zeros(0, np.int64), 0, 0)
        self.root.least, self.root.uniform = 1 << 60, False

    def find(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def possible(self, shared: int, size: int, other: int) -> bool:
        return (100 + self.percent) * shared >= self.percent * (size + other)

    def links(self, hosts: int = 0) -> list[tuple[int, int]]:
        """Links that connect all that are connected: a link is left out if both sets are so without it.

        With ``hosts``, only links between the first so many sets and the others count.
        """
        found = []
        for i in range(hosts):
            self._insert(i)
        for i in range(hosts, len(self.sets)):
            for j in self._search(i):
                self.group[self.find(i)] = self.find(j)
                found.append((i, j))
            if not hosts:
                self._insert(i)
        return found

    def _search(self, i: int):
        query, size = self.sets[i], self.sizes[i]
        self.marked[query] = True
        stack = [(self.root, 0, 0)]
        while stack:
            node, shared, depth = stack.pop()
            if node.uniform and self.find(node.member) == self.find(i):
                continue
            if len(node.elements):
                shared += int(np.count_nonzero(self.marked[node.elements]))
                depth += len(node.elements)
                missed = int(np.searchsorted(query, node.elements[-1], "right")) - shared  # of the query
                extra = depth - shared  # of the sets below
                best = min(max(size - missed + extra, node.least), node.most)
                if not self.possible(min(size - missed, best - extra), size, best):
                    continue
            for j in node.ends:
                if self.find(j) != self.find(i) and self.possible(shared, size, depth):
                    yield j
            stack += [(child, shared, depth) for child in node.children.values()]
        self.marked[query] = False

    def _insert(self, i: int) -> None:
        rest, size, node = self.sets[i], self.sizes[i], self.root
        while True:
            node.least, node.most = min(node.least, size), max(node.most, size)
            node.uniform = node.uniform and self.find(node.member) == self.find(i)
            if not len(rest):
                node.ends.append(i)
                return
            child = node.children.get(int(rest[0]))
            if child is None:
                node.children[int(rest[0])] = leaf = Node(rest, i, size)
                leaf.ends.append(i)
                return
            common = min(len(rest), len(child.elements))
            differ = np.flatnonzero(rest[:common] != child.elements[:common])
            same = int(differ[0]) if len(differ) else common
            if same < len(child.elements):  # split the child where the new set leaves it
                upper = Node(child.elements[:same], child.member, child.least)
                upper.most, upper.uniform = child.most, child.uniform
                child.elements = child.elements[same:]
                upper.children[int(child.elements[0])] = child
                node.children[int(rest[0])] = child = upper
            node, rest = child, rest[same:]
