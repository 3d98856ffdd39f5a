"""A prefix tree of ordered sets, searched for sets of a Jaccard similarity of 0.75 or more."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np


@dataclass(eq=False)
class _Node:
    """Sets that share their first ``depth`` members; ``members`` are those since the parent."""

    parent: _Node | None
    members: np.ndarray
    depth: int
    shortest: int
    longest: int
    alive: int
    ends: list[int] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)


class SetTrie:
    """Sets of integers from 0 to ``universe``, each in ascending order.

    A search walks down from the root and adds up the overlap on the way, so
    sets with a common beginning share that work. It leaves a subtree when the
    members still to come can't make up for those that differ so far.
    """

    def __init__(self, sets: Sequence[np.ndarray], universe: int, chosen: Sequence[int]) -> None:
        self._sets, self._universe = sets, universe
        self._leaf: dict[int, _Node] = {}
        order = sorted((i for i in chosen), key=lambda i: sets[i].astype(">u4").tobytes())
        self.root = self._build(order)

    def _build(self, order: list[int]) -> _Node:
        sets = self._sets
        root = _Node(None, np.zeros(0, np.int64), 0, 0, 0, len(order))
        todo = [(root, order, 0)]
        while todo:
            node, own, start = todo.pop()
            first, last = sets[own[0]] if own else root.members, sets[own[-1]] if own else root.members
            least = min(len(first), len(last))
            differ = np.flatnonzero(first[start:least] != last[start:least])
            end = start + int(differ[0]) if len(differ) else least
            node.members, node.depth = first[start:end], end
            lengths = [len(sets[i]) for i in own]
            node.shortest, node.longest = min(lengths, default=0), max(lengths, default=0)
            groups: dict[int, list[int]] = {}
            for i in own:
                if len(sets[i]) == end:
                    node.ends.append(i)
                    self._leaf[i] = node
                else:
                    groups.setdefault(int(sets[i][end]), []).append(i)
            for below in groups.values():
                child = _Node(node, node.members, end, 0, 0, len(below))
                node.children.append(child)
                todo.append((child, below, end))
        return root

    def remove(self, i: int) -> None:
        node: _Node | None = self._leaf[i]
        node.ends.remove(i)
        while node:
            node.alive -= 1
            node = node.parent

    def similar(self, query: np.ndarray) -> Iterator[int]:
        """The sets left whose intersection with ``query`` is at least 0.75 of their union."""
        has = np.zeros(self._universe, bool)
        has[query] = True
        size, todo = len(query), [(self.root, 0)]
        while todo:
            node, overlap = todo.pop()
            if not node.alive:
                continue
            overlap += int(np.count_nonzero(has[node.members]))
            # Intersection x of sizes s and t reaches 0.75 of the union if 7 x >= 3 (s + t).
            if 4 * node.longest < 3 * size + 7 * (node.depth - overlap):
                continue
            if len(node.members):
                passed = int(np.searchsorted(query, node.members[-1], "right")) - overlap
                if 4 * size < 3 * node.shortest + 7 * passed:
                    continue
            if node.ends and 7 * overlap >= 3 * (size + node.depth):
                yield from node.ends
            todo += [(child, overlap) for child in node.children]


def links(sets: Sequence[np.ndarray], joined: Sequence[bool]) -> list[tuple[int, int]]:
    """Pairs of similar sets, enough to connect all that similarity connects.

    Those marked ``joined`` are known to be connected already. Each set looks
    once for similar ones that nothing has reached yet; a set that is reached
    leaves the tree, so a large group of copies doesn't meet in all pairs.
    """
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # The most common members first: then similar sets share long beginnings.
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ends = np.cumsum([len(s) for s in sets])
    ordered = [np.sort(rank[codes[end - len(s) : end]]) for s, end in zip(sets, ends, strict=True)]
    waiting = [i for i, known in enumerate(joined) if known]
    left = {i: None for i, known in enumerate(joined) if not known}
    trie, found = SetTrie(ordered, len(values), list(left)), []
    while left:
        if waiting:
            i = waiting.pop()
        else:
            i, _ = left.popitem()
            trie.remove(i)
        for j in list(trie.similar(ordered[i])):
            found.append((i, j))
            trie.remove(j)
            del left[j]
            waiting.append(j)
    return found
