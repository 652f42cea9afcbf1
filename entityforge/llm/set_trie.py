"""A trie of number sets that finds all sets similar to a given one."""

from __future__ import annotations

import numpy as np


class SetTrie:
    """Sets stored as paths of one global order, so that equal beginnings are stored and compared once.

    Edges without branches are joined. A search goes down level by level and
    carries each node's overlap with the probe to its children. It leaves a
    subtree as soon as the numbers left on either side can't reach the
    required overlap.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        values, places, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(-seen, kind="stable")  # the most frequent first: more is shared
        rank = np.empty(len(values), np.int64)
        rank[order] = np.arange(len(values))
        self.values, self.rank = values, rank
        paths = [np.sort(rank[p]) for p in np.split(places, np.cumsum(self.sizes)[:-1])]
        self.order = np.array(sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()))
        self._link([paths[i] for i in self.order])

    def _link(self, paths: list[np.ndarray]) -> None:
        """Make the nodes, level by level, so that a node's children lie side by side."""
        sizes = self.sizes[self.order]
        common = np.zeros(len(paths), np.int64)  # numbers shared with the path before
        for i in range(1, len(paths)):
            n = min(sizes[i - 1], sizes[i])
            differs = paths[i - 1][:n] != paths[i][:n]
            common[i] = differs.argmax() if differs.any() else n
        base = np.cumsum(sizes) - sizes
        nodes: list[tuple[int, ...]] = []
        children: list[tuple[int, int]] = []

        def grow(low: int, high: int, depth: int) -> tuple[int, int]:
            """Add the nodes below ``depth`` for the paths from ``low`` to ``high``, which agree so far."""
            made = len(nodes)
            low += int((sizes[low:high] == depth).sum())
            if low < high:
                cuts = [low, *(low + 1 + np.flatnonzero(common[low + 1 : high] <= depth)).tolist(), high]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    end = int(common[a + 1 : b].min()) if b - a > 1 else int(sizes[a])
                    own = sizes[a:b]
                    ending = int((own == end).sum())
                    nodes.append((base[a] + depth, base[a] + end, end, a, b, ending, own.min(), own.max()))
            return made, len(nodes)

        self.top = grow(0, len(paths), 0)[1]
        while len(children) < len(nodes):
            _, _, depth, low, high, *_ = nodes[len(children)]
            children.append(grow(low, high, depth))
        self.flat = np.concatenate(paths)
        self.begin, self.end, self.depth, self.low, _, self.ending, self.least, self.most = np.array(nodes).T
        self.first_child, self.last_child = np.array(children).T

    def similar(self, probe: np.ndarray) -> np.ndarray:
        """Places of all stored sets with 100 * intersection >= percent * union."""
        place = np.minimum(np.searchsorted(self.values, probe), len(self.values) - 1)
        own = np.sort(self.rank[place[self.values[place] == probe]])
        present = np.zeros(len(self.values), np.int64)
        present[own] = 1
        reach = lambda overlap, size: (100 + self.percent) * overlap >= self.percent * (len(probe) + size)
        nodes, overlap, found = np.arange(self.top), np.zeros(self.top, np.int64), []
        while len(nodes):
            steps, starts = _ranges(self.begin[nodes], self.end[nodes])
            overlap = overlap + np.add.reduceat(present[self.flat[steps]], starts)
            depth = self.depth[nodes]
            for node in nodes[(self.ending[nodes] > 0) & reach(overlap, depth)]:
                found.append(self.order[self.low[node] : self.low[node] + self.ending[node]])
            left = len(own) - np.searchsorted(own, self.flat[self.end[nodes] - 1], "right")
            best = np.clip(depth + left, self.least[nodes], self.most[nodes])  # the size that fits best
            going = (self.last_child[nodes] > self.first_child[nodes]) & reach(
                overlap + np.minimum(left, best - depth), best
            )
            nodes, overlap = nodes[going], overlap[going]
            if len(nodes):
                below, starts = _ranges(self.first_child[nodes], self.last_child[nodes])
                overlap = np.repeat(overlap, np.diff([*starts, len(below)]))
                nodes = below
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of non-empty ranges, one range after the other, and where each range begins there."""
    sizes = end - begin
    starts = np.cumsum(sizes) - sizes
    return np.repeat(begin - starts, sizes) + np.arange(sizes.sum()), starts
