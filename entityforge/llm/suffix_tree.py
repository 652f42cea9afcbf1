"""Suffix trees of number sequences, for common extensions in constant time.

The tree is built from left to right in linear time. A tour over it visits the
suffixes in order; the lowest point of the tour between two suffixes is the
depth of their lowest common ancestor, which is how far they agree.
"""

from __future__ import annotations

import numpy as np


def _tree(text: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Edges by ``node * width + letter``, and where the label of the edge to each node begins and ends.

    Leaves have the number of their suffix, and the root is ``len(text)``. The
    last letter occurs nowhere else.
    """
    size = len(text)
    root = size
    edges: dict[int, int] = {}
    begin, end, link = [0] * (2 * size), [size] * (2 * size), [root] * (2 * size)
    leaf, inner = 0, root + 1
    # The next suffix to add ends ``length`` letters below ``node``, on the edge that starts with text[edge].
    node, edge, length = root, 0, 0
    for place, letter in enumerate(text):
        unlinked = 0
        while leaf <= place:
            if not length:
                edge = place
            key = node * width + text[edge]
            below = edges.get(key)
            if below is None:
                edges[key] = leaf
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = begin[below]
                span = end[below] - first
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                middle = first + length
                if text[middle] == letter:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                begin[inner], end[inner], begin[below] = first, middle, middle
                edges[key] = inner
                edges[inner * width + text[middle]] = below
                edges[inner * width + letter] = leaf
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
                inner += 1
            begin[leaf] = place
            leaf += 1
            if node != root:
                node = link[node]
            elif length:
                length -= 1
                edge = leaf
    return edges, begin[:inner], end[:inner]


class SuffixTree:
    """The suffix tree of ``values`` (whole numbers from 1), with an end mark below all of them."""

    def __init__(self, values: np.ndarray) -> None:
        text = [*values.tolist(), 0]
        size, width = len(text), int(values.max(initial=0)) + 1
        edges, begin, end = _tree(text, width)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(-keys)
        # The children of a node, last letter first.
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        cuts = np.searchsorted(-(keys[order] // width), -np.arange(len(begin)))
        suffixes, agree = self._tour(size, children, begin, end, cuts.tolist())
        #: Place of each suffix in order; the end mark's own suffix is the first.
        self.rank = np.empty(size, np.int64)
        self.rank[suffixes] = np.arange(size)
        self._lowest = [np.array(agree, np.int32)]
        while 2 << len(self._lowest) <= 2 * size:
            level, step = self._lowest[-1], 1 << (len(self._lowest) - 1)
            self._lowest.append(np.minimum(level[:-step], level[step:]))

    @staticmethod
    def _tour(size, children, begin, end, cuts) -> tuple[list[int], list[int]]:
        """All suffixes in order, each with the depth that the tour fell to since the one before."""
        suffixes, agree = [], []
        depth = [0] * len(begin)
        turn = [-1] * len(begin)  # depth of the parent, for all but a node's first child
        low, stack = 0, [size]
        while stack:
            node = stack.pop()
            if turn[node] >= 0:
                low = turn[node]
            if node < size:
                suffixes.append(node)
                agree.append(low)
                continue
            here = depth[node]
            below = children[cuts[node] : cuts[node - 1]]
            for child in below:
                turn[child] = here
                depth[child] = here + end[child] - begin[child]
            turn[below[-1]] = -1
            stack += below
        return suffixes, agree

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values the suffixes at ``a`` and ``b`` (never equal) share from their start."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            row = self._lowest[k]
            out[at] = np.minimum(row[low[at]], row[high[at] - (1 << k)])
        return out
