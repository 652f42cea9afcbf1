"""Nearest-neighbour search in a pruned graph over vectors, many queries at a time."""

from __future__ import annotations

import numpy as np

DEGREE = 32
BEAM = 64
SLACK = 1.2
BATCH = 512
EXPANDED = 4


class VectorGraph:
    """Each vector links to a few others, chosen so that greedy steps lead from anywhere to any vector.

    The graph begins with random links. For each vector, a greedy search
    proposes the vectors that it meets. Pruning then takes the nearest of them
    again and again, and drops those that are nearer to the chosen one, by the
    factor ``SLACK``, than to the vector itself. So the links that stay point in
    different directions. Links go both ways, and a list that gets too long is
    pruned alike.
    """

    def __init__(self, vectors: np.ndarray, links: np.ndarray | None = None):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        centre = self.vectors.mean(axis=0)
        self.start = int(np.argmin(self.norms - 2 * self.vectors @ centre))
        self.links = self._build() if links is None else links

    def _distances(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Squared distances from each point to its row of other vectors; a negative place is infinitely far."""
        near = np.einsum("ij,ikj->ik", points, self.vectors[others], optimize=True)
        squares = np.einsum("ij,ij->i", points, points)[:, None] + self.norms[others] - 2 * near
        return np.where(others < 0, np.inf, np.maximum(squares, 0))

    def _build(self) -> np.ndarray:
        count = len(self.vectors)
        rng = np.random.default_rng(0)
        self.links = np.full((count, DEGREE), -1)
        if count > 1:
            self.links[:, : DEGREE // 2] = (np.arange(count)[:, None] + rng.integers(1, count, (count, DEGREE // 2))) % count
        order = rng.permutation(count)
        for at in range(0, count, BATCH):
            points = order[at : at + BATCH]
            found, _ = self.search(self.vectors[points], BEAM)
            self.links[points] = self._prune(points, np.hstack([found, self.links[points]]))
            self._link_back(points)
        return self.links

    def _prune(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        others = np.where(others == points[:, None], -1, np.sort(others, axis=1))
        others[:, 1:][others[:, 1:] == others[:, :-1]] = -1
        distances = self._distances(self.vectors[points], others)
        order = np.argsort(distances, axis=1)
        others, distances = np.take_along_axis(others, order, 1), np.take_along_axis(distances, order, 1)
        kept, rows = np.full((len(points), DEGREE), -1), np.arange(len(points))
        open_ = others >= 0
        for place in range(DEGREE):
            some = open_.any(axis=1)
            if not some.any():
                break
            nearest = open_.argmax(axis=1)
            chosen = np.where(some, others[rows, nearest], -1)
            kept[:, place] = chosen
            between = self._distances(self.vectors[chosen], others)
            open_ &= SLACK**2 * between > distances
            open_[rows, nearest] = False
        return kept

    def _link_back(self, points: np.ndarray) -> None:
        """Link the points' neighbours to the points."""
        source, target = np.repeat(points, DEGREE), self.links[points].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        for first in range(0, int(rank.max(initial=-1)) + 1, DEGREE):
            now = (rank >= first) & (rank < first + DEGREE)
            targets, place = np.unique(target[now], return_inverse=True)
            new = np.full((len(targets), DEGREE), -1)
            new[place, rank[now] - first] = source[now]
            both = np.hstack([self.links[targets], new])
            full = (both >= 0).sum(axis=1) > DEGREE
            self.links[targets[~full]] = -np.sort(-both[~full], axis=1)[:, :DEGREE]
            crowded = np.flatnonzero(full)
            for at in range(0, len(crowded), BATCH):
                part = crowded[at : at + BATCH]
                self.links[targets[part]] = self._prune(targets[part], both[part])

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors met by a beam search, nearest first, and their squared distances; -1 where none is left."""
        rows = np.arange(len(queries))[:, None]
        met = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column takes the missing links
        met[:, -1] = True
        places = np.full((len(queries), beam), -1)
        places[:, 0] = self.start
        met[:, self.start] = True
        distances = self._distances(queries, places)
        expanded = places < 0
        while not expanded.all():
            step = np.argsort(expanded, axis=1, kind="stable")[:, :EXPANDED]
            near = np.where(np.take_along_axis(expanded, step, 1), -1, np.take_along_axis(places, step, 1))
            np.put_along_axis(expanded, step, True, 1)
            new = np.where(near[:, :, None] < 0, -1, self.links[near]).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[met[rows, new]] = -1
            met[rows, new] = True
            places = np.hstack([places, new])
            distances = np.hstack([distances, self._distances(queries, new)])
            order = np.argsort(distances, axis=1, kind="stable")[:, :beam]
            places, distances = np.take_along_axis(places, order, 1), np.take_along_axis(distances, order, 1)
            expanded = np.take_along_axis(np.hstack([expanded, new < 0]), order, 1)
        return places, distances
