"""A hierarchical navigable small-world graph over one block of unit vectors.

Searches and insertions run for many vectors in lock-step, so that each step of
the walk is one numpy operation.
"""

from __future__ import annotations

import numpy as np

_DEGREE = 16
_BATCH = 256


class Graph:
    """Levels of neighbour lists; each level holds a sixteenth of the one below."""

    def __init__(self, vectors: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.levels = vectors, levels

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 48) -> Graph:
        """Insert the vectors in their order, from the sparsest level down."""
        graph = cls(vectors, [])
        rank = np.random.default_rng(0).permutation(len(vectors))
        size = len(vectors)
        sizes = [size]
        while size > 4 * _DEGREE:
            size //= _DEGREE
            sizes.append(size)
        for size in reversed(sizes):
            nodes = np.sort(rank[:size])
            lists = np.full((len(vectors), 2 * _DEGREE), -1, np.int32)
            graph.levels.append((nodes, lists))
            start = 0
            while start < size:
                new = nodes[start:start + min(_BATCH, max(_DEGREE, start))]
                graph._insert(new, nodes[:start], lists, beam)
                start += len(new)
        return graph

    def _insert(self, new: np.ndarray, old: np.ndarray, lists: np.ndarray, beam: int) -> None:
        own = self.vectors[new]
        among = own @ own.T
        np.fill_diagonal(among, -2)
        near = np.broadcast_to(new, among.shape)
        if len(old):
            found, scores = self._walk(own, self._entries(own, len(self.levels) - 1, old), lists, beam)
            near, among = np.hstack([found, near]), np.hstack([scores, among])
        order = np.argsort(-among, axis=1)[:, :beam]
        near, among = np.take_along_axis(near, order, 1), np.take_along_axis(among, order, 1)
        chosen = self._spread(near, among, _DEGREE)
        lists[new, :_DEGREE] = chosen
        # Links back; a full list keeps the ones that lead in different directions.
        to, source = chosen.ravel(), np.repeat(new, _DEGREE)
        to, source = to[chosen.ravel() >= 0], source[chosen.ravel() >= 0]
        by = np.argsort(to, kind="stable")
        to, source = to[by], source[by]
        targets, first, count = np.unique(to, return_index=True, return_counts=True)
        width = int(min(count.max(initial=0), 2 * _DEGREE))
        at = first[:, None] + np.arange(width)
        extra = np.where(np.arange(width) < count[:, None], source[np.minimum(at, len(source) - 1)], -1)
        near = np.hstack([lists[targets], extra])
        scores = np.einsum("qd,qkd->qk", self.vectors[targets], self.vectors[near])
        scores[(near < 0) | (near == targets[:, None])] = -2
        order = np.argsort(-scores, axis=1)
        lists[targets] = self._spread(np.take_along_axis(near, order, 1),
                                      np.take_along_axis(scores, order, 1), 2 * _DEGREE)

    def _spread(self, near: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Of candidates by falling score, those nearer to the node than to any chosen one."""
        chosen = np.full((len(near), most), -1, np.int32)
        count, rows = np.zeros(len(near), int), np.arange(len(near))
        for k in range(near.shape[1]):
            vector = self.vectors[near[:, k]]
            to_chosen = np.einsum("qd,qkd->qk", vector, self.vectors[chosen])
            to_chosen[chosen < 0] = -2
            good = ((scores[:, k] > -2) & (count < most) & (chosen != near[:, k, None]).all(axis=1)
                    & (to_chosen.max(axis=1) < scores[:, k]))
            chosen[rows[good], count[good]] = near[good, k]
            count += good
        return chosen

    def _entries(self, queries: np.ndarray, levels: int, old: np.ndarray | None = None) -> np.ndarray:
        """Where to enter the level behind the first ``levels``: the nearest node above it."""
        if not levels:
            start = self.levels[0][0] if old is None else old
            return np.broadcast_to(start[:1], (len(queries), 1))
        top = self.levels[0][0]  # small enough to look at as a whole
        entry = top[(queries @ self.vectors[top].T).argmax(axis=1)][:, None]
        for _, lists in self.levels[1:levels]:
            entry = self._walk(queries, entry, lists, 4)[0][:, :1]
        if old is not None:  # the nearest node above may not be inserted yet
            inserted = np.isin(entry, old)
            entry = np.where(inserted, entry, old[0])
        return entry

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``beam`` nearest found for each query, -1 where fewer."""
        entry = self._entries(queries, len(self.levels) - 1)
        return self._walk(queries, entry, self.levels[-1][1], beam)

    def _walk(self, queries, entry, lists, beam):
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last one is for -1
        seen[:, -1] = True
        ids = np.full((len(queries), beam), -1)
        scores, done = np.full(ids.shape, -2.0), np.ones(ids.shape, bool)
        ids[:, :1], done[:, 0], seen[rows, entry] = entry, False, True
        scores[:, :1] = np.einsum("qd,qkd->qk", queries, self.vectors[entry])
        while not done.all():
            at = np.where(done, -3, scores).argmax(axis=1)[:, None]
            idle = np.take_along_axis(done, at, 1)
            np.put_along_axis(done, at, True, 1)
            near = np.where(idle, -1, lists[np.take_along_axis(ids, at, 1)[:, 0]])
            near = np.where(seen[rows, near], -1, near)
            seen[rows, near] = True
            new = np.einsum("qd,qkd->qk", queries, self.vectors[near])
            new[near < 0] = -2
            ids, scores = np.hstack([ids, near]), np.hstack([scores, new])
            done = np.hstack([done, near < 0])
            best = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            ids, scores, done = (np.take_along_axis(x, best, 1) for x in (ids, scores, done))
        return ids, scores
