"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

import numpy as np

LINKS = 16  # neighbours of a node in each layer
STEP = 4  # nodes of a beam that are opened together
BATCH = 512  # vectors inserted or searched together


class SmallWorld:
    """Layers of neighbour lists; every layer holds a sixteenth of the nodes of the one below."""

    def __init__(self, vectors: np.ndarray, seed: int = 5) -> None:
        self.size = len(vectors)
        # The last row stands for "no neighbour".
        self.vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        draw = np.random.default_rng(seed)
        self.level = np.floor(-np.log(draw.random(self.size) + 1e-12) / np.log(LINKS)).astype(int)
        self.order = np.argsort(-self.level, kind="stable")  # the upper layers are complete first
        self.links = [np.full((self.size + 1, LINKS), self.size) for _ in range(int(self.level.max(initial=0)) + 1)]
        self.near = [np.full((self.size + 1, LINKS), -2, np.float32) for _ in self.links]
        for a in range(0, self.size, BATCH):
            self._insert(self.order[a : a + BATCH], self.order[:a])

    def _insert(self, new: np.ndarray, present: np.ndarray) -> None:
        """Link new nodes, layer by layer, with the nearest ones found in the graph and among themselves."""
        for layer in range(len(self.links) - 1, -1, -1):
            own = new[self.level[new] >= layer]
            if not len(own):
                continue
            around = self.vectors[own] @ self.vectors[own].T
            np.fill_diagonal(around, -2)
            k = min(LINKS, len(own))
            best = np.argpartition(-around, k - 1, axis=1)[:, :k]
            nodes, sims = own[best], np.take_along_axis(around, best, 1)
            if len(present):
                found, at = self._beam(self.vectors[own], layer, self._entries(self.vectors[own], layer, 1), 2 * LINKS)
                nodes, sims = np.hstack([nodes, found]), np.hstack([sims, at])
            u, v, s = np.repeat(own, nodes.shape[1]), nodes.ravel(), sims.ravel()
            real = (s > -2) & (u != v)
            self._link(layer, np.concatenate([u[real], v[real]]), np.concatenate([v[real], u[real]]), np.concatenate([s[real], s[real]]))

    def _link(self, layer: int, u: np.ndarray, v: np.ndarray, s: np.ndarray) -> None:
        """Add v to the neighbours of u; the nearest ones stay."""
        nodes = np.unique(u)
        u = np.concatenate([u, np.repeat(nodes, LINKS)])
        v = np.concatenate([v, self.links[layer][nodes].ravel()])
        s = np.concatenate([s, self.near[layer][nodes].ravel()])
        _, once = np.unique(u * np.int64(self.size + 1) + v, return_index=True)
        u, v, s = u[once], v[once], s[once]
        order = np.lexsort((-s, u))
        u, v, s = u[order], v[order], s[order]
        nth = np.arange(len(u)) - np.searchsorted(u, u)
        kept = nth < LINKS
        self.links[layer][nodes], self.near[layer][nodes] = self.size, -2
        self.links[layer][u[kept], nth[kept]] = v[kept]
        self.near[layer][u[kept], nth[kept]] = s[kept]

    def _entries(self, queries: np.ndarray, layer: int, count: int) -> np.ndarray:
        """Nodes to start from: the nearest found in the layers above, and the first ``count`` of all."""
        first = np.tile(self.order[:count], (len(queries), 1))
        for upper in range(len(self.links) - 1, layer, -1):
            found, _ = self._beam(queries, upper, first, 4)
            first = np.hstack([found, np.tile(self.order[:count], (len(queries), 1))])
        return first

    def _beam(self, queries: np.ndarray, layer: int, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes that each query reaches, and their cosines (-2: none)."""
        n, q = self.size, len(queries)
        seen = np.zeros((q, n + 1), bool)
        seen[:, n] = True
        nodes, sims, opened = np.full((q, width), n), np.full((q, width), -2, np.float32), np.ones((q, width), bool)
        live, fresh = np.arange(q), entries
        while len(live):
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = n
            fresh = np.where(seen[live[:, None], fresh], n, fresh)
            seen[live[:, None], fresh] = True
            near = np.einsum("qd,qkd->qk", queries[live], self.vectors[fresh])
            near[fresh == n] = -2
            every = [np.hstack(x) for x in ((nodes[live], fresh), (sims[live], near), (opened[live], fresh == n))]
            best = np.argpartition(-every[1], width - 1, axis=1)[:, :width]
            nodes[live], sims[live], opened[live] = (np.take_along_axis(x, best, 1) for x in every)
            live = live[~opened[live].all(1)]
            rank = np.where(opened[live], -3, sims[live])
            step = min(STEP, width)
            next_ = np.argpartition(-rank, step - 1, axis=1)[:, :step]
            chosen = np.where(np.take_along_axis(rank, next_, 1) > -3, np.take_along_axis(nodes[live], next_, 1), n)
            opened[live[:, None], next_] = True
            fresh = self.links[layer][chosen].reshape(len(live), step * LINKS)
        return nodes, sims

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes of each query by a beam of ``width``; a wider one also starts from more nodes.

        A beam as wide as the graph is a full comparison.
        """
        if width >= self.size:
            return np.tile(np.arange(self.size), (len(queries), 1)), queries.astype(np.float32) @ self.vectors[:-1].T
        parts = []
        for a in range(0, len(queries), BATCH):
            rows = queries[a : a + BATCH].astype(np.float32)
            parts.append(self._beam(rows, 0, self._entries(rows, 0, max(width // 8, 1)), width))
        return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])

    def audited_width(self, queries: np.ndarray, target: float = 0.98, width: int = 16) -> int:
        """The beam, doubled as often as needed, that finds the nearest node of enough queries, as a full comparison names it."""
        queries = queries.astype(np.float32)
        best = (queries @ self.vectors[:-1].T).max(1)
        while width < self.size and (self.search(queries, width)[1].max(1) >= best - 1e-5).mean() < target:
            width *= 2
        return width
