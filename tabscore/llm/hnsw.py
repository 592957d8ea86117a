"""Hierarchical navigable small-world graph over the vectors of one shard.

The graph is a few flat NumPy arrays: one row of neighbour numbers per node and layer.
Building and searching advance many queries at once, each with its own beam, so that
the work is array arithmetic. Nearness is Euclidean distance.
"""

from __future__ import annotations

import numpy as np

_NONE = -1
_EXPAND = 4
#: Entries of the table of visited nodes that a group of queries may use.
_VISITED = 1 << 24


class Graph:
    """A graph of distinct ``vectors`` with up to ``links`` neighbours a node and layer,
    twice as many on the lowest."""

    def __init__(self, vectors: np.ndarray, links: int = 16, beam: int = 64, seed: int = 7):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        order = rng.permutation(n)
        height = np.minimum((-np.log(rng.random(n) + 1e-12) / np.log(links)).astype(int), 8)
        #: Per layer, from the lowest: neighbours of every node, and the nodes of the layer.
        self.layers: list[np.ndarray] = []
        self.entry: list[np.ndarray] = []
        top = int(height.max(initial=0))
        members = [order[height[order] >= layer] for layer in range(top + 1)]
        while len(members) > 1 and len(members[-1]) > 64:
            members.append(members[-1][: len(members[-1]) // links])
        for layer in range(len(members) - 1, -1, -1):
            self._build(members[layer], links * (2 if layer == 0 else 1), beam)

    def _build(self, members: np.ndarray, width: int, beam: int) -> None:
        """Add a layer below those there are, node by node in growing groups."""
        table = np.full((len(self.vectors), width), _NONE, np.int32)
        start = members[:1] if not self.entry else self.entry[-1]
        self.layers.insert(0, table)
        done = 0
        while done < len(members):
            new = members[done:done + min(max(32, done // 2), 1024)]
            queries = self.vectors[new]
            parts = []
            if done:
                known = members[:done]
                entry = self._descend(queries, 1) if self.entry else np.repeat(start[:1, None], len(new), 0)
                if done <= 2 * beam:
                    parts.append(np.repeat(known[None], len(new), 0))
                else:
                    parts.append(self._search(0, queries, np.concatenate(
                        [entry, np.repeat(known[:1, None], len(new), 0)], 1), beam)[0])
            parts.append(np.repeat(new[None], len(new), 0) if len(new) <= beam else self._nearest(queries, new, beam))
            candidates = np.concatenate(parts, 1)
            candidates[candidates == new[:, None]] = _NONE
            chosen = self._select(new, candidates, width // 2 if width > 2 else width)
            table[new, :chosen.shape[1]] = chosen
            self._link_back(table, new, chosen)
            done += len(new)
        self.entry.append(members[:1])

    def _nearest(self, queries: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
        far = self.norms[ids] - 2 * queries @ self.vectors[ids].T
        return ids[np.argpartition(far, k, 1)[:, :k]]

    def _select(self, nodes: np.ndarray, candidates: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` of each node's candidates, nearest first, that are nearer to it
        than to any chosen before; nearest others fill the row."""
        vectors = self.vectors[candidates]
        far = self.norms[candidates] - 2 * np.einsum("ij,ikj->ik", self.vectors[nodes], vectors) + self.norms[nodes][:, None]
        far[candidates == _NONE] = np.inf
        keep = min(candidates.shape[1], 4 * width)
        order = np.argsort(far, 1, kind="stable")[:, :keep]
        candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
        far[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = np.inf
        vectors = self.vectors[candidates]
        norms = self.norms[candidates]
        between = norms[:, :, None] + norms[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(far.shape, bool)
        for c in range(far.shape[1]):
            near_other = (chosen[:, :c] & (between[:, c, :c] < far[:, c, None])).any(1)
            chosen[:, c] = np.isfinite(far[:, c]) & ~near_other & (chosen[:, :c].sum(1) < width)
        rank = np.where(chosen, 0, np.where(np.isfinite(far), 1, 2))
        first = np.argsort(rank, 1, kind="stable")[:, :width]
        return np.where(np.take_along_axis(rank, first, 1) < 2, np.take_along_axis(candidates, first, 1), _NONE)

    def _link_back(self, table: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        width = table.shape[1]
        row, column = np.nonzero(chosen != _NONE)
        to, source = chosen[row, column], new[row]
        gap = self.vectors[to] - self.vectors[source]
        order = np.lexsort((np.einsum("ij,ij->i", gap, gap), to))
        to, source = to[order], source[order]
        nodes, first, count = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, count)
        near = place < width
        incoming = np.full((len(nodes), width), _NONE, np.int64)
        incoming[np.repeat(np.arange(len(nodes)), count)[near], place[near]] = source[near]
        both = np.concatenate([table[nodes], incoming], 1)
        for at in range(0, len(nodes), 1024):
            part = slice(at, at + 1024)
            rows = self._select(nodes[part], both[part], width)
            table[nodes[part], :rows.shape[1]] = rows

    def _descend(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Nearest node found for each query on ``layer``, from the top down."""
        at = np.repeat(self.entry[0][:1, None], len(queries), 0)
        for lower in range(len(self.layers) - 1, layer - 1, -1):
            at = self._search(lower, queries, at, 4)[0][:, :1]
        return at

    def _search(self, layer: int, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        group = max(1, _VISITED // len(self.vectors))
        found = [self._search_group(self.layers[layer], queries[i:i + group], entry[i:i + group], beam)
                 for i in range(0, len(queries), group)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _search_group(self, table: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        q = len(queries)
        seen = np.full((q, len(self.vectors)), _NONE, np.int16)
        ids = np.full((q, beam), _NONE, np.int64)
        far = np.full((q, beam), np.inf, np.float32)
        open_ = np.zeros((q, beam), bool)
        live, fresh = np.arange(q), entry
        while len(live):
            row = np.repeat(live, fresh.shape[1])
            node = fresh.ravel()
            column = np.tile(np.arange(fresh.shape[1], dtype=np.int16), len(live))
            new = np.flatnonzero(node != _NONE)
            new = new[seen[row[new], node[new]] == _NONE]
            seen[row[new], node[new]] = column[new]
            new = new[seen[row[new], node[new]] == column[new]]  # a node met twice counts once
            add = np.full(fresh.shape, np.inf, np.float32)
            add.ravel()[new] = self.norms[node[new]] - 2 * np.einsum("ij,ij->i", queries[row[new]], self.vectors[node[new]])
            all_far = np.concatenate([far[live], add], 1)
            order = np.argsort(all_far, 1)[:, :beam]
            far[live] = np.take_along_axis(all_far, order, 1)
            ids[live] = np.where(np.isfinite(far[live]), np.take_along_axis(np.concatenate([ids[live], fresh], 1), order, 1), _NONE)
            open_[live] = np.take_along_axis(np.concatenate([open_[live], np.isfinite(add)], 1), order, 1)
            live = live[open_[live].any(1)]
            if not len(live):
                break
            best = np.argsort(~open_[live], 1, kind="stable")[:, :_EXPAND]
            expanded = np.where(np.take_along_axis(open_[live], best, 1), np.take_along_axis(ids[live], best, 1), _NONE)
            open_[live[:, None], best] = False
            fresh = np.where(expanded[:, :, None] == _NONE, _NONE, table[expanded]).reshape(len(live), -1).astype(np.int64)
        return ids, far

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Numbers of the ``beam`` nearest vectors found for each query, nearest first,
        -1 where there are fewer. A beam as wide as the graph compares every vector."""
        queries = np.ascontiguousarray(queries, np.float32)
        n = len(self.vectors)
        if n == 0 or len(queries) == 0:
            return np.full((len(queries), beam), _NONE, np.int64)
        if beam >= n:
            far = self.norms - 2 * queries @ self.vectors.T
            order = np.argsort(far, 1, kind="stable")
            return np.concatenate([order, np.full((len(queries), beam - n), _NONE, np.int64)], 1)
        return self._search(0, queries, self._descend(queries, 1), beam)[0]
