"""A per-shard hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018).

Nodes are in random order, and each layer holds the first 1/`links` of the nodes in the layer below.
Each layer is therefore one rectangular array of node ids, and node 0 is the entry point. Queries
traverse the graph in lockstep, so every step is one vectorised operation. Nodes are inserted in
batches for the same reason; each batch is small relative to the existing graph.
"""

import numpy as np

EMPTY_SLOT = -1
SEARCH_BATCH_SIZE = 256
# If a smaller fraction of nodes passes the filter, a brute-force scan is cheaper than graph search.
MIN_GRAPH_SEARCH_FRACTION = 0.25

# Search candidates are packed into sortable keys: a squared distance whose lowest bits are replaced
# by the node id and a flag marking whether the node has been expanded.
NODE_BITS = 23
LOW_BITS_MASK = (1 << NODE_BITS + 1) - 1
NO_CANDIDATE = np.iinfo(np.int64).max


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return np.where(keys == NO_CANDIDATE, EMPTY_SLOT, (keys & LOW_BITS_MASK) >> 1)


def _layer_sizes(n_nodes: int, links: int) -> list[int]:
    sizes = [n_nodes]
    while sizes[-1] // links > 1:
        sizes.append(sizes[-1] // links)
    return sizes


def _downcast_if_safe(vectors: np.ndarray) -> np.ndarray:
    """Cast the vectors to float32, unless their squares would overflow or underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return (
        vectors.astype(np.float32)
        if 1e-9 < max_abs.min() <= max_abs.max() < 1e15
        else vectors
    )


class Graph:
    """An HNSW index over distinct `vectors`, with one adjacency array per layer in `layers`."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = _downcast_if_safe(vectors)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> "Graph":
        """Index shuffled vectors, giving each `links` neighbours from its `beam` best candidates."""
        n_nodes = len(vectors)
        layers = [
            np.full((size, links if level else 2 * links), EMPTY_SLOT, np.int32)
            for level, size in enumerate(_layer_sizes(n_nodes, links))
        ]
        graph, inserted = cls(vectors, layers), 1
        while inserted < n_nodes:
            top_level = max(
                level for level, layer in enumerate(layers) if inserted < len(layer)
            )
            end = min(
                inserted + min(inserted // 4 + 1, SEARCH_BATCH_SIZE),
                len(layers[top_level]),
            )
            graph._insert(np.arange(inserted, end), top_level, links, beam)
            inserted = end
        # Pruning can disconnect a node. An extra ring edge per node keeps every node reachable.
        ring = np.roll(np.arange(n_nodes, dtype=np.int32), -1)[:, None]
        ring[(layers[0] == ring).any(axis=1)] = EMPTY_SLOT
        layers[0] = np.hstack([layers[0], ring])
        return graph

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's slot count and all neighbour slots, ordered by node, then layer."""
        node_ids = np.concatenate(
            [np.indices(layer.shape)[0].ravel() for layer in self.layers]
        )
        slots = np.concatenate([layer.ravel() for layer in self.layers])
        return np.bincount(node_ids), slots[np.argsort(node_ids, kind="stable")]

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, lengths: np.ndarray, slots: np.ndarray
    ) -> "Graph":
        """Rebuild a graph from the output of `flat`."""
        links = int(lengths[-1]) // 2
        starts = np.cumsum(lengths) - lengths
        layers = []
        for size in _layer_sizes(len(vectors), links):
            width = links if layers else 2 * links + 1
            layers.append(slots[starts[:size, None] + np.arange(width)])
            starts = starts + width
        return cls(vectors, layers)

    def search(
        self,
        queries: np.ndarray,
        count: int,
        beam: int,
        wanted: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each query's `count` approximate nearest neighbours, plus any possible ties.

        Returns parallel arrays of query indices and node ids. Nodes outside the `wanted` mask are
        still traversed, but never returned.
        """
        wanted = np.ones(len(self.vectors), bool) if wanted is None else wanted
        queries = _downcast_if_safe(queries)
        query_indices = []
        node_ids = []
        for start in range(0, len(queries), SEARCH_BATCH_SIZE):
            batch = queries[start : start + SEARCH_BATCH_SIZE]
            keys = self._nearest_wanted(batch, count, max(beam, count), wanted)
            # An offset on a double's bits is a relative tolerance; this one covers float32 error.
            within_tolerance = keys - (1 << 40) <= keys[:, count - 1, None]
            rows, cols = np.nonzero(within_tolerance & (keys != NO_CANDIDATE))
            query_indices.append(start + rows)
            node_ids.append(_decode_node_ids(keys[rows, cols]))
        return np.concatenate(query_indices), np.concatenate(node_ids)

    def _nearest_wanted(
        self, queries: np.ndarray, count: int, beam: int, wanted: np.ndarray
    ) -> np.ndarray:
        """Return the sorted keys of each query's `beam` nearest nodes in the `wanted` mask.

        The beam is widened to compensate for filtered-out nodes. A query that still finds too few
        matches, e.g. in a fully filtered-out region, falls back to scanning all `wanted` nodes.
        """
        best = np.full((len(queries), beam), NO_CANDIDATE)
        nodes = np.flatnonzero(wanted)
        if (selectivity := wanted.mean()) >= MIN_GRAPH_SEARCH_FRACTION:
            keys = self._walk(
                queries, self._descend(queries, 0), 0, int(beam / selectivity)
            )
            best = np.sort(
                np.where(wanted[_decode_node_ids(keys)], keys, NO_CANDIDATE)
            )[:, :beam]
        min_matches = min(max(count, beam // 2), len(nodes))
        for query_idx in np.flatnonzero(
            (best != NO_CANDIDATE).sum(axis=1) < min_matches
        ):
            best[query_idx, : len(nodes)] = np.sort(
                self._keys(queries[query_idx], nodes)
            )[:beam]
        return best

    def _keys(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        diffs = points - self.vectors.take(nodes, axis=0)
        squared_distances = np.einsum("...i,...i->...", diffs, diffs).astype(np.float64)
        return squared_distances.view(np.int64) & ~LOW_BITS_MASK | nodes << 1

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point at `level` by greedy search through the layers above."""
        entry_points = np.zeros(len(queries), np.int64)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = _decode_node_ids(
                self._walk(queries, entry_points, upper_level, 1)[:, 0]
            )
        return entry_points

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> np.ndarray:
        """Search one layer best first; return the sorted keys of each query's `beam` nearest nodes."""
        layer = self.layers[level]
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, EMPTY_SLOT] = visited[active, entry_points] = True
        best = np.full((len(queries), beam), NO_CANDIDATE)
        best[:, 0] = self._keys(queries, entry_points)
        results = best.copy()
        while len(active):
            nearest_unexpanded = np.arange(len(active)), (best & 1).argmin(axis=1)
            neighbours = layer[(best[nearest_unexpanded] & LOW_BITS_MASK) >> 1]
            best[nearest_unexpanded] |= 1
            rows, slots = np.nonzero(~visited[active[:, None], neighbours])
            query_idx = active[rows]
            new_nodes = neighbours[rows, slots]
            visited[query_idx, new_nodes] = True
            new_keys = np.full(neighbours.shape, NO_CANDIDATE)
            new_keys[rows, slots] = self._keys(
                queries.take(query_idx, axis=0), new_nodes
            )
            best = np.sort(np.hstack([best, new_keys]))[:, :beam]
            if (done := (best & 1).all(axis=1)).any():
                results[active[done]] = best[done]
                active, best = active[~done], best[~done]
        return results

    def _insert(self, wave: np.ndarray, top_level: int, links: int, beam: int) -> None:
        queries = self.vectors[wave]
        entry_points = self._descend(queries, top_level)
        for level in range(top_level, -1, -1):
            candidates = _decode_node_ids(
                self._walk(queries, entry_points, level, beam)
            )
            selected = self._diverse(wave, candidates, links)
            self.layers[level][wave, :links] = selected
            rows, slots = np.nonzero(selected != EMPTY_SLOT)
            self._link_back(self.layers[level], selected[rows, slots], wave[rows])
            entry_points = candidates[:, 0]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select, in order, the candidates closer to each node than to any already selected."""
        offsets = self.vectors[candidates] - self.vectors[nodes, None]
        dot_products = offsets @ offsets.transpose(0, 2, 1)
        rows = np.arange(len(nodes))
        eligible = candidates != EMPTY_SLOT
        selected = np.full((len(nodes), count), EMPTY_SLOT)
        for slot in range(count):
            pos = eligible.argmax(axis=1)
            selected[:, slot] = np.where(
                eligible[rows, pos], candidates[rows, pos], EMPTY_SLOT
            )
            eligible &= (
                2 * dot_products[rows, pos] <= dot_products[rows, pos, pos, None]
            )
            eligible[rows, pos] = False
        return selected

    def _link_back(
        self, layer: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, pruning any neighbour list that overflows."""
        order = np.argsort(targets, kind="stable")
        nodes, group_starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        cols = np.arange(len(order)) - group_starts[rows]
        width = layer.shape[1]
        new_neighbours = np.full((len(nodes), cols.max() + 1), EMPTY_SLOT)
        new_neighbours[rows, cols] = sources[order]
        merged = -np.sort(-np.hstack([layer[nodes], new_neighbours]))
        layer[nodes] = merged[:, :width]
        if (overflows := merged[:, width] != EMPTY_SLOT).any():
            nodes = nodes[overflows]
            merged = merged[overflows]
            keys = self._keys(self.vectors[nodes, None], merged)
            candidates = _decode_node_ids(
                np.sort(np.where(merged == EMPTY_SLOT, NO_CANDIDATE, keys))[
                    :, : 2 * width
                ]
            )
            layer[nodes] = self._diverse(nodes, candidates, width)
