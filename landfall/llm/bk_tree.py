"""BK-trees (Burkhard and Keller, 1973) of 64-bit fingerprints under the Hamming distance."""

from typing import NamedTuple

import numpy as np

_DISTANCES = 65


class BkTree(NamedTuple):
    """A BK-tree rooted at node 0. Every other node is a child of `parents[node]` at distance `edges[node]`.

    No two children of a node have the same distance. Construction and search are vectorized over all fingerprints, one
    tree level at a time.
    """

    fingerprints: np.ndarray
    parents: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BkTree":
        """Build a tree from a non-empty array of signed 64-bit fingerprints, as if they were inserted in order."""
        parents = np.zeros(len(fingerprints), np.int32)
        edges = np.zeros(len(fingerprints), np.int8)
        pending = np.arange(1, len(fingerprints))
        while pending.size:
            edges[pending] = _hamming_distance(
                fingerprints[pending], fingerprints[parents[pending]]
            )
            slots = parents[pending] * _DISTANCES + edges[pending]
            _, first_indices, slot_indices = np.unique(
                slots, return_index=True, return_inverse=True
            )
            slot_owners = pending[first_indices][slot_indices]
            has_collision = slot_owners != pending
            pending = pending[has_collision]
            parents[pending] = slot_owners[has_collision]
        return cls(fingerprints, parents, edges)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and node indices of all pairs within Hamming distance `radius`.

        By the triangle inequality, a query d bits from a node need only follow its edges from d - radius to d + radius.
        """
        children = np.zeros((len(self.fingerprints), _DISTANCES + 2 * radius), np.int32)
        children[self.parents[1:], self.edges[1:].astype(np.int64) + radius] = (
            np.arange(1, len(self.fingerprints))
        )
        child_windows = np.lib.stride_tricks.sliding_window_view(
            children, 2 * radius + 1, axis=1
        )
        query_indices = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int32)
        matches = [np.empty((2, 0), np.int64)]
        while query_indices.size:
            distances = _hamming_distance(
                queries[query_indices], self.fingerprints[nodes]
            )
            matches.append(
                np.stack(
                    [query_indices[distances <= radius], nodes[distances <= radius]]
                )
            )
            candidates = child_windows[nodes, distances].ravel()
            occupied_slots = np.flatnonzero(candidates)
            query_indices = query_indices[occupied_slots // (2 * radius + 1)]
            nodes = candidates[occupied_slots]
        return tuple(np.concatenate(matches, axis=1))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
