"""Set similarity joins using an R-tree over count vectors.

Tokens are hashed into buckets, and a set's *count vector* holds its token count per bucket. The sum of the
element-wise minima of two vectors is an upper bound on the size of the sets' intersection.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 8
_MAX_GROUPS = 4096


class _BoundingBoxes(NamedTuple):
    """The bounding boxes of one tree level, with the minimum set size in each box."""

    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a count vector for each set of hashes. A bucket count near the mean set size keeps the bound tight."""
    n_buckets = min(1 << (sum(map(len, sets)) // len(sets)).bit_length(), _MAX_GROUPS)
    return np.array(
        [np.bincount(tokens & (n_buckets - 1), minlength=n_buckets) for tokens in sets],
        np.int32,
    )


class CountTree:
    """An R-tree bulk-loaded top-down. The children of node i start at index i * fanout in the level below."""

    def __init__(self, points: np.ndarray):
        self._members = _sort_tile_recursive(points, np.arange(len(points)))
        leaves = points[self._members]
        self._levels = [_BoundingBoxes(leaves, leaves, leaves.sum(axis=1))]
        while len(self._levels[-1].low) > _FANOUT:
            low, high, min_sizes = self._levels[-1]
            offsets = np.arange(0, len(low), _FANOUT)
            group_min = np.minimum.reduceat
            group_max = np.maximum.reduceat
            self._levels.append(
                _BoundingBoxes(
                    group_min(low, offsets),
                    group_max(high, offsets),
                    group_min(min_sizes, offsets),
                )
            )

    def search(
        self, point: np.ndarray, threshold: Fraction, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return indices of eligible sets whose Jaccard similarity to the set at ``point`` may meet the threshold."""
        leaves = np.flatnonzero(is_eligible[self._members])
        query_size = point.sum()
        for level, boxes in reversed(list(enumerate(self._levels))):
            ancestors = leaves // _FANOUT**level
            is_candidate = np.zeros(len(boxes.low), bool)
            is_candidate[ancestors] = True
            max_overlap = np.minimum(boxes.high[is_candidate], point).sum(axis=1)
            min_union = query_size + boxes.smallest[is_candidate] - max_overlap
            if level:
                min_union = np.maximum(
                    min_union, np.maximum(boxes.low[is_candidate], point).sum(axis=1)
                )
            is_candidate[is_candidate] = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            leaves = leaves[is_candidate[ancestors]]
        return self._members[leaves]


def _sort_tile_recursive(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively partitioning along the widest axis. The coordinate sum is an extra axis."""
    if len(indices) <= _FANOUT:
        return indices
    coords = np.column_stack([points[indices], points[indices].sum(axis=1)])
    indices = indices[
        np.argsort(coords[:, np.ptp(coords, axis=0).argmax()], kind="stable")
    ]
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(indices):
        subtree_size *= _FANOUT
    return np.concatenate(
        [
            _sort_tile_recursive(points, indices[i : i + subtree_size])
            for i in range(0, len(indices), subtree_size)
        ]
    )


def spanning_links(
    sets: Sequence[np.ndarray], nodes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return an edge from each node to the smallest node in its connected component, excluding self-loops.

    Each set must be sorted and has a node ID, which several sets may share. Candidate pairs from the tree are
    verified against the actual sets. Pairs that are already connected are skipped, so a cluster of
    near-duplicates costs one search rather than one comparison per pair.
    """
    labels, points = nodes.copy(), count_vectors(sets)
    tree = CountTree(points)
    is_unvisited = np.ones(len(sets), bool)
    for i, tokens in enumerate(sets):
        is_unvisited[i] = False
        is_eligible = is_unvisited & (labels != labels[i])
        for j in (
            tree.search(points[i], threshold, is_eligible) if is_eligible.any() else ()
        ):
            if labels[j] != labels[i] and _verify_similarity(
                tokens, sets[j], threshold
            ):
                labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])
    return np.column_stack([nodes, labels])[nodes != labels]


def all_links(
    sets: Sequence[np.ndarray], nodes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return one row per similar pair: (smaller node, larger node, intersection size, union size)."""
    points, edges = count_vectors(sets), []
    tree = CountTree(points)
    for i, tokens in enumerate(sets):
        for j in tree.search(points[i], threshold, nodes > nodes[i]):
            if sizes := _verify_similarity(tokens, sets[j], threshold):
                edges.append((nodes[i], nodes[j], *sizes))
    return np.array(edges, np.int64).reshape(-1, 4)


def _verify_similarity(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[int, int] | None:
    """Return the intersection and union sizes if the Jaccard similarity meets the threshold, otherwise None."""
    overlap = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    union = len(left) + len(right) - overlap
    return (
        (overlap, union)
        if overlap * threshold.denominator >= union * threshold.numerator
        else None
    )
