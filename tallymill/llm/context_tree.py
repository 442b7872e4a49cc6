"""Prediction by partial matching (PPM): per-byte code lengths under a static context tree.

Each n-gram is a byte and its preceding context, packed into one integer with the most recent byte in the low bits.
"""

from typing import NamedTuple

import numpy as np

from tallymill.operators.arrays import run_starts

MAX_ORDER = 6


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def byte_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte. Each text is left-padded with 0xFF, which never occurs in UTF-8."""
    windows = np.ndarray(len(data), ">i8", bytes(7) + data.tobytes(), strides=(1,))
    ngrams = windows & _low_bytes_mask(order + 1)
    for position in range(order):
        padded_idx = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[padded_idx] |= _low_bytes_mask(order + 1) ^ _low_bytes_mask(position + 1)
    return ngrams


class Level(NamedTuple):
    """The nodes at one tree depth. Each node is a context; its parent is that context without its oldest byte."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_symbols: np.ndarray
    # Total count of the node's symbols in its parent. These symbols are excluded after an escape from the node.
    totals_in_parent: np.ndarray
    # Weight of the pruned symbols, reassigned to the node's escape.
    pruned: np.ndarray


def build_tree(ngrams: np.ndarray, counts: np.ndarray, order: int) -> list[Level]:
    """Build the levels from the root down, summing the highest-order counts to get those of shorter contexts."""
    levels: list[Level] = []
    for depth in range(order + 1):
        suffixes, suffix_idx = np.unique(
            ngrams & _low_bytes_mask(depth + 1), return_inverse=True
        )
        levels.append(
            _build_next_level(levels, suffixes, np.bincount(suffix_idx, counts))
        )
    return levels


def add_pruned_level(
    levels: list[Level], ngrams: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> list[Level]:
    """Return the tree with an extra level containing only the given sorted n-grams.

    For each n-gram, ``weights`` holds its context's total count plus distinct symbol count before pruning.
    Retained n-grams therefore cost the same as in the unpruned tree, and the pruned weight goes to the escape.
    """
    if not len(ngrams):
        return levels
    level = _build_next_level(levels, ngrams, counts.astype(float))
    return [
        *levels,
        level._replace(
            pruned=weights[run_starts(ngrams >> 8)] - level.totals - level.n_symbols
        ),
    ]


def _build_next_level(
    levels: list[Level], ngrams: np.ndarray, counts: np.ndarray
) -> Level:
    parent_counts = np.ones(len(ngrams))
    if levels:
        parent_counts = levels[-1].counts[
            np.searchsorted(levels[-1].grams, ngrams & _low_bytes_mask(len(levels)))
        ]
    node_starts = run_starts(ngrams >> 8)
    sums = [
        np.add.reduceat(values, node_starts)
        for values in (counts, np.ones(len(counts)), parent_counts)
    ]
    return Level(
        ngrams, counts, ngrams[node_starts] >> 8, *sums, np.zeros(len(node_starts))
    )


def code_lengths(levels: list[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, using escape method C with full exclusion.

    Coding starts at the longest known context. A node that has not seen the byte escapes to its parent,
    with a weight of one per non-excluded symbol. After an escape from the root, all unseen bytes are equally likely.
    """
    bits, excluded_totals, n_excluded = np.zeros((3, len(ngrams)))
    is_coded = np.zeros(len(ngrams), bool)
    for depth, level in reversed(list(enumerate(levels))):
        pending = np.flatnonzero(~is_coded)
        node_idx, is_known = _search_sorted(
            level.contexts, (ngrams[pending] >> 8) & _low_bytes_mask(depth)
        )
        matched = pending[is_known]
        node_idx = node_idx[is_known]
        ngram_idx, is_seen = _search_sorted(
            level.grams, ngrams[matched] & _low_bytes_mask(depth + 1)
        )
        escape_weight = (
            np.maximum(level.n_symbols[node_idx] - n_excluded[matched], 1)
            + level.pruned[node_idx]
        )
        weight = np.where(is_seen, level.counts[ngram_idx], escape_weight)
        bits[matched] += np.log2(
            (level.totals[node_idx] - excluded_totals[matched] + escape_weight) / weight
        )
        is_coded[matched] = is_seen
        excluded_totals[matched], n_excluded[matched] = (
            level.totals_in_parent[node_idx],
            level.n_symbols[node_idx],
        )
    bits[~is_coded] += np.log2(256 - n_excluded[~is_coded])
    return bits


def _search_sorted(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return idx, keys[idx] == targets
