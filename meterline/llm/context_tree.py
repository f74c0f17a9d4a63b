"""Vectorized context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over arrays of counts.

A byte is encoded as eight binary decisions. Each of the 255 possible decisions, identified by its bit prefix, has a
tree over the preceding bytes. Each node uses the Krichevsky-Trofimov estimator, and its weighted probability is the
mean of that estimate and the product of its children's weighted probabilities. Both depend only on counts, not on
observation order, so the counts can be aggregated in parallel.

An n-gram is packed into an integer: the current byte is the most significant, followed by its ``depth`` context bytes,
nearest first. A node key packs its decision and context the same way, so dropping the low byte gives the parent key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from meterline.llm.batches import lengths_to_offsets, segment_indices, run_start_mask

# Sentinel that pads both ends of every text. This byte never occurs in UTF-8.
BOUNDARY = b"\xff"
# Subtrees rooted at this depth are weighted in separate tasks. At most 255 * 257 nodes lie above them.
SPLIT_DEPTH = 2


class Level(NamedTuple):
    """The nodes at one depth. ``node_of`` maps each entry of the level below to its parent's index."""

    keys: np.ndarray
    node_of: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def extract_ngrams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for every byte and trailing boundary, and the offsets of each text's n-grams."""
    data = b"".join([*(BOUNDARY * depth + text for text in texts), BOUNDARY * 9])
    windows = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    positions = segment_indices(lengths_to_offsets(lengths + depth - 1)[:-1], lengths)
    return (windows & (256 ** (depth + 1) - 1))[positions], lengths_to_offsets(lengths)


def subtree_sums(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Sum complete subtrees by depth-1 parent, yielding keys, zero and one counts, and log weighted probabilities."""
    for bit in range(8):
        *_, roots = _subtree_levels(ngrams, counts, depth, bit)[2]
        run_starts = np.flatnonzero(run_start_mask(roots.keys >> 8))
        zeros, ones = np.add.reduceat(roots.counts, run_starts).T
        yield roots.keys[run_starts] >> 8, zeros, ones, np.add.reduceat(
            roots.log_weighted, run_starts
        )


def compute_top_levels(
    keys: np.ndarray, counts: np.ndarray, log_children: np.ndarray
) -> np.ndarray:
    """Return, per depth-1 node, what it and its root contribute to P(0) and P(1), and the remaining subtree weight."""
    table = np.tile([0.0, 0.0, 1.0], (2**16, 1))
    order = np.argsort(keys)
    levels = list(
        _build_levels(keys[order], counts[order], log_children[order], SPLIT_DEPTH)
    )
    for value in (0, 1):
        table[keys[order], value] = _mix_probabilities(
            levels, np.full(len(keys), value)
        )
    table[:, 2] = np.maximum(1 - table[:, 0] - table[:, 1], 0)
    return table


def log10_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, top_levels: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each n-gram's byte given its context.

    ``ngrams`` must cover complete subtrees. ``top_levels`` is the table from :func:`compute_top_levels`.
    """
    result = np.zeros(len(ngrams))
    for bit in range(8):
        order, values, levels = _subtree_levels(ngrams, counts, depth, bit)
        top_keys = _leaf_keys(ngrams[order], depth, bit) >> 8 * (depth - 1)
        result[order] += np.log10(
            top_levels[top_keys, values]
            + top_levels[top_keys, 2] * _mix_probabilities(levels, values)
        )
    return result


def _leaf_keys(ngrams: np.ndarray, depth: int, bit: int) -> np.ndarray:
    decisions = (ngrams >> 8 * depth | 256) >> (8 - bit)
    return decisions << 8 * depth | ngrams & (256**depth - 1)


def _subtree_levels(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, bit: int
) -> tuple[np.ndarray, np.ndarray, Iterator[Level]]:
    """Return the n-grams' sort order by leaf key, the values of ``bit`` in that order, and the levels bottom-up."""
    keys = _leaf_keys(ngrams, depth, bit)
    order = np.argsort(keys)
    values = ngrams[order] >> (8 * depth + 7 - bit) & 1
    counts_by_value = counts[order, None] * (values[:, None] == [0, 1])
    return (
        order,
        values,
        _build_levels(keys[order], counts_by_value, None, depth - SPLIT_DEPTH + 1),
    )


def _build_levels(
    keys: np.ndarray, counts: np.ndarray, log_weighted: np.ndarray | None, n_levels: int
) -> Iterator[Level]:
    """Yield weighted levels bottom-up from the sorted ``keys``, which are leaves if ``log_weighted`` is None."""
    for _ in range(n_levels):
        is_run_start = run_start_mask(keys)
        run_starts = np.flatnonzero(is_run_start)
        keys = keys[run_starts]
        counts = np.add.reduceat(counts, run_starts)
        log_kt = _log_kt_estimate(counts)
        log_split = (
            log_kt
            if log_weighted is None
            else np.add.reduceat(log_weighted, run_starts)
        )
        log_weighted = np.logaddexp(log_kt, log_split) - math.log(2)
        is_leaf = log_split is log_kt
        kt_weight = (
            np.ones(len(keys))
            if is_leaf
            else np.exp(-np.logaddexp(0, log_split - log_kt))
        )
        yield Level(keys, np.cumsum(is_run_start) - 1, counts, log_weighted, kt_weight)
        keys = keys >> 8


def _mix_probabilities(
    levels: Iterator[Level] | list[Level], values: np.ndarray
) -> np.ndarray:
    """Return the probability of ``values``, mixing in each node's estimate bottom-up by its posterior weight."""
    nodes = np.arange(len(values))
    probability = np.zeros(len(values))
    for level in levels:
        nodes = level.node_of[nodes]
        estimate = (level.counts[nodes, values] + 0.5) / (
            level.counts.sum(axis=1)[nodes] + 1
        )
        probability += level.own_share[nodes] * (estimate - probability)
    return probability


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    zeros, ones = counts.T
    return (
        _log_gamma(zeros, 0.5)
        + _log_gamma(ones, 0.5)
        - _log_gamma(zeros + ones, 1.0)
        - 2 * math.lgamma(0.5)
    )


def _log_gamma(counts: np.ndarray, pseudocount: float) -> np.ndarray:
    distinct, inverse = np.unique(counts, return_inverse=True)
    return np.fromiter(map(math.lgamma, (distinct + pseudocount).tolist()), np.float64)[
        inverse
    ]
