"""Word shingle sets, and the signatures used as blocking keys to send similar sets to the same task.

Each set's shingles are hash-partitioned into groups. If two sets differ in at most k shingles, at most k of their
groups differ. So if each set emits signatures for its first k + 1 groups, in an order that depends only on group
content, the two share at least one. Each group contains several shingles, so unrelated sets rarely collide.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterline.llm.batches import (
    lengths_to_offsets,
    segment_indices,
    run_start_mask,
    segment_sums,
)
from meterline.llm.words import mix64, split_words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array. The values of text ``i`` are ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def each(self) -> list[np.ndarray]:
        offsets = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = split_words(texts)
    padded = np.insert(
        words.hashes()[words.ids], np.repeat(words.offsets[1:], width), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = hashes * _ODD_MULTIPLIER + padded[offset : offset + len(hashes)]
    n_shingles = np.where(
        words.n_words > 0, np.maximum(words.n_words - width + 1, 1), 0
    )
    text_starts = words.offsets[:-1] + width * np.arange(len(texts))
    shingles = RaggedArray(
        mix64(hashes[segment_indices(text_starts, n_shingles)]),
        lengths_to_offsets(n_shingles),
    )
    for text_shingles in shingles.each():
        text_shingles.sort()
    is_first = run_start_mask(shingles.values)
    is_first[shingles.offsets[:-1][n_shingles > 0]] = True
    return RaggedArray(
        shingles.values[is_first],
        lengths_to_offsets(segment_sums(is_first, shingles.offsets)),
    )


def shingle_group(shingles: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
    """Assign each shingle to one of ``2 ** bits`` groups by its high bits, so a sorted set is also sorted by group."""
    return (shingles >> np.asarray(64 - bits, np.uint64)).astype(np.int64)


def compute_set_signatures(
    sets: RaggedArray, threshold: Fraction, is_common: np.ndarray
) -> RaggedArray:
    """Compute signatures such that any two sets with Jaccard similarity >= ``threshold`` share at least one.

    The group count is a power of two determined by the larger set of a pair, so each set emits signatures for every
    group count that a match could require. Groups with more shingles not flagged by ``is_common`` rank first, which
    keeps documents from colliding on shared boilerplate.
    """

    def max_differences(sizes: np.ndarray) -> np.ndarray:
        return sizes * threshold.denominator // threshold.numerator - sizes

    def group_bits(sizes: np.ndarray) -> np.ndarray:
        return np.frexp(2 * max_differences(sizes) + 1)[1].astype(np.int64)

    sizes = np.diff(sets.offsets)
    n_layouts = np.where(
        sizes > 0, group_bits(sizes + max_differences(sizes)) - group_bits(sizes) + 1, 0
    )
    # A layout is one set partitioned with one group count. Group ids are consecutive across all layouts.
    set_ids = np.repeat(np.arange(len(sizes)), n_layouts)
    bits = segment_indices(group_bits(sizes), n_layouts)
    n_groups, n_shingles = 1 << bits, sizes[set_ids]
    group_offsets = lengths_to_offsets(n_groups)
    shingle_indices = segment_indices(sets.offsets[set_ids], n_shingles)
    shingles = sets.values[shingle_indices]
    groups = np.repeat(group_offsets[:-1], n_shingles) + shingle_group(
        shingles, np.repeat(bits, n_shingles)
    )
    counts = np.bincount(groups, minlength=group_offsets[-1])
    n_uncommon = np.bincount(
        groups[~is_common[shingle_indices]], minlength=group_offsets[-1]
    )

    scores = np.minimum(n_uncommon, 15) * 16 + np.minimum(counts, 15)
    ranked = np.argsort(
        np.repeat(np.arange(len(set_ids)) * 256, n_groups) - scores, kind="stable"
    )
    n_selected = max_differences(n_shingles) + 1
    selected = ranked[segment_indices(group_offsets[:-1], n_selected)]
    prefix_sums = np.append(np.uint64(0), np.cumsum(shingles))
    ends = np.cumsum(counts)[selected]
    group_sums = prefix_sums[ends] - prefix_sums[ends - counts[selected]]
    group_keys = (
        selected + np.repeat(n_groups - group_offsets[:-1], n_selected)
    ).astype(np.uint64)
    signatures = mix64(group_sums + group_keys * _ODD_MULTIPLIER).view(np.int64)
    return RaggedArray(
        signatures, lengths_to_offsets(n_layouts * (max_differences(sizes) + 1))
    )
