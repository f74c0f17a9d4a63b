"""An R-tree over count vectors, used for a Jaccard similarity join of the sets in one tile.

Each set is a point with one coordinate per hash group: the number of its shingles in that group. The sum of the
element-wise minima of two points is an upper bound on their intersection size. Using a box's upper corner gives a bound
for every point in the box. Boxes and points that can't reach the threshold are pruned, and the remaining candidate
pairs are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from meterline.llm.shingles import shingle_group

LEAF_POINTS = 16
FAN_OUT = 8
MAX_GROUP_BITS = 12


class BoundingBox(NamedTuple):
    """An R-tree node: the indices of its points, their maximum count per group, and their range of set sizes."""

    members: np.ndarray
    upper: np.ndarray
    min_size: int
    max_size: int
    children: list[BoundingBox]


class CountTree:
    """Indexes sorted, non-empty sets of shingle hashes, with one or two shingles per group on average."""

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        self.sets, self.threshold = sets, threshold
        self.sizes = np.array(list(map(len, sets)))
        bits = min(max(int(self.sizes.mean()).bit_length() - 1, 3), MAX_GROUP_BITS)
        points = np.array(
            [
                np.bincount(shingle_group(shingles, bits), minlength=2**bits)
                for shingles in sets
            ]
        )
        self.points = points.astype(np.min_scalar_type(points.max()))
        self.root = self._pack(np.arange(len(sets)))

    def merge_similar(self, labels: np.ndarray) -> np.ndarray:
        """Cluster sets connected by equal labels or by similarity, and give each cluster its minimum label.

        Pairs that are already connected are never compared, so duplicates cost about one comparison each.
        """
        labels = labels.copy()
        for member, candidates in self._candidates(
            self.root, self.root.members, labels
        ):
            for candidate in candidates[labels[candidates] != labels[member]].tolist():
                if labels[candidate] != labels[member] and self._similarity(
                    member, candidate
                ):
                    min_label, max_label = sorted((labels[member], labels[candidate]))
                    labels[labels == max_label] = min_label
        return labels

    def similar_pairs(self, labels: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield each pair of similar sets with different labels, along with its Jaccard similarity."""
        for member, candidates in self._candidates(
            self.root, self.root.members, labels
        ):
            for candidate in candidates.tolist():
                if jaccard := self._similarity(member, candidate):
                    yield member, candidate, jaccard

    def _pack(self, members: np.ndarray) -> BoundingBox:
        """Bulk-load the tree top-down, splitting on the axis with the highest variance. Set size counts as an axis."""
        points = self.points[members]
        sizes = self.sizes[members]
        children = []
        if len(members) > LEAF_POINTS:
            axes = np.column_stack([sizes, points])
            sorted_members = members[
                np.argsort(axes[:, axes.var(axis=0).argmax()], kind="stable")
            ]
            n_children = min(FAN_OUT, -(-len(members) // LEAF_POINTS))
            children = [
                self._pack(part) for part in np.array_split(sorted_members, n_children)
            ]
        return BoundingBox(
            members, points.max(axis=0), sizes.min(), sizes.max(), children
        )

    def _candidates(
        self, box: BoundingBox, queries: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidate matches for all ``queries`` in one traversal. ``labels`` may be mutated during iteration."""
        if (labels[box.members] == labels[box.members[0]]).all():
            queries = queries[labels[queries] != labels[box.members[0]]]
        bounds = np.minimum(
            np.minimum(self.points[queries], box.upper).sum(axis=1, dtype=np.int64),
            box.max_size,
        )
        queries = queries[
            self._reaches(bounds, self.sizes[queries], np.maximum(bounds, box.min_size))
        ]
        if not len(queries):
            return
        for child in box.children:
            yield from self._candidates(child, queries, labels)
        for member in [] if box.children else box.members.tolist():
            candidates = queries[
                (queries > member) & (labels[queries] != labels[member])
            ]
            bounds = np.minimum(self.points[candidates], self.points[member]).sum(
                axis=1, dtype=np.int64
            )
            yield member, candidates[
                self._reaches(bounds, self.sizes[candidates], self.sizes[member])
            ]

    def _similarity(self, left: int, right: int) -> float:
        """Return the Jaccard similarity if it meets the threshold, otherwise 0."""
        sizes = len(self.sets[left]), len(self.sets[right])
        overlap = len(
            np.intersect1d(self.sets[left], self.sets[right], assume_unique=True)
        )
        return (
            overlap / (sum(sizes) - overlap) if self._reaches(overlap, *sizes) else 0.0
        )

    def _reaches(
        self,
        overlap: np.ndarray | int,
        size: np.ndarray | int,
        other_size: np.ndarray | int,
    ) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )
