"""A suffix array over word ids, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from meterline.llm.batches import run_start_mask

# Terminates each text in an indexed sequence. Word ids start at 1.
END_OF_TEXT = 0
# Sentinel used in patterns for the end of a text or an out-of-vocabulary word.
NO_WORD = -1


class Matches(NamedTuple):
    """The first ``length`` words from each pattern position in ``starts`` occur at ``order[low:high]``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The suffix start positions of ``sequence``, sorted by at least the first ``depth`` words of each suffix."""

    def __init__(self, sequence: np.ndarray, depth: int):
        self.sequence = sequence
        self.order = _sort_suffixes(sequence, depth)

    def search(self, patterns: np.ndarray) -> Iterator[Matches]:
        """Yield matches of length 1, 2, 3 and so on for every suffix of ``patterns``, which must end in ``NO_WORD``.

        Each iteration narrows the previous ranges with two binary searches on the next word.
        """
        starts = np.flatnonzero(patterns != NO_WORD)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while True:
            next_words = patterns[starts + length]
            low = self._first_at_least(next_words, length, low, high)
            high = self._first_at_least(next_words + 1, length, low, high)
            if not (found := low < high).any():
                return
            starts = starts[found]
            low = low[found]
            high = high[found]
            length = length + 1
            yield Matches(length, starts, low, high)

    def _first_at_least(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self.sequence[self.order[middle] + offset] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass sorts only the tied suffixes, by the rank of their second half."""
    n = len(sequence)
    bits = max(1, int(sequence.max(initial=0)).bit_length())
    prefix_length = 63 // bits
    keys = np.zeros(n, np.int64)
    padded = np.pad(sequence, (0, prefix_length))
    for offset in range(prefix_length):
        keys = keys << bits | padded[offset : offset + n]
    order = np.arange(n)
    tied = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    while True:
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = order[tied][sort_indices]
        is_first = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(np.where(is_first, tied, 0)) + 1
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        if prefix_length >= depth or not len(tied):
            return order
        suffixes = order[tied]
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + prefix_length, n)]
        prefix_length *= 2
