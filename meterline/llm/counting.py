"""Count keys across a corpus and select a bounded set of frequent keys to broadcast.

Looking up frequent keys in a broadcast table and joining only the rest keeps hot keys out of the shuffle,
while the broadcast size stays bounded regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

MAX_BUFFERED_KEYS = 2**20


class CountCombiner:
    """Map-side combiner that sums counts, so a key is shuffled once per task rather than once per shard."""

    def __init__(self, max_keys: int = MAX_BUFFERED_KEYS):
        self._max_keys = max_keys
        self._parts: list[pa.Table] = []

    def add(self, keys: Iterable, counts: Iterable[int]) -> Iterator[pa.RecordBatch]:
        """Buffer the counts. On overflow, merge the buffer and flush it if it is still over three quarters full."""
        self._parts.append(pa.table({"key": keys, "n": counts}))
        if sum(map(len, self._parts)) > self._max_keys:
            self._merge()
            if 4 * len(self._parts[0]) > 3 * self._max_keys:
                yield from self.drain()

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Flush the buffer as record batches with columns ``key`` and ``n``."""
        if len(self._parts) > 1:
            self._merge()
        while self._parts:
            yield from self._parts.pop().to_batches(2**16)

    def _merge(self) -> None:
        sums = (
            pa.concat_tables(self._parts)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        self._parts = [pa.table({"key": sums["key"], "n": sums["n_sum"]})]


def most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Filter on the count ``n``, using the lowest power-of-two threshold that keeps at most ``max_rows`` rows."""
    bit_length = length(F.bin("n"))
    min_bits, n_rows = 64, 0
    for bits, n in sorted(counts.groupBy(bit_length).count().collect(), reverse=True):
        n_rows += n
        if n_rows > max_rows:
            break
        min_bits = bits
    return counts.filter(bit_length >= min_bits)
