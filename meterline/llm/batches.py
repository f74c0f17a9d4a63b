"""Helpers for splitting a task's Arrow batches into size-bounded shards and converting between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHARD_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the segments defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return is_first


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below ``max_size``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // max_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SHARD_BYTES
) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def iter_shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into shards by applying :func:`slice_texts_by_bytes` to the ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def batches_to_tuples(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Convert Arrow batches to Python tuples, ``chunk_size`` rows at a time."""
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, chunk_size).columns
                )
            )


def tuples_to_batches(
    rows: Iterable[tuple], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """Convert Python tuples to Arrow batches, flushing whenever the estimated size reaches ``SHARD_BYTES``."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) if isinstance(value, (str, bytes)) else 64 for value in row
        )
        if size >= SHARD_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 2**16
) -> Iterator[pa.Table]:
    """Regroup batches sorted by the numeric column ``key`` so that all rows with the same key are in one table."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start and sum(map(len, buffer)) + last_group_start >= min_rows:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer, batch = [], batch[last_group_start:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
