"""Detect benchmark text in a training corpus using suffix arrays, and remove contaminated documents.

Each task splits its documents into shards, builds a suffix array over each shard's words and binary-searches it for
every suffix of every benchmark item. The corpus is never shuffled. The benchmark is broadcast in size-limited blocks,
and each block requires one pass over the corpus.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. Null text has no words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_sort,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from meterline.llm.batches import (
    to_list_array,
    segment_indices,
    iter_shards,
    sorted_distinct,
    run_start_mask,
)
from meterline.llm.frames import text_bytes
from meterline.llm.suffix_array import END_OF_TEXT, NO_WORD, Matches, SuffixArray
from meterline.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words
from meterline.sources.workspace import broadcast_if_small

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 8 * 2**20
SHARD_BYTES = 4 * 2**20

_HITS_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, "
    "item_ids array<string>, longest_match struct<n_words: bigint, start: bigint, item_id: string, item_start: bigint>"
)
_MATCHES_SCHEMA = (
    "item_id string, item_start bigint, n_words bigint, doc_id bigint, start bigint"
)


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure the overlap of each document (``doc_id``, ``text``) with the ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Positions are zero-based
    word offsets.

    * ``n_hit``: how many of the document's ``n_words`` are covered by a matching window.
    * ``item_ids``: the items with a matching window, sorted as strings. Items with a null id match but aren't listed.
    * ``longest_match``: the longest verbatim passage containing a window (the first on ties), or null.
    * ``contaminated``: true if there are hits and they cover at least ``min_hit_percent`` of the words.

    Results are deduplicated on id and text, and ``text_hash`` distinguishes rows that share only an id.
    Null ids are treated like any other id. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), text_bytes()
    )
    hits = _search_corpus(
        texts, benchmark, partial(_summarize_hits, window), _HITS_SCHEMA, block_bytes
    )
    match = col("longest_match")
    merged = hits.groupBy("doc_id", "text_hash", "n_words").agg(
        _count_covered_positions(flatten(collect_set("spans"))).alias("n_hit"),
        array_sort(
            array_distinct(array_compact(flatten(collect_set("item_ids"))))
        ).alias("item_ids"),
        min_by(match, when(match.isNotNull(), struct(-match.n_words, match))).alias(
            "longest_match"
        ),
    )
    n_hit = col("n_hit")
    return merged.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the documents flagged by :func:`measure_contamination`, preserving all columns and unflagged duplicates."""
    report = measure_contamination(docs, benchmark, window, min_hit_percent)
    flagged = broadcast_if_small(
        report.filter("contaminated").select("doc_id", "text_hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(flagged["doc_id"]) & (
        xxhash64(docs["text"]) == flagged["text_hash"]
    )
    return docs.join(flagged, join_condition, "left_anti")


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each suffix of each benchmark item, find its longest prefix that occurs verbatim in the corpus.

    ``item_id`` and ``item_start`` identify the suffix, ``n_words`` is the match length, and (``doc_id``, ``start``) is
    the smallest matching location. Matches shorter than ``min_words`` are omitted. Items sharing an id count as one.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes())
    matches = _search_corpus(
        texts,
        benchmark,
        partial(_summarize_longest_matches, min_words),
        _MATCHES_SCHEMA,
        block_bytes,
    )
    best = F.min(
        struct((-col("n_words")).alias("shortness"), "n_words", "doc_id", "start")
    ).alias("best")
    per_suffix = matches.groupBy("item_id", "item_start").agg(best)
    return per_suffix.select(
        "item_id", "item_start", "best.n_words", "best.doc_id", "best.start"
    )


class _WordSequence:
    """The concatenated words of a batch of texts, with a separator position after each text."""

    def __init__(self, batch: pa.RecordBatch):
        self.rows = batch
        self.words: TokenizedTexts = split_words(batch["text"], NON_ALPHANUMERIC)
        self.offsets = self.words.offsets + np.arange(len(batch) + 1)

    def numbered(self, id_map: np.ndarray, separator: int) -> np.ndarray:
        return np.insert(id_map[self.words.ids], self.words.offsets[1:], separator)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index of each position and its word offset within that row."""
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        return rows, positions - self.offsets[rows]


ShardSummarizer = Callable[[pa.RecordBatch, _WordSequence], pa.RecordBatch]


def _search_corpus(
    texts: DataFrame,
    benchmark: DataFrame,
    summarize: ShardSummarizer,
    schema: str,
    block_bytes: int,
) -> DataFrame:
    def search_shards(
        block: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        items = _WordSequence(block.value)
        return (summarize(shard, items) for shard in iter_shards(batches, SHARD_BYTES))

    blocks = map(
        texts.sparkSession.sparkContext.broadcast,
        _partition_benchmark(benchmark, block_bytes),
    )
    return reduce(
        DataFrame.union,
        (texts.mapInArrow(partial(search_shards, block), schema) for block in blocks),
    )


def _partition_benchmark(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the distinct items into blocks of up to roughly ``block_bytes``, each sorted by item id."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes())
    total_bytes = items.agg(F.sum(F.length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(n_blocks):
        block = (
            items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block_index)
            .distinct()
            .toArrow()
        )
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        yield pa.record_batch(
            [column.combine_chunks() for column in block.columns], block.column_names
        )


def _match_suffixes(
    docs: _WordSequence, items: _WordSequence
) -> tuple[np.ndarray, Iterator[Matches]]:
    """Return a shard's suffix array and its matches against the benchmark items' suffixes."""
    vocabulary = docs.words.vocabulary
    sequence = docs.numbered(np.arange(1, len(vocabulary) + 1), END_OF_TEXT)
    index = SuffixArray(sequence, depth=items.words.n_words.max(initial=1))
    id_map = (
        pc.add(pc.index_in(items.words.vocabulary, vocabulary), 1)
        .fill_null(NO_WORD)
        .to_numpy()
    )
    return index.order, index.search(items.numbered(id_map, NO_WORD))


def _summarize_hits(
    window: int, shard: pa.RecordBatch, items: _WordSequence
) -> pa.RecordBatch:
    docs = _WordSequence(shard)
    order, all_matches = _match_suffixes(docs, items)
    item_indices = np.repeat(np.arange(len(items.rows)), items.words.n_words + 1)
    window_sizes = np.minimum(items.words.n_words, window)[item_indices]
    # Per shard position: the length and benchmark position of the longest match starting there that contains a window.
    lengths = np.zeros(len(order), np.int64)
    item_positions = np.zeros(len(order), np.int64)
    pairs = [np.empty(0, np.int64)]
    for length, starts, low, high in all_matches:
        if not (covers_window := window_sizes[starts] <= length).any():
            continue
        starts = starts[covers_window]
        low = low[covers_window]
        high = high[covers_window]
        # Suffixes with the same prefix share a suffix array range, so deduplicate to scan each range only once.
        _, first, inverse = np.unique(low, return_index=True, return_inverse=True)
        sizes = (high - low)[first]
        positions = order[segment_indices(low[first], sizes)]
        range_ids = np.repeat(np.arange(len(first)), sizes)
        lengths[positions], item_positions[positions] = length, starts[first][range_ids]
        if (is_window := window_sizes[starts] == length).any():
            pairs.append(
                _matching_row_pairs(
                    range_ids,
                    docs.locate(positions)[0],
                    inverse[is_window],
                    item_indices[starts[is_window]],
                )
            )
    doc_rows, item_rows = np.divmod(sorted_distinct(np.concatenate(pairs)), 2**32)
    columns = {
        "doc_id": shard["doc_id"],
        "text_hash": shard["text_hash"],
        "n_words": docs.words.n_words,
        "spans": _maximal_spans(docs, lengths),
        "item_ids": to_list_array(
            items.rows["item_id"].take(item_rows),
            np.searchsorted(doc_rows, np.arange(len(shard) + 1)),
        ),
        "longest_match": _longest_match_per_document(
            docs, items, lengths, item_positions
        ),
    }
    return pa.record_batch(columns)


def _matching_row_pairs(
    doc_ranges: np.ndarray, docs: np.ndarray, item_ranges: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Join document and item rows on range id, returning each distinct pair packed into one integer."""
    doc_ranges, docs = np.divmod(sorted_distinct(doc_ranges << 32 | docs), 2**32)
    item_ranges, items = np.divmod(sorted_distinct(item_ranges << 32 | items), 2**32)
    starts, ends = (
        np.searchsorted(doc_ranges, item_ranges, side) for side in ("left", "right")
    )
    return sorted_distinct(
        docs[segment_indices(starts, ends - starts)] << 32
        | np.repeat(items, ends - starts)
    )


def _maximal_spans(docs: _WordSequence, lengths: np.ndarray) -> pa.Array:
    """Return each document's match spans, excluding those contained in an earlier span."""
    positions = np.flatnonzero(lengths)
    positions = positions[
        run_start_mask(np.maximum.accumulate(positions + lengths[positions]))
    ]
    starts = docs.locate(positions)[1]
    spans = pa.StructArray.from_arrays(
        [starts, starts + lengths[positions]], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(positions, docs.offsets))


def _longest_match_per_document(
    docs: _WordSequence,
    items: _WordSequence,
    lengths: np.ndarray,
    item_positions: np.ndarray,
) -> pa.Array:
    positions = np.flatnonzero(lengths)
    rows, starts = docs.locate(positions)
    best = np.lexsort((-lengths[positions], rows))[run_start_mask(rows)]
    item_rows, item_starts = items.locate(item_positions[positions[best]])
    fields = [
        lengths[positions[best]],
        starts[best],
        items.rows["item_id"].take(item_rows),
        item_starts,
    ]
    matches = pa.StructArray.from_arrays(
        fields, ["n_words", "start", "item_id", "item_start"]
    )
    return matches.take(
        pc.index_in(pa.array(np.arange(len(docs.rows))), pa.array(rows[best]))
    )


def _summarize_longest_matches(
    min_words: int, shard: pa.RecordBatch, items: _WordSequence
) -> pa.RecordBatch:
    docs = _WordSequence(
        shard.take(pc.array_sort_indices(shard["doc_id"], null_placement="at_start"))
    )
    order, all_matches = _match_suffixes(docs, items)
    lengths = np.zeros(items.offsets[-1], np.int64)
    ranges = np.zeros((items.offsets[-1], 2), np.int64)
    for length, starts, low, high in all_matches:
        lengths[starts], ranges[starts, 0], ranges[starts, 1] = length, low, high
    suffixes = np.flatnonzero(lengths >= max(1, min_words))
    suffixes = suffixes[np.argsort(ranges[suffixes, 0])]
    doc_rows, starts = docs.locate(
        np.minimum.reduceat(np.append(order, 0), ranges[suffixes].ravel())[::2]
    )
    item_rows, item_starts = items.locate(suffixes)
    columns = {
        "item_id": items.rows["item_id"].take(item_rows),
        "item_start": item_starts,
        "n_words": lengths[suffixes],
        "doc_id": docs.rows["doc_id"].take(doc_rows),
        "start": starts,
    }
    return pa.record_batch(columns)


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions in the union of ``spans``."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end)
        return struct(
            (acc.size + end - greatest(acc.end, span.start)).alias("size"),
            end.alias("end"),
        )

    zero = lit(0).cast("bigint")
    return aggregate(
        sort_array(spans), struct(zero.alias("size"), zero.alias("end")), merge_span
    ).size
