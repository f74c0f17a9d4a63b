"""Score documents with a context-tree weighting (CTW) model of the corpus and a unigram baseline.

The first pass counts the words and byte contexts of all training documents. Subtrees are then weighted in parallel,
producing a probability table for every observed byte and context. The second pass sums the log probabilities per
document: frequent keys are looked up in a size-bounded broadcast table, and the rest are resolved with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    shiftright,
    when,
)

from meterline.llm import context_tree
from meterline.llm.batches import (
    to_list_array,
    iter_shards,
    segment_sums,
    rebatch_by_key,
)
from meterline.llm.counting import CountCombiner, most_frequent
from meterline.llm.frames import limit_arrow_batch_size, staged, text_bytes
from meterline.llm.words import as_bytes, split_words
from meterline.operators.partitioning import repartition_by_keys

CONTEXT_BYTES = 4
BROADCAST_KEYS = 2**20
# Additive smoothing constant for token counts in the unigram baseline.
PSEUDO_COUNT = 0.1
# Each input byte expands to several 64-bit values, so shards are smaller here than in other operators.
SHARD_BYTES = 2**19


def score_documents(
    docs: DataFrame,
    is_training: Column,
    depth: int = CONTEXT_BYTES,
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) where ``is_training`` is true, then score all rows.

    Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end-of-text token. The model
    predicts each byte of the space-joined words, and the end-of-text token, from the preceding ``depth`` bytes.

    * ``score`` is the model's log10 probability of the text, and ``bits_per_byte`` is its code length per symbol.
    * ``base_score`` is the log10 probability of its ``n_tokens`` under a smoothed unigram model. ``n_known`` of them
      occur among the ``train_tokens``. Words are identified by 64-bit hashes.

    Returns one row per input row, including duplicates and rows with a null id. Null text is treated as empty and has
    only the end-of-text token. With no training rows, every byte costs 8 bits. Other columns are ignored.
    """
    if not context_tree.SPLIT_DEPTH <= depth <= 6:
        raise ValueError("depth must be from 2 to 6")
    limit_arrow_batch_size(docs.sparkSession)
    training_flag = coalesce(is_training, lit(False)).alias("is_training")
    texts = docs.select(col("doc_id").cast("bigint"), training_flag, text_bytes())
    partial_counts = texts.mapInArrow(
        partial(_count_training_features, depth),
        "key bigint, n bigint, is_word boolean",
    )
    counts = staged(partial_counts.groupBy("is_word", "key").agg(F.sum("n").alias("n")))

    n_end_tokens = texts.where("is_training").count()
    n_words, n_distinct = counts.where("is_word").agg(F.sum("n"), count("*")).first()
    n_tokens = (n_words or 0) + n_end_tokens
    log_total = math.log10(
        n_tokens + PSEUDO_COUNT * (n_distinct + (n_end_tokens > 0) + 1)
    )
    words = counts.where("is_word").withColumn("value", log10(col("n") + PSEUDO_COUNT))
    ngrams = staged(
        _add_log_probabilities(counts.where("NOT is_word"), depth)
    ).withColumn("is_word", lit(False))

    doc_sums = _sum_per_document(texts, words, ngrams, depth, broadcast_keys)
    oov_score = (col("n_words") - col("n_known")) * math.log10(PSEUDO_COUNT)
    unnormalized_score = (
        col("of_words") + oov_score + math.log10(n_end_tokens + PSEUDO_COUNT)
    )
    return doc_sums.select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        lit(n_tokens).cast("bigint").alias("train_tokens"),
        (unnormalized_score - (col("n_words") + 1) * log_total).alias("base_score"),
        col("of_grams").alias("score"),
        (-col("of_grams") / math.log10(2) / col("n_grams")).alias("bits_per_byte"),
    )


def _extract_normalized_ngrams(
    texts: pa.Array, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    return context_tree.extract_ngrams(
        [b" ".join(text.lower().split()) for text in as_bytes(texts)], depth
    )


def _count_training_features(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial word and n-gram training counts. Held-out n-grams count as 0 so they still get a probability."""

    def add_is_word_column(
        is_word: bool, count_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("is_word", pa.repeat(is_word, len(batch)))
            for batch in count_batches
        )

    word_combiner = CountCombiner()
    ngram_combiner = CountCombiner()
    for shard in iter_shards(batches, SHARD_BYTES):
        is_training = shard["is_training"].to_numpy(zero_copy_only=False)
        words = split_words(shard["text"].filter(is_training))
        yield from add_is_word_column(
            True,
            word_combiner.add(words.hashes().view(np.int64), np.bincount(words.ids)),
        )
        for weight in (0, 1):
            ngrams, counts = np.unique(
                _extract_normalized_ngrams(
                    shard["text"].filter(is_training == weight), depth
                )[0],
                return_counts=True,
            )
            yield from add_is_word_column(
                False, ngram_combiner.add(ngrams, counts * weight)
            )
    yield from add_is_word_column(True, word_combiner.drain())
    yield from add_is_word_column(False, ngram_combiner.drain())


def _add_log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Add each n-gram's log10 probability as ``value``. A subtree has at most 256 ** (depth - 1) n-grams."""

    def iter_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (batch["key"].to_numpy(), batch["n"].to_numpy())
            for batch in rebatch_by_key(batches, "subtree")
        )

    def aggregate_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ngrams, ngram_counts in iter_subtrees(batches):
            sums = zip(*context_tree.subtree_sums(ngrams, ngram_counts, depth))
            yield pa.record_batch(
                [np.concatenate(column) for column in sums],
                ["key", "zeros", "ones", "below"],
            )

    def score_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams, ngram_counts in iter_subtrees(batches):
            log_probs = context_tree.log10_probabilities(
                ngrams, ngram_counts, depth, top_levels.value
            )
            yield pa.record_batch(
                {"key": ngrams, "n": ngram_counts, "value": log_probs}
            )

    subtree = (
        shiftright("key", 8 * (depth - context_tree.SPLIT_DEPTH))
        % 256**context_tree.SPLIT_DEPTH
    )
    sorted_counts = repartition_by_keys(
        counts.select("key", "n", subtree.alias("subtree")), "subtree"
    ).sortWithinPartitions("subtree")
    partial_sums = sorted_counts.mapInArrow(
        aggregate_subtrees, "key bigint, zeros bigint, ones bigint, below double"
    )
    sums = partial_sums.groupBy("key").sum("zeros", "ones", "below").toArrow()
    keys, zeros, ones, child_log_probs = (column.to_numpy() for column in sums.columns)
    top_levels = counts.sparkSession.sparkContext.broadcast(
        context_tree.compute_top_levels(
            keys, np.column_stack([zeros, ones]), child_log_probs
        )
    )
    return sorted_counts.mapInArrow(score_ngrams, "key bigint, n bigint, value double")


def _sum_per_document(
    texts: DataFrame, words: DataFrame, ngrams: DataFrame, depth: int, max_keys: int
) -> DataFrame:
    """Sum ``value`` over each document's words and n-grams, and count its in-vocabulary words."""

    def broadcast_frequent(df: DataFrame) -> Broadcast:
        frequent = most_frequent(df, max_keys).select("key", "value").toArrow()
        lookup = pd.Index(frequent["key"].to_numpy()), np.append(
            frequent["value"].to_numpy(), 0.0
        )
        return texts.sparkSession.sparkContext.broadcast(lookup)

    schema = (
        "doc_id bigint, is_training boolean, n_words bigint, n_grams bigint, n_known bigint, "
        "of_words double, of_grams double, rare_words array<bigint>, rare_grams array<bigint>"
    )
    frequent_sums = texts.mapInArrow(
        partial(
            _sum_frequent, broadcast_frequent(words), broadcast_frequent(ngrams), depth
        ),
        schema,
    )
    indexed_sums = staged(
        frequent_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_words = indexed_sums.select(
        "row", lit(True).alias("is_word"), explode("rare_words").alias("key")
    )
    rare_ngrams = indexed_sums.select(
        "row", lit(False).alias("is_word"), explode("rare_grams").alias("key")
    )
    rare_matches = rare_words.union(rare_ngrams).join(
        words.unionByName(ngrams), ["key", "is_word"]
    )
    is_word = col("is_word")
    aggregations = {
        "n_known": count_if(is_word),
        "of_words": F.sum(when(is_word, col("value"))),
        "of_grams": F.sum(when(~is_word, col("value"))),
    }
    rare_sums = rare_matches.groupBy("row").agg(
        *(expr.alias(f"more_{name}") for name, expr in aggregations.items())
    )
    totals = {
        name: col(name) + coalesce(f"more_{name}", lit(0)) for name in aggregations
    }
    return indexed_sums.join(rare_sums, "row", "left").withColumns(totals)


def _sum_frequent(
    frequent_words: Broadcast,
    frequent_grams: Broadcast,
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (word_index, word_values), (ngram_index, ngram_values) = (
        frequent_words.value,
        frequent_grams.value,
    )
    for shard in iter_shards(batches, SHARD_BYTES):
        words = split_words(shard["text"])
        hashes = words.hashes().view(np.int64)
        ngrams, ngram_offsets = _extract_normalized_ngrams(shard["text"], depth)
        word_rows = word_index.get_indexer(hashes)[words.ids]
        ngram_rows = ngram_index.get_indexer(ngrams)
        rare_word_positions = np.flatnonzero(word_rows < 0)
        rare_ngram_positions = np.flatnonzero(ngram_rows < 0)
        columns = {
            "doc_id": shard["doc_id"],
            "is_training": shard["is_training"],
            "n_words": words.n_words,
            "n_grams": np.diff(ngram_offsets),
            "n_known": segment_sums(word_rows >= 0, words.offsets),
            "of_words": segment_sums(word_values[word_rows], words.offsets),
            "of_grams": segment_sums(ngram_values[ngram_rows], ngram_offsets),
            "rare_words": to_list_array(
                hashes[words.ids[rare_word_positions]],
                np.searchsorted(rare_word_positions, words.offsets),
            ),
            "rare_grams": to_list_array(
                ngrams[rare_ngram_positions],
                np.searchsorted(rare_ngram_positions, ngram_offsets),
            ),
        }
        yield pa.record_batch(columns)
