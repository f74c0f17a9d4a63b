"""SentencePiece encoding and decoding of a corpus.

Each distinct word is segmented once by :mod:`meterline.llm.piece_lattice`. Token ids for frequent words are then
looked up in a size-bounded broadcast table, and the rest are resolved with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from meterline.llm.batches import (
    SHARD_BYTES,
    to_list_array,
    lengths_to_offsets,
    iter_shards,
    slices_by_size,
    sorted_distinct,
)
from meterline.llm.counting import CountCombiner, most_frequent
from meterline.llm.frames import limit_arrow_batch_size, materialize_as_parquet
from meterline.llm.piece_lattice import segment_words
from meterline.llm.piece_model import PieceBoundaryFinder, PieceModel, pretokenize
from meterline.llm.words import TokenizedTexts, as_bytes, concat_segments, hash_words
from meterline.operators.joins import join_lookup
from meterline.operators.partitioning import get_num_cores

BROADCAST_WORDS = 2**20
# A word's lattice must fit in one row. The few longer words fall back to SentencePiece, which gives the same ids.
LATTICE_BYTES = 256
WORDS_PER_TASK = 25_000

_TEXT_JOIN_KEY = ["doc_id", "text_hash"]


def encode_documents(
    docs: DataFrame, model: PieceModel, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Return each ``doc_id`` with the SentencePiece token ``ids`` of its full ``text``.

    ``round_trip`` is true if decoding the ids with :func:`decode_ids` would reproduce the text.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text produces no ids.
    Control piece names in the input are encoded as ordinary text. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    separable = model.separable_bytes()
    text = make_valid_utf8(coalesce("text", lit("")))
    texts = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    encoded_words = _encode_distinct_words(texts.select("text"), model, separable)
    frequent_table = (
        most_frequent(encoded_words, broadcast_words)
        .select(col("word").cast("binary"), "ids")
        .toArrow()
    )
    frequent = sc.broadcast(
        (
            pd.Index(hash_words(frequent_table["word"].combine_chunks())),
            frequent_table["ids"].combine_chunks(),
        )
    )

    rare_words = texts.mapInArrow(
        partial(_find_rare_words, separable, frequent),
        "doc_id bigint, text_hash bigint, word string",
    )
    lookup_entry = struct(col("word").cast("binary").alias("word"), "ids")
    rare_lookup = materialize_as_parquet(
        rare_words.join(encoded_words, "word")
        .groupBy(*_TEXT_JOIN_KEY)
        .agg(collect_set(lookup_entry).alias("rare"))
    )
    compressed = texts.mapInArrow(
        _compress_texts, "doc_id bigint, text_hash bigint, text binary, n_bytes bigint"
    )
    assemble_ids = partial(
        _assemble_token_ids,
        sc.broadcast((model.definition, model.spellings())),
        separable,
        frequent,
    )
    # A broadcast join would run both Python steps in one task, doubling the Python workers each executor keeps alive.
    joined = join_lookup(compressed, rare_lookup.hint("merge"), _TEXT_JOIN_KEY)
    return joined.mapInArrow(
        assemble_ids, "doc_id bigint, ids array<int>, round_trip boolean"
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ``ids`` to text. A null array decodes to an empty string.

    This reverses the encoding, except that U+2581, SentencePiece's whitespace marker, decodes to a space. Null, control
    and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    id_to_bytes = model.spellings()

    def decode_batch(rows: pa.Array) -> pa.Array:
        row_slices = slices_by_size(
            pc.list_value_length(rows).fill_null(0).to_numpy(), SHARD_BYTES // 4
        )
        texts = (
            text
            for row_slice in row_slices
            for text in _decode_rows(rows[row_slice], id_to_bytes)
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return arrow_udf(decode_batch, "string")(ids)


def _decode_rows(rows: pa.Array, id_to_bytes: pa.Array) -> list[bytes]:
    ids = rows.flatten().fill_null(-1).to_numpy()
    lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
    piece_bytes = id_to_bytes.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_bytes)))
    )
    return [
        text.removeprefix(b" ")
        for text in concat_segments(
            piece_bytes, lengths_to_offsets(lengths)
        ).to_pylist()
    ]


def _encode_distinct_words(
    texts: DataFrame, model: PieceModel, separable: np.ndarray
) -> DataFrame:
    """Return each distinct ``word`` of at most ``LATTICE_BYTES`` bytes with its count ``n`` and token ``ids``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combiner = CountCombiner()
        for shard in iter_shards(batches):
            words = pretokenize(shard["text"], separable)
            fits_lattice = _fits_lattice(words)
            yield from combiner.add(
                words.vocabulary.filter(fits_lattice).cast(pa.string()),
                np.bincount(words.ids)[fits_lattice],
            )
        yield from combiner.drain()

    def find_boundaries(words: pa.Array) -> pa.Array:
        return boundary_finder.of(words)

    spark, pieces = texts.sparkSession, model.table()
    boundary_finder = PieceBoundaryFinder(pieces)
    partial_counts = texts.mapInArrow(
        count_words, "key string, n bigint"
    ).withColumnRenamed("key", "word")
    counts = materialize_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    n_partitions = max(get_num_cores(spark), math.ceil(counts.count() / WORDS_PER_TASK))
    # Repartition after the UDF: Spark loses the partitioning across a Python step and would shuffle the lattices.
    with_boundaries = counts.withColumn(
        "places", arrow_udf(find_boundaries, "array<int>")("word")
    ).repartition(n_partitions, "word")
    return materialize_as_parquet(
        segment_words(
            with_boundaries,
            spark.createDataFrame(pieces),
            max(map(len, model.ids)),
            model.first_byte_id,
        )
    )


def _fits_lattice(words: TokenizedTexts) -> np.ndarray:
    return pc.binary_length(words.vocabulary).to_numpy() <= LATTICE_BYTES


def _find_rare_words(
    separable: np.ndarray, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct words that fit a lattice but are missing from the broadcast table."""
    for shard in iter_shards(batches):
        words = pretokenize(shard["text"], separable)
        is_rare = (frequent.value[0].get_indexer(words.hashes()) < 0) & _fits_lattice(
            words
        )
        positions = np.flatnonzero(is_rare[words.ids])
        rows, word_ids = np.divmod(
            sorted_distinct(words.text_at(positions) << 32 | words.ids[positions]),
            2**32,
        )
        yield shard.select(_TEXT_JOIN_KEY).take(rows).append_column(
            "word", words.vocabulary.take(word_ids).cast(pa.string())
        )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, which are the only large shuffle. Zstandard shrinks them far more than the shuffle codec."""
    compressor = zstandard.ZstdCompressor()
    for shard in iter_shards(batches):
        texts = as_bytes(shard["text"])
        compressed = shard.select(_TEXT_JOIN_KEY).append_column(
            "text", pa.array(map(compressor.compress, texts), pa.binary())
        )
        yield compressed.append_column("n_bytes", pa.array(map(len, texts), pa.int64()))


def _assemble_token_ids(
    vocabulary: Broadcast,
    separable: np.ndarray,
    frequent: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    definition, id_to_bytes = vocabulary.value
    model = PieceModel(definition)
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for row_slice in slices_by_size(batch["n_bytes"].to_numpy(), SHARD_BYTES):
            shard = batch[row_slice]
            texts = pa.array(
                map(decompressor.decompress, as_bytes(shard["text"])), pa.binary()
            )
            words = pretokenize(texts, separable)
            ids_per_word = _vocabulary_ids(
                words, frequent.value, shard["rare"].flatten(), model
            ).take(words.ids)
            ids = to_list_array(
                ids_per_word.values, ids_per_word.offsets.to_numpy()[words.offsets]
            )
            round_trip = pc.equal(
                pa.array(_decode_rows(ids, id_to_bytes), pa.binary()), texts
            )
            yield pa.record_batch(
                {"doc_id": shard["doc_id"], "ids": ids, "round_trip": round_trip}
            )


def _vocabulary_ids(
    words: TokenizedTexts,
    frequent: tuple[pd.Index, pa.Array],
    rare_lookup: pa.Array,
    model: PieceModel,
) -> pa.Array:
    """Resolve token ids for a shard's distinct words from the broadcast table, rare-word lookup or SentencePiece."""
    frequent_rows = frequent[0].get_indexer(words.hashes())
    fits_lattice = _fits_lattice(words)
    source = np.select([~fits_lattice, frequent_rows < 0], [2, 1], 0)
    rare_rows = pc.index_in(
        words.vocabulary.filter(source == 1),
        rare_lookup.field("word").cast(pa.large_binary()),
    )
    fallback_ids = [
        model.encode_word(word.decode())
        for word in words.vocabulary.filter(source == 2).to_pylist()
    ]
    ids_type = pa.list_(pa.int32())
    parts = [
        frequent[1].take(frequent_rows[source == 0]),
        rare_lookup.field("ids").take(rare_rows),
        pa.array(fallback_ids, ids_type),
    ]
    ids_by_source = pa.concat_arrays([part.cast(ids_type) for part in parts])
    return ids_by_source.take(np.argsort(np.argsort(source, kind="stable")))
