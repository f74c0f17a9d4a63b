"""Skew-tolerant join, union and deduplication helpers."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from meterline.sources.workspace import materialize

# Maximum number of 64-bit words in a prefilter bitmap, regardless of the number of keys.
FILTER_WORDS = 2**20


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has at most one row per join key, using null-safe equality.

    The lookup may grow with the data, so there is no broadcast hint. Adaptive query execution broadcasts it if its
    runtime size is small, and otherwise splits skewed partitions across tasks. Skew handling requires both sides to
    come directly from a shuffle, which is not the case for an aggregate joined on its own grouping key. Null-safe
    join keys differ from the grouping key, so skew handling is always available here.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the union aligns several sources like a full outer join, but partially aggregates each before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys occur in ``wanted``, plus some false positives, without shuffling ``df``.

    The keys in ``wanted`` are hashed into a bounded-size bitmap (a single-hash Bloom filter), which is broadcast.
    Key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    return df.join(
        broadcast(_build_bitmap(wanted, key_hash)), _is_bit_set(key_hash), "left_semi"
    )


def deduplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove duplicate rows. The result equals ``df.distinct()`` for any choice of ``keys``.

    This scans ``df`` three times but shuffles far less if few keys repeat. Only the key hashes are counted. A row with
    a unique hash has no duplicate and needs no shuffle. Candidate duplicates are selected with a bitmap, as in
    :func:`prefilter_by_keys`, and compared on all columns.
    """
    key_hash = xxhash64(*keys)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("_hash")).count().filter(col("count") > 1)
    )
    bitmap = broadcast(materialize(_build_bitmap(duplicate_hashes, col("_hash"))))
    unique_rows, candidate_duplicates = (
        df.join(bitmap, _is_bit_set(key_hash), how)
        for how in ("left_anti", "left_semi")
    )
    return stack(unique_rows, candidate_duplicates.distinct())


def merge_aggregates(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per key in ``updates``, merging its new and ``existing`` rows with ``agg_exprs``."""
    grouped = stack(existing, updates.withColumn("_is_new", lit(True))).groupBy(*keys)
    return (
        grouped.agg(*agg_exprs, F.max("_is_new").alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _build_bitmap(df: DataFrame, key_hash: Column) -> DataFrame:
    word_index, bit_mask = _get_word_index_and_mask(key_hash)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))


def _is_bit_set(key_hash: Column) -> Column:
    word_index, bit_mask = _get_word_index_and_mask(key_hash)
    return (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)


def _get_word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    word_index = pmod(shiftright(key_hash, 6), FILTER_WORDS)
    return word_index, call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
