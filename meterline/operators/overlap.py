"""Exact nearest-neighbor search over each account's sets of hours, without materializing all pairs."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, struct, zeroifnull

from meterline.operators.joins import stack
from meterline.operators.ordered import add_running_totals
from meterline.sources.workspace import materialize

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SETS_PER_TILE = 1024

_SET_KEY = ("account", "entity_id")
_TILE_KEY = ("account", "tile")
_BEST_MATCH_SCHEMA = "account string, entity_id bigint, partner_id bigint, shared_hours int, overlap double"


def find_most_similar_sets(
    sets: DataFrame, sets_per_tile: int = SETS_PER_TILE
) -> DataFrame:
    """Find each set's best match in its account, returning ``partner_id``, ``shared_hours`` and Jaccard ``overlap``.

    ``sets`` has ``account``, ``entity_id``, ``n_hours`` and an ``hours`` bitmap. Ties go to the lowest id, and sets
    that overlap no other set are omitted.

    Each account's sets are split into tiles by size, and each set is first matched within its own tile. Jaccard
    similarity is bounded by the ratio of the set sizes, so the second pass prunes tiles that can't equal that match.
    """
    ranked = add_running_totals(
        sets, ["account"], ["n_hours", "entity_id"], {"place": lit(1)}
    )
    tile_id = ceil(col("place") / sets_per_tile)
    tiled = materialize(
        ranked.select(*_SET_KEY, "n_hours", "hours", tile_id.alias("tile"))
    )
    with_source_tile = tiled.withColumn("home", col("tile"))
    same_tile_matches = materialize(
        _find_best_matches_per_tile(with_source_tile, with_source_tile)
    )

    size_bounds = tiled.groupBy(*_TILE_KEY).agg(
        F.min("n_hours").alias("fewest"), F.max("n_hours").alias("most")
    )
    similarity_bound = least(
        col("n_hours") / col("fewest"), col("most") / col("n_hours")
    )
    scored_sets = with_source_tile.drop("tile").join(
        same_tile_matches.select(*_SET_KEY, "overlap"), list(_SET_KEY), "left"
    )
    queries = (
        scored_sets.join(size_bounds, "account")
        .filter("tile != home")
        .filter(similarity_bound >= zeroifnull("overlap"))
    )
    candidates = tiled.join(
        queries.select(*_TILE_KEY, "home").distinct(), list(_TILE_KEY)
    )

    best_match = F.min(
        struct(
            (-col("overlap")).alias("order"), "partner_id", "shared_hours", "overlap"
        )
    ).alias("best")
    return (
        stack(same_tile_matches, _find_best_matches_per_tile(queries, candidates))
        .groupBy(*_SET_KEY)
        .agg(best_match)
        .select(*_SET_KEY, "best.*")
        .drop("order")
    )


def _find_best_matches_per_tile(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each query set's best candidate per ``tile`` and ``home``. A group holds at most two tiles of sets."""
    columns = (*_TILE_KEY, "home", "entity_id", "hours")
    tagged_inputs = (
        df.select(*columns, lit(is_candidate).alias("is_host"))
        for df, is_candidate in ((queries, 0), (candidates, 1))
    )
    return (
        stack(*tagged_inputs)
        .groupBy(*_TILE_KEY, "home")
        .applyInArrow(_compute_best_matches, _BEST_MATCH_SCHEMA)
    )


def _compute_best_matches(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("entity_id")
    ids = rows["entity_id"].to_numpy()
    is_candidate = rows["is_host"].to_numpy() == 1
    bitmaps = np.frombuffer(b"".join(rows["hours"].to_pylist()), np.uint8).reshape(
        len(rows), -1
    )
    hours = np.unpackbits(bitmaps, axis=1).astype(np.float32)
    queries = hours[~is_candidate]
    candidates = hours[is_candidate]
    intersection = np.where(
        ids[~is_candidate, None] == ids[is_candidate], 0, queries @ candidates.T
    ).astype(np.float64)
    similarity = intersection / (
        queries.sum(axis=1)[:, None] + candidates.sum(axis=1) - intersection
    )
    matched_query_idx = np.flatnonzero(similarity.max(axis=1))
    best_candidate_idx = similarity[matched_query_idx].argmax(axis=1)
    columns = {
        "account": rows["account"][: len(matched_query_idx)],
        "entity_id": ids[~is_candidate][matched_query_idx],
        "partner_id": ids[is_candidate][best_candidate_idx],
        "shared_hours": intersection[matched_query_idx, best_candidate_idx].astype(
            np.int32
        ),
        "overlap": similarity[matched_query_idx, best_candidate_idx],
    }
    return pa.table(columns)
