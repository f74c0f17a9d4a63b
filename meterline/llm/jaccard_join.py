"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join runs on R-trees of count vectors (:mod:`meterline.llm.count_tree`), one per size-bounded tile. This module
assigns documents that must be compared to the same tile:

1. Documents with identical shingle sets are deduplicated, with the lowest id as their representative.
2. Documents that share a signature (:mod:`meterline.llm.shingles`) form a block, and blocks that share a pivot
   document form a cell. Every similar pair occurs in at least one cell, and most documents are in none.
3. A cell that is too large for one tile is hash-partitioned into tiles twice, with independent seeds. This connects a
   large cluster of near-duplicates in linear time.
4. Documents still outside the largest component of such a cell are compared with the rest of the cell, tile by tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from meterline.llm.batches import to_list_array, iter_shards
from meterline.llm.components import connected_components, with_component
from meterline.llm.count_tree import CountTree
from meterline.llm.frames import limit_arrow_batch_size, map_rows, staged, text_bytes
from meterline.llm.shingles import shingle_sets, compute_set_signatures
from meterline.operators.joins import join_lookup
from meterline.operators.partitioning import repartition_by_keys
from meterline.sources.workspace import broadcast_if_small

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Average tile size, in shingles. Each document adds a fixed overhead, which also bounds the documents per tile.
TILE_WEIGHT = 2**19
DOCUMENT_WEIGHT = 256
# Number of hash buckets in the shingle frequency sketch used to detect boilerplate. Affects speed, never the result.
N_SKETCH_BUCKETS = 2**20

_SKETCH_SLICES = 64
_TASKS_PER_SUM = 256
_LINKS_SCHEMA = "node bigint, root bigint"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains the 64-bit hashes of its
    distinct sequences of ``shingle_words`` words; a shorter text forms a single shingle. Two documents are connected
    if their sets have a Jaccard similarity of at least ``threshold``, checked using integer arithmetic.

    A text that is null or has no words matches nothing. Rows with the same id belong to the same component, and a row
    with a null id has a null ``component_id``. Other columns are ignored.
    """
    corpus = _prepare_corpus(docs, shingle_words, threshold, tile_weight)
    initial_edges = corpus.join_tiles(
        _initial_tiles(corpus.members), _spanning_links, _LINKS_SCHEMA
    )
    components = connected_components(corpus.copies.union(initial_edges))
    remaining_tiles = staged(_remaining_tiles(corpus.members, components, tile_weight))
    if not remaining_tiles.isEmpty():
        remaining_edges = corpus.join_tiles(
            remaining_tiles, _spanning_links, _LINKS_SCHEMA
        )
        components = connected_components(components.union(remaining_edges))
    return with_component(corpus.sizes, components, "component_id")


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return similar document pairs as ``doc_id``, the lower ``other_id``, and their ``jaccard`` similarity.

    These are the edges behind :func:`cluster_near_duplicates`. Documents with identical shingle sets are each paired
    with their representative (the lowest id), and only representatives are paired across sets. Every similar pair of
    distinct sets is listed once, so clustering is far cheaper for large groups of near-duplicates.
    """
    corpus = _prepare_corpus(docs, shingle_words, threshold, tile_weight)
    n_tiles = col("n_tiles")
    doc_slice = _hash_bucket(n_tiles, lit(0))
    replicated = corpus.members.withColumn(
        "other", explode(sequence(lit(0), n_tiles - 1))
    )
    # When a tile combines two slices of a cell, label by slice to avoid comparing pairs within a slice again.
    label = when(doc_slice == col("other"), col("doc_id")).otherwise(doc_slice)
    tiles = replicated.select(
        _slice_pair_key(doc_slice, col("other")), "doc_id", label.alias("label")
    )
    pairs = corpus.join_tiles(
        tiles, _all_links, "doc_id bigint, other_id bigint, jaccard double"
    )
    return (
        pairs.union(corpus.copies.withColumn("jaccard", lit(1.0)))
        .filter("doc_id != other_id")
        .distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the lowest id in each cluster from :func:`cluster_near_duplicates`.

    If several rows share that id, the one whose text sorts first is kept. All columns and null-id rows are preserved.
    """
    clusters = (
        cluster_near_duplicates(docs, shingle_words, threshold)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = staged(
        clusters.filter("doc_id != component_id OR (doc_id IS NOT NULL AND count > 1)")
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs.select(docs["*"])
    grouped_docs = docs.join(repeated_ids, "doc_id", "left_semi").groupBy("doc_id")
    deduplicated = grouped_docs.agg(
        min_by(struct(docs["*"]), struct("text")).alias("kept")
    ).select("kept.*")
    return deduplicated.unionByName(unique_docs)


class _Corpus(NamedTuple):
    """Join inputs: per-row shingle counts, each document's representative, and cell members with their shingle sets."""

    sizes: DataFrame
    copies: DataFrame
    members: DataFrame
    sets: DataFrame
    threshold: Fraction

    def join_tiles(
        self, tiles: DataFrame, search_fn: Callable[..., Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Call ``search_fn`` with the count tree, document ids and labels of each ``tile``."""
        threshold = self.threshold

        def join_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, members in groupby(rows, itemgetter(0)):
                _, doc_ids, labels, serialized_sets = zip(*members)
                tree = CountTree(
                    [
                        np.frombuffer(shingles, np.uint64)
                        for shingles in serialized_sets
                    ],
                    threshold,
                )
                yield from search_fn(tree, doc_ids, labels)

        sorted_tiles = repartition_by_keys(
            tiles.join(self.sets, "doc_id"), "tile"
        ).sortWithinPartitions("tile")
        return map_rows(
            sorted_tiles.select("tile", "doc_id", "label", "shingles"),
            join_partition,
            schema,
        )


def _prepare_corpus(
    docs: DataFrame, shingle_words: int, threshold: float, tile_weight: int
) -> _Corpus:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes())
    signatures = staged(_compute_signatures(texts, shingle_words, threshold_ratio))
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = staged(
        valid_signatures.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("original")
        )
    )
    doc_to_representative = valid_signatures.join(representatives, "digest").select(
        "doc_id", "original"
    )
    members = _assign_cells(valid_signatures, representatives, tile_weight)
    member_ids = broadcast_if_small(members.select("doc_id").distinct())
    sets = staged(
        _build_shingle_sets(
            texts.join(member_ids, "doc_id", "left_semi"), shingle_words
        )
    )
    return _Corpus(
        signatures.select("doc_id", "n_shingles"),
        doc_to_representative,
        members,
        sets,
        threshold_ratio,
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    is_frequent = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_buckets(texts, shingle_words)
    )

    def compute_partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches):
            sets = shingle_sets(shard["text"], shingle_words)
            columns = {
                "doc_id": shard["doc_id"],
                "n_shingles": np.diff(sets.offsets),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, sets.each()), pa.binary()
                ),
                "signatures": to_list_array(
                    *compute_set_signatures(
                        sets, threshold, is_frequent.value[_sketch_bucket(sets.values)]
                    )
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        compute_partition_signatures,
        "doc_id bigint, n_shingles bigint, digest binary, signatures array<bigint>",
    )


def _sketch_bucket(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (N_SKETCH_BUCKETS - 1)


def _find_frequent_buckets(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Return a boolean mask of the sketch buckets with unusually high shingle counts across all documents."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(N_SKETCH_BUCKETS, np.int64)
        for shard in iter_shards(batches):
            np.add.at(
                sketch,
                _sketch_bucket(shingle_sets(shard["text"], shingle_words).values),
                1,
            )
        slices = [part.tobytes() for part in np.split(sketch, _SKETCH_SLICES)]
        yield pa.record_batch({"slice": np.arange(_SKETCH_SLICES), "counts": slices})

    def sum_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        sums: dict[int, np.ndarray] = {}
        for slice_id, counts in rows:
            sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(counts, np.int64)
        return ((slice_id, counts.tobytes()) for slice_id, counts in sums.items())

    schema = "slice bigint, counts binary"
    sketch = np.zeros((_SKETCH_SLICES, N_SKETCH_BUCKETS // _SKETCH_SLICES), np.int64)
    # Aggregate in two stages so that no task has to fetch a slice from every upstream task.
    partial_counts = (
        texts.select("text")
        .mapInArrow(count_shingles, schema)
        .withColumn("task", spark_partition_id())
    )
    partitioned = partial_counts.repartition(
        "slice", floor(col("task") / _TASKS_PER_SUM)
    ).drop("task")
    for slice_id, counts in map_rows(
        map_rows(partitioned, sum_counts, schema).repartition("slice"),
        sum_counts,
        schema,
    ).collect():
        sketch[slice_id] = np.frombuffer(counts, np.int64)
    return sketch.ravel() > 1.5 * sketch.mean() + 16


def _assign_cells(
    signatures: DataFrame, representatives: DataFrame, tile_weight: int
) -> DataFrame:
    """Return the documents in each ``cell``, with their ``weight`` and the cell's ``n_tiles``.

    A block's pivot is its lowest document id. Its cell is the lowest pivot among all blocks containing that document.
    """
    postings = signatures.select("doc_id", explode("signatures").alias("signature"))
    blocks = postings.groupBy("signature").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n")
    )
    doc_pivots = (
        postings.join(staged(blocks.filter("n > 1").drop("n")), "signature")
        .select("doc_id", "pivot")
        .distinct()
    )
    weight = col("n_shingles") + DOCUMENT_WEIGHT
    weights = representatives.select(
        col("original").alias("doc_id"), weight.alias("weight")
    )
    candidates = staged(doc_pivots.join(weights, "doc_id"))
    cells = (
        candidates.groupBy("doc_id")
        .agg(F.min("pivot").alias("cell"))
        .withColumnRenamed("doc_id", "pivot")
    )
    members = staged(
        join_lookup(candidates, cells, ["pivot"], "inner")
        .select("cell", "doc_id", "weight")
        .distinct()
    )
    sizes = members.groupBy("cell").agg(
        ceil(F.sum("weight") / tile_weight).alias("n_tiles"), count("*").alias("n")
    )
    return staged(
        join_lookup(members, sizes.filter("n > 1").drop("n"), ["cell"], "inner")
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def serialize_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches):
            serialized_sets = [
                shingles.tobytes()
                for shingles in shingle_sets(shard["text"], shingle_words).each()
            ]
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_id"],
                    "shingles": pa.array(serialized_sets, pa.binary()),
                }
            )

    return texts.mapInArrow(serialize_sets, "doc_id bigint, shingles binary").filter(
        length("shingles") > 0
    )


def _hash_bucket(n_buckets: Column, seed: Column) -> Column:
    return pmod(xxhash64("doc_id", seed), n_buckets)


def _initial_tiles(members: DataFrame) -> DataFrame:
    n_tiles = col("n_tiles")
    replicated = members.withColumn(
        "way", explode(sequence(lit(1), least(n_tiles, lit(2))))
    )
    tile = array("cell", "way", _hash_bucket(n_tiles, col("way")))
    return replicated.select(tile.alias("tile"), "doc_id", col("doc_id").alias("label"))


def _remaining_tiles(
    members: DataFrame, components: DataFrame, tile_weight: int
) -> DataFrame:
    """In each multi-tile cell, pair every slice outside the largest component with every slice of the cell."""
    large_cell_members = with_component(
        members.filter("n_tiles > 1"), components, "label"
    )
    component_weights = large_cell_members.groupBy("cell", "label").agg(
        F.sum("weight").alias("weight")
    )
    cells = component_weights.groupBy("cell").agg(
        F.max(struct("weight", "label")).label.alias("main"),
        ceil(2 * F.max("weight") / tile_weight).alias("n_main"),
        ceil(2 * (F.sum("weight") - F.max("weight")) / tile_weight).alias("n_loose"),
    )
    is_main = col("label") == col("main")
    n_main = col("n_main")
    n_remaining = col("n_loose")
    doc_slice = when(is_main, n_remaining + _hash_bucket(n_main, lit(0))).otherwise(
        _hash_bucket(n_remaining, lit(0))
    )
    other_slices = sequence(
        lit(0), when(is_main, n_remaining).otherwise(n_remaining + n_main) - 1
    )
    replicated = join_lookup(
        large_cell_members, cells.filter(n_remaining > 0), ["cell"], "inner"
    ).withColumn("other", explode(other_slices))
    return replicated.select(
        _slice_pair_key(doc_slice, col("other")), "doc_id", "label"
    )


def _slice_pair_key(doc_slice: Column, other_slice: Column) -> Column:
    return array(
        "cell", least(doc_slice, other_slice), greatest(doc_slice, other_slice)
    ).alias("tile")


def _spanning_links(
    tree: CountTree, _: tuple[int, ...], labels: tuple[int, ...]
) -> set[tuple]:
    """Return spanning edges between the labels of similar documents. A tile always has fewer edges than documents."""
    roots = tree.merge_similar(np.array(labels)).tolist()
    return {(label, root) for label, root in zip(labels, roots) if label != root}


def _all_links(
    tree: CountTree, doc_ids: tuple[int, ...], labels: tuple[int, ...]
) -> Iterator[tuple]:
    for left, right, jaccard in tree.similar_pairs(np.array(labels)):
        yield max(doc_ids[left], doc_ids[right]), min(
            doc_ids[left], doc_ids[right]
        ), jaccard
