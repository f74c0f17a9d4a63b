"""Segment words into pieces using only relational operations: explode, join, group by and a Viterbi aggregate.

For a unigram model, the best path has the highest total score. A BPE segmentation is defined by merge order instead,
which no sum of piece scores can reproduce. However, it is the only path on which every pair of adjacent pieces would
remain separate if BPE were run on that pair alone. The Viterbi pass rejects all other transitions, so it produces
exactly the same ids as BPE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
)

# Byte fallback: an out-of-vocabulary character is encoded as its UTF-8 bytes.
_EDGE_IDS = """
if(edge.id IS NOT NULL, array(edge.id), transform(
    regexp_extract_all(hex(substring(word, edge.end, 1)), '..', 0), byte -> {first_byte_id} + int(conv(byte, 16, 10))))
"""

# Both aggregates expect edges sorted by target, longest first. ``best[i]`` is the best path to the i-th boundary.
_UNIGRAM_VITERBI = f"""
aggregate(
    edges,
    array(named_struct('score', 0D, 'ids', CAST(array() AS array<int>))),
    (best, edge) -> CASE
        WHEN get(best, edge.target).score >= best[edge.source].score + edge.score THEN best
        ELSE concat(slice(best, 1, edge.target), array(named_struct(
            'score', best[edge.source].score + edge.score, 'ids', concat(best[edge.source].ids, {_EDGE_IDS}))))
    END,
    best -> element_at(best, -1).ids)
"""

# An edge can't extend a path if a piece spanning their boundary would form while both of its ends are still unmerged.
# Each boundary has exactly one valid incoming edge, so the shortest edge needs no check.
_BPE_VITERBI = f"""
aggregate(
    edges,
    array(named_struct('start', 0, 'gaps', array(0), 'ids', CAST(array() AS array<int>))),
    (best, edge) -> CASE
        WHEN size(best) > edge.target THEN best
        WHEN edge.is_in_doubt AND exists(spanning, across ->
            across.source < edge.source AND across.target > edge.source
            AND get(edge.gaps, across.end - edge.start) >= across.rank
            AND get(best[edge.source].gaps, across.start - best[edge.source].start) > across.rank) THEN best
        ELSE concat(best, array(named_struct(
            'start', edge.start, 'gaps', edge.gaps, 'ids', concat(best[edge.source].ids, {_EDGE_IDS}))))
    END,
    best -> element_at(best, -1).ids)
"""

_BYTE_SCORE = -1e4


def segment_words(
    words: DataFrame, pieces: DataFrame, max_piece_length: int, first_byte_id: int
) -> DataFrame:
    """Replace ``places`` with the token ``ids`` of each ``word``. Words must be distinct, with lattices that fit a row.

    ``places`` lists the candidate piece boundaries, from 0 to the word's length. ``pieces`` has the schema of
    :func:`meterline.llm.piece_model.build_piece_table` and is small enough to broadcast. If ``words`` is partitioned by
    word, no edges are shuffled. Ties are broken in favor of the path that ends in longer pieces.
    """
    group_cols = words.drop("places").columns
    source = col("source")
    target = col("target")
    targets = words.withColumn("target", explode(sequence(lit(1), size("places") - 1)))
    sources = sequence(greatest(target - max_piece_length, lit(0)), target - 1)
    start = col("places")[source]
    end = col("places")[target]
    substrings = targets.withColumn("source", explode(sources)).withColumns(
        {"start": start, "end": end, "piece": substring("word", start + 1, end - start)}
    )
    edges = substrings.join(broadcast(pieces), "piece", "left").filter(
        "id IS NOT NULL OR end - start = 1"
    )

    def collect_sorted_edges(*fields: Column | str) -> Column:
        return sort_array(
            collect_list(struct("target", "source", "end", "id", *fields))
        ).alias("edges")

    if "rank" in pieces.columns:
        spans_boundary = target - source > 1
        spanning_edges = collect_list(
            when(spans_boundary, struct("source", "target", "start", "end", "rank"))
        )
        needs_check = (spans_boundary & (source > 0)).alias("is_in_doubt")
        viterbi_sql = _BPE_VITERBI
        lattice_aggs = [
            collect_sorted_edges("start", "gaps", needs_check),
            spanning_edges.alias("spanning"),
        ]
    else:
        viterbi_sql = _UNIGRAM_VITERBI
        lattice_aggs = [
            collect_sorted_edges(coalesce("score", lit(_BYTE_SCORE)).alias("score"))
        ]
    ids = expr(viterbi_sql.format(first_byte_id=first_byte_id))
    return (
        edges.groupBy(*group_cols)
        .agg(*lattice_aggs)
        .select(*group_cols, ids.alias("ids"))
    )
