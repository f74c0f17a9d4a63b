"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, SIGIR 2008), using built-in Spark functions.

A signature is a stop word (the anchor) plus a chain of the content words that follow it. Stop words are frequent in
prose and rare in menus and adverts, so the signature set represents a document's body text. Text without anchors,
such as a list, a table or another language, falls back to unanchored chains.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from meterline.llm.components import connected_components, with_component
from meterline.llm.frames import staged, materialize_as_parquet
from meterline.operators.joins import join_lookup
from meterline.operators.partitioning import repartition_by_keys
from meterline.sources.workspace import broadcast_if_small

# Articles, copulas, and the most common prepositions and conjunctions of English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an and are as at be by for from in is it of on that the this to was with
    auf das dem den der die ein eine für im ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se una y
    """.split())
CHAIN_WORDS = 3
THRESHOLD = 0.8
SLICE_SIZE = 1024

_BLOCKING_KEY = ("signature", "partition")
_EPSILON = 1e-9
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def spot_signatures(
    text: Column | str,
    anchors: Collection[str] = COMMON_WORDS,
    chain_words: int = CHAIN_WORDS,
    distance: int = 1,
) -> Column:
    """Return the sorted, distinct 64-bit hashes of all spot signatures in ``text``.

    Words are lowercased runs of letters and digits. A chain takes every ``distance``-th content word after its anchor
    and is truncated at the end of the text. The start of the text also counts as an anchor. An unanchored chain starts
    at every content word with no ``anchors`` in the preceding ``chain_words * distance`` words, so the whole text is
    covered and an isolated anchor only affects nearby signatures. Null or wordless text gives an empty array.
    """
    span = chain_words * distance

    def is_anchor(word: Column) -> Column:
        return word.isin(sorted(anchors))

    def build_chains(
        words: Column, content_positions: Column, anchor_positions: Column
    ) -> Column:
        def hash_chain(anchor: Column, start: Column) -> Column:
            positions = (
                get(content_positions, start + (distance * n - 1))
                for n in range(1, chain_words + 1)
            )
            return xxhash64(anchor, *(get(words, pos) for pos in positions))

        def hash_unanchored_chain(pos: Column, index: Column) -> Column:
            is_unanchored = (pos == index) | (
                get(content_positions, index - span) == pos - span
            )
            return when((index == 0) | is_unanchored, hash_chain(lit(""), index))

        # An anchor's word position minus its index among the anchors is the number of content words before it.
        anchored = transform(
            anchor_positions, lambda pos, index: hash_chain(words[pos], pos - index)
        )
        return concat(
            anchored, array_compact(transform(content_positions, hash_unanchored_chain))
        )

    def extract_signatures(words: Column) -> Column:
        anchor_positions = array_compact(
            transform(words, lambda word, pos: when(is_anchor(word), pos))
        )
        content_positions = array_compact(
            transform(words, lambda word, pos: when(~is_anchor(word), pos))
        )
        return _evaluate_once(
            content_positions,
            lambda positions: build_chains(words, positions, anchor_positions),
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    return sort_array(array_distinct(_evaluate_once(words, extract_signatures)))


def fingerprint(signatures: Column | str) -> Column:
    """Concatenate the signatures into one string, with 16 hexadecimal digits per signature."""
    return array_join(
        transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")), ""
    )


def likeness(left: Column | str, right: Column | str, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    If the set sizes alone rule out reaching ``threshold``, skip the comparison and return 0.
    """
    smaller = least(F.size(left), F.size(right))
    larger = greatest(F.size(left), F.size(right))
    jaccard = _evaluate_once(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (smaller + larger - overlap),
    )
    return (
        when(larger == 0, 1.0)
        .when(smaller / larger < threshold, 0.0)
        .otherwise(jaccard)
    )


def find_duplicate_classes(
    docs: DataFrame, threshold: float = THRESHOLD, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Cluster near-duplicate documents and return each row's ``doc_id``, ``n_signatures`` and ``class_id``.

    ``class_id`` is the minimum id in the row's connected component. No pair with a :func:`likeness` of at least
    ``threshold`` is missed. Sets are partitioned by size so that matches fall in the same or the next partition, and
    within a partition only sets that share one of their rarest signatures are compared. Each set is first compared
    with its block's pivot row, which clusters a large group of near-duplicates in linear time. After that, only sets
    in different classes are compared, in tiles of about ``slice_size`` sets per side.

    A text without signatures forms its own class. Rows with the same id share a class, and a null id gives a null
    ``class_id``. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")

    def to_edges(scored_pairs: DataFrame) -> DataFrame:
        return scored_pairs.filter(col("likeness") >= threshold).select(
            "doc_id", "other_id"
        )

    doc_signatures = _compute_signatures(docs)
    eligible = doc_signatures.filter("doc_id IS NOT NULL AND size > 0")
    exact_duplicates = staged(_find_exact_duplicates(eligible))
    deduplicated = eligible.join(
        broadcast_if_small(exact_duplicates.select("row")), "row", "left_anti"
    )
    postings = staged(
        _build_postings(deduplicated, Fraction(threshold).limit_denominator(10**6))
    )

    blocks = postings.groupBy(*_BLOCKING_KEY).agg(
        F.min("row").alias("other"), count("*").alias("n")
    )
    pivot_pairs = staged(
        join_lookup(postings, blocks.filter("n > 1").drop("n"), _BLOCKING_KEY, "inner")
    )
    sets = staged(
        eligible.drop("digest").join(
            broadcast_if_small(pivot_pairs.select("row").distinct()), "row", "left_semi"
        )
    )
    pivot_scores = staged(_score_pairs(pivot_pairs, sets))
    components = connected_components(
        exact_duplicates.select("doc_id", "other_id").union(to_edges(pivot_scores))
    )

    labelled = staged(
        with_component(
            pivot_pairs.join(pivot_scores, ["row", "other"]), components, "label"
        )
    )
    cross_class_edges = to_edges(
        _score_pairs(_candidate_pairs(labelled, threshold, slice_size), sets, threshold)
    )
    components = connected_components(components.union(cross_class_edges))
    return with_component(
        doc_signatures.select("doc_id", col("size").alias("n_signatures")),
        components,
        "class_id",
    )


def _compute_signatures(docs: DataFrame) -> DataFrame:
    """Materialize each document's signatures with their ``size``, their ``digest`` and a unique ``row`` id."""
    doc_signatures = docs.select(
        col("doc_id").cast("bigint"), spot_signatures("text").alias("signatures")
    )
    metadata_columns = {
        "row": monotonically_increasing_id(),
        "size": F.size("signatures").cast("bigint"),
        "digest": unhex(sha2(col("signatures").cast("string"), 256)),
    }
    return materialize_as_parquet(doc_signatures.withColumns(metadata_columns))


def _find_exact_duplicates(doc_signatures: DataFrame) -> DataFrame:
    """Return the ``row`` and ``doc_id`` of each duplicate set, with the first occurrence's id as ``other_id``."""
    canonical = doc_signatures.groupBy("digest").agg(
        F.min(struct("doc_id", "row")).alias("first")
    )
    duplicates = join_lookup(doc_signatures, canonical, ["digest"], "inner").filter(
        "row != first.row"
    )
    return duplicates.select("row", "doc_id", col("first.doc_id").alias("other_id"))


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of each set's rarest shared signatures, with one posting per applicable size partition.

    ``rest`` counts the set's signatures from the current one onward, ordered rarest first. It bounds the overlap with
    any set whose first shared signature is this one, so postings with too small a ``rest`` are dropped (prefix filter).
    """
    size = col("size")
    exploded = sets.select("row", "size", explode("signatures").alias("signature"))
    shared = staged(exploded.groupBy("signature").count().filter("count > 1"))
    by_count_desc = sort_array(
        collect_list(struct("count", "signature")), asc=False
    ).signature
    per_set = (
        join_lookup(exploded, shared, ["signature"], "inner")
        .groupBy("row", "size")
        .agg(by_count_desc.alias("shared"))
    )
    ranked = per_set.select(
        "row", "size", posexplode("shared").alias("place", "signature")
    )
    prefix = ranked.withColumn("rest", col("place") + 1).filter(
        col("rest") / size >= float(threshold)
    )
    # Each partition spans at least a factor of 1 / threshold, so the largest match is at most one partition higher.
    max_match_size = floor(size * threshold.denominator / threshold.numerator)
    low, high = (
        floor(log(max(1.25, float(1 / threshold)), length))
        for length in (size, max_match_size)
    )
    return prefix.select(
        "row",
        "size",
        "rest",
        "signature",
        explode(sequence(low, high)).alias("partition"),
    )


def _score_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float = 0.0
) -> DataFrame:
    """Return each distinct (``row``, ``other``) pair with its ``doc_id``, ``other_id`` and ``likeness`` score."""
    right = sets.select("row", "doc_id", "signatures").toDF(
        "other", "other_id", "other_signatures"
    )
    left = join_lookup(pairs.select("row", "other").distinct(), sets, ["row"], "inner")
    similarity = likeness("signatures", "other_signatures", threshold).alias("likeness")
    return join_lookup(left, right, ["other"], "inner").select(
        "row", "other", "doc_id", "other_id", similarity
    )


def _candidate_pairs(
    labelled: DataFrame, threshold: float, slice_size: int
) -> DataFrame:
    """Return the cross-class pairs in each block that pass the overlap and triangle inequality filters.

    Each slice of the sets outside the block's largest class is joined to every slice of the block. Jaccard distance
    obeys the triangle inequality, so matching sets differ by at most 1 - ``threshold`` in similarity to the pivot.
    """

    def assign_slice(count_col: str) -> Column:
        return pmod(xxhash64("row"), count_col)

    def explode_slices(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    class_sizes = labelled.groupBy(*_BLOCKING_KEY, "label").count()
    blocks = class_sizes.groupBy(*_BLOCKING_KEY).agg(
        F.max(struct("count", "label")).label.alias("main"),
        ceil(F.sum("count") / slice_size).alias("n_all"),
        ceil((F.sum("count") - F.max("count")) / slice_size).alias("n_loose"),
    )
    members = staged(
        join_lookup(labelled, blocks.filter("n_loose > 0"), _BLOCKING_KEY, "inner")
    )
    is_main = col("label") == col("main")
    keys = [*_BLOCKING_KEY, "loose_slice", "slice"]
    entry = struct("row", "label", "size", "rest", "likeness", is_main.alias("is_main"))
    left_df = members.filter(~is_main).select(
        *_BLOCKING_KEY, assign_slice("n_loose"), explode_slices("n_all"), entry
    )
    right_df = members.select(
        *_BLOCKING_KEY, explode_slices("n_loose"), assign_slice("n_all"), entry
    )
    pairs = repartition_by_keys(left_df.toDF(*keys, "one"), *keys).join(
        repartition_by_keys(right_df.toDF(*keys, "two"), *keys), keys
    )

    left, right = col("one"), col("two")
    max_overlap = least(left.rest, right.rest)
    is_new_pair = (left.label != right.label) & (right.is_main | (left.row < right.row))
    overlap_ok = max_overlap / (left.size + right.size - max_overlap) >= threshold
    distance_ok = F.abs(left.likeness - right.likeness) <= 1 - threshold + _EPSILON
    return pairs.filter(is_new_pair & overlap_ok & distance_ok).select(
        left.row.alias("row"), right.row.alias("other")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), func)[0]
