"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.components import connected_components
from meterline.llm.count_tree import CountTree
from meterline.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    similar_pairs,
)
from meterline.llm.queries import jaccard_components
from meterline.llm.shingles import shingle_sets, compute_set_signatures
from tests.llm.corpus import (
    brute_force_components,
    make_documents_df,
    apply_random_edits,
    random_words,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support.faults import simulate_executor_loss


def extract_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def expected_groups(rows, width, threshold_pct):
    sets = [(doc_id, extract_shingles(text, width)) for doc_id, text in rows]
    labels = brute_force_components(sets, threshold_pct)
    return Counter((doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in sets)


def generate_near_duplicates(seed):
    """Generate copies at varying edit distances, chains with dissimilar endpoints, and texts with a long shared prefix."""
    rng, texts = Random(seed), []
    for n_words, n_copies in ((2, 3), (12, 5), (60, 120), (400, 20)):
        original = random_words(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + n_words // 25))
            for _ in range(n_copies)
        ]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    shared_prefix = random_words(rng, 50)
    texts += [shared_prefix + random_words(rng, rng.randrange(30)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 200), st.integers(0, 40), st.integers(0, 40), st.integers(0, 3))
def test_sets_at_exact_threshold_share_a_signature(
    n_shared, n_left, n_right, n_common_quarters
):
    texts = [
        " ".join(map(str, range(first, n_shared + last)))
        for first, last in ((-n_left, 0), (0, n_right))
    ]
    sets = shingle_sets(pa.array(texts), 1)
    threshold = Fraction(n_shared, n_shared + n_left + n_right)
    left, right = compute_set_signatures(
        sets, threshold, sets.values % 4 < n_common_quarters
    ).each()
    assert set(left) & set(right)


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_count_tree_matches_brute_force_and_prunes_most_pairs(percent):
    texts = generate_near_duplicates(seed=percent)
    tree = CountTree(shingle_sets(pa.array(texts), 3).each(), Fraction(percent, 100))
    with patch.object(tree, "_similarity", wraps=tree._similarity) as similarity_spy:
        labels = tree.merge_similar(np.arange(len(texts)))
    sets = [(doc_id, extract_shingles(text, 3)) for doc_id, text in enumerate(texts)]
    assert dict(enumerate(labels)) == brute_force_components(sets, percent)
    assert similarity_spy.call_count < len(texts) ** 2 / 20


@pytest.mark.parametrize(
    ("width", "percent", "tile_weight"), [(3, 90, 2**19), (5, 80, 4000)]
)
def test_clusters_match_brute_force_regardless_of_tile_size(
    spark, width, percent, tile_weight
):
    rows = with_edge_case_rows(generate_near_duplicates(seed=width))
    rows.append((7, rows[8][1]))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), width, percent / 100, tile_weight
    )
    simulate_executor_loss(spark)
    assert Counter(map(tuple, clusters_df.collect())) == expected_groups(
        rows, width, percent
    )


def test_similar_pairs_returns_each_edge_between_distinct_sets_once(spark):
    texts = generate_near_duplicates(seed=1)
    first_id_by_set = {}
    first_ids = [
        first_id_by_set.setdefault(frozenset(extract_shingles(text, 5)), doc_id)
        for doc_id, text in enumerate(texts)
    ]
    expected = [
        (doc_id, first_id, 1.0)
        for doc_id, first_id in enumerate(first_ids)
        if doc_id != first_id
    ]
    for left, right in combinations(first_id_by_set, 2):
        if 5 * len(left & right) >= 4 * len(left | right):
            expected.append(
                (
                    first_id_by_set[right],
                    first_id_by_set[left],
                    len(left & right) / len(left | right),
                )
            )
    assert sorted(
        similar_pairs(
            make_documents_df(spark, enumerate(texts)), tile_weight=4000
        ).collect()
    ) == sorted(expected)


def test_deduplication_keeps_first_row_per_cluster_with_all_columns(spark):
    long_text = " ".join(random_words(Random(1), 500_000))
    rows = [
        (4, f"{long_text} a"),
        (3, f"b {long_text}"),
        (1, "A b"),
        (1, "A b"),
        (2, "a  B"),
        (5, None),
        (6, ""),
        (None, "a b"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 5, 6, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_long_chain_forms_one_connected_component(spark):
    nodes = Random(1).sample(range(-20, 20), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (50, 50), (60, 61), (61, 60)], "a bigint, b bigint"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(-19, 20), -20
    ) | {61: 60}


def test_jaccard_components_on_sample_data(spark, small_dir):
    expected = expected_groups(
        read_sample_rows(small_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert (
        Counter(map(tuple, jaccard_components(spark, small_dir).collect())) == expected
    )
