"""Tests that compare suffix array search with a brute-force reference implementation."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.decontamination import (
    measure_contamination,
    decontaminate,
    find_longest_matches,
)
from meterline.llm.queries import benchmark_contamination
from meterline.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_sample_rows,
    with_edge_case_rows,
)


def split_into_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_hits(text, items, ngram_size):
    words = split_into_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_into_words(item_text)) for item_id, item_text in items
    ):
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def common_prefix_length(left, right):
    return next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


@pytest.fixture(scope="module")
def tangled():
    """Generate documents and benchmark items from a tiny vocabulary so that matches overlap and repeat."""
    rng = Random(1)
    texts = [" ".join(random_words(rng, rng.randrange(1, 60), 4)) for _ in range(40)]
    items = [
        (item_id, ", ".join(random_words(rng, item_id + 2, 4)).upper())
        for item_id in range(12)
    ]
    return with_edge_case_rows(texts), [
        *items,
        items[3],
        (None, texts[5]),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2**20]), min_size=1, max_size=80))
def test_suffixes_are_sorted(numbers):
    numbers = [*numbers, 2**21]
    order = SuffixArray(np.array(numbers), depth=len(numbers)).order
    assert order.tolist() == sorted(
        range(len(numbers)), key=lambda start: numbers[start:]
    )


@pytest.mark.parametrize("block_bytes", [2**20, 400])
def test_hits_match_brute_force(spark, tangled, block_bytes):
    rows, items = tangled
    report = measure_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, "item_id"),
        5,
        block_bytes=block_bytes,
    )
    actual = [
        (row.doc_id, (row.n_words, row.n_hit, row.item_ids, row.contaminated))
        for row in report.collect()
    ]
    assert len(actual) == len(set(rows))
    assert dict(actual) == {
        doc_id: brute_force_hits(text, items, 5) for doc_id, text in rows
    }


def test_finds_first_occurrence_of_longest_match_for_each_suffix(spark, tangled):
    rows, items = tangled[0][:40], tangled[1][:12]
    doc_suffixes = [
        (doc_id, start, split_into_words(text)[start:])
        for doc_id, text in rows
        for start in range(len(split_into_words(text)))
    ]
    expected = set()
    for item_id, item_words in (
        (item_id, split_into_words(item_text)) for item_id, item_text in items
    ):
        for item_offset in range(len(item_words)):
            negated_length, *location = min(
                (-common_prefix_length(item_words[item_offset:], suffix), *location)
                for *location, suffix in doc_suffixes
            )
            expected.add((str(item_id), item_offset, -negated_length, *location))
    assert (
        set(
            find_longest_matches(
                make_documents_df(spark, rows[::-1]),
                make_documents_df(spark, items, "item_id"),
            ).collect()
        )
        == expected
    )


def test_finds_longest_match_at_end_of_large_document(spark):
    item_words = [f"i{index}" for index in range(40)]
    text = " ".join(
        [*item_words[:14], *random_words(Random(2), 1_200_000), *item_words[5:]]
    )
    [row] = measure_contamination(
        make_documents_df(spark, [(1, text)]),
        make_documents_df(spark, [(9, " ".join(item_words))], "item_id"),
    ).collect()
    assert (row.n_hit, row.contaminated, row.longest_match) == (
        49,
        False,
        (35, 1_200_014, "9", 5),
    )


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "leak " + "x " * 19),
            (2, "leak " + "x " * 20),
            (None, "leak"),
            (1, None),
            (1, None),
        ],
    )
    clean_df = decontaminate(docs, make_documents_df(spark, [(0, "Leak!")], "item_id"))
    assert clean_df.columns == docs.columns
    assert sorted((row.doc_id, row.text is None) for row in clean_df.collect()) == [
        (1, True),
        (1, True),
        (2, False),
    ]


def test_empty_tables(spark):
    nonempty_rows = [(1, "some words")]
    empty_rows = []
    assert (
        measure_contamination(
            make_documents_df(spark, empty_rows),
            make_documents_df(spark, nonempty_rows, "item_id"),
        ).collect()
        == []
    )
    [row] = measure_contamination(
        make_documents_df(spark, nonempty_rows),
        make_documents_df(spark, empty_rows, "item_id"),
    ).collect()
    assert (row.n_words, row.n_hit, row.longest_match, row.contaminated) == (
        2,
        0,
        None,
        False,
    )


def test_report_matches_brute_force_on_sample_tables(spark, small_dir):
    items = read_sample_rows(small_dir, "benchmark", "item_id", "text")
    texts = read_sample_rows(small_dir, "documents", "text")
    rows = benchmark_contamination(spark, small_dir).orderBy("doc_id").collect()
    assert any(row.contaminated for row in rows)
    for row, (text,) in zip(rows, texts, strict=True):
        n_words, n_hit, item_ids, contaminated = brute_force_hits(text, items, 13)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert row[1:6] == (n_words, n_hit, len(item_ids), digest, contaminated)
