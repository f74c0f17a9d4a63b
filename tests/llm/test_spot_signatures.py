"""Tests for spot signatures against a pure-Python reference, and for matching against a brute-force comparison."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from meterline.llm.queries import compare_fingerprints, fingerprint_classes
from meterline.llm.spot_signatures import (
    COMMON_WORDS,
    SLICE_SIZE,
    find_duplicate_classes,
    likeness,
    spot_signatures,
)
from tests.llm.corpus import (
    brute_force_components,
    make_documents_df,
    apply_random_edits,
    random_words,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support.plans import get_final_plan


def extract_chains(text, chain_words=3, distance=1):
    words = re.findall(r"[^\W_]+", (text or "").lower().replace("\u0307", ""))
    content_words = [word for word in words if word not in COMMON_WORDS]
    starts, content_index = [], 0
    for pos, word in enumerate(words):
        if word in COMMON_WORDS:
            starts.append((word, content_index))
        else:
            if not content_index or COMMON_WORDS.isdisjoint(
                words[max(pos - chain_words * distance, 0) : pos]
            ):
                starts.append(("", content_index))
            content_index += 1
    return {
        (anchor, *content_words[start + distance - 1 :: distance][:chain_words])
        for anchor, start in starts
    }


def expected_classes(rows, threshold_pct=80):
    sets = [(doc_id, extract_chains(text)) for doc_id, text in rows]
    labels = brute_force_components(sets, threshold_pct)
    return Counter((doc_id, len(chains), labels[doc_id]) for doc_id, chains in sets)


def generate_prose(rng, n_words):
    return [
        rng.choice(["The", "of,", "is", *random_words(rng, 5, 300)])
        for _ in range(n_words)
    ]


@pytest.mark.parametrize(("chain_words", "distance"), [(3, 1), (2, 2)])
def test_signature_similarity_equals_jaccard_of_chains(spark, chain_words, distance):
    rng = Random(1)
    original = generate_prose(rng, 100)
    rows = with_edge_case_rows(
        [" ".join(apply_random_edits(rng, original, n_edits)) for n_edits in range(20)]
    )
    left, right = (
        spot_signatures(text, COMMON_WORDS, chain_words, distance)
        for text in ("text", lit(rows[0][1]))
    )
    actual = (
        make_documents_df(spark, rows)
        .select(F.size(left), likeness(left, right), likeness(left, right, 0.7))
        .collect()
    )
    reference_chains = extract_chains(rows[0][1], chain_words, distance)
    for (size, exact, pruned), (_, text) in zip(actual, rows, strict=True):
        chains = extract_chains(text, chain_words, distance)
        assert (size, exact) == (
            len(chains),
            len(chains & reference_chains) / len(chains | reference_chains),
        )
        assert pruned == exact or (pruned == 0 and exact < 0.7)


def test_fingerprints_distinguish_edits_from_unrelated_text_without_python_udfs(spark):
    original, unrelated = (
        " ".join(generate_prose(Random(seed), 200_000)) for seed in (1, 2)
    )
    edited = original[: len(original) * 2 // 3] + unrelated[: len(original) // 3]
    rows = [(1, original, edited, unrelated), (2, None, "", "?"), (3, "a", "A", "b")]
    comparison_df = compare_fingerprints(
        spark.createDataFrame(rows, ["doc_id", "text", "edited_text", "next_text"])
    )
    edited_row, empty_row, short_row = comparison_df.collect()
    assert 0.45 < edited_row.near_edited < 0.55 and edited_row.near_next < 0.01
    assert (empty_row.n_chars, empty_row.fingerprint, empty_row.near_edited) == (
        0,
        "",
        1,
    )
    assert (short_row.fingerprint, short_row.near_next) == (
        short_row.edited_fingerprint,
        0,
    )
    assert not re.search("Python|Pandas|Arrow", get_final_plan(comparison_df))


def compute_similarities(spark, pairs):
    similarity_col = likeness(spot_signatures("one"), spot_signatures("other"))
    return [
        row[0]
        for row in spark.createDataFrame(pairs, ["one", "other"])
        .select(similarity_col)
        .collect()
    ]


def test_boilerplate_in_word_lists_causes_no_false_negatives_or_positives(spark):
    boilerplate = "This is the index of our site"
    original, unrelated = (" ".join(random_words(Random(seed), 200)) for seed in (1, 2))
    texts = [
        original,
        f"{original}\n{boilerplate}",
        f"{boilerplate}\n{original}",
        f"{boilerplate}\n{unrelated}",
    ]
    with_footer, with_header, same_header = compute_similarities(
        spark, [(original, texts[1]), (original, texts[2]), (texts[2], texts[3])]
    )
    assert with_footer > 0.9 and with_header > 0.9 and same_header < 0.05
    classes_df = find_duplicate_classes(make_documents_df(spark, enumerate(texts)))
    assert {row.doc_id: row.class_id for row in classes_df.collect()} == {
        0: 0,
        1: 0,
        2: 0,
        3: 3,
    }


def test_every_word_affects_similarity_regardless_of_anchor_distance(spark):
    words = [
        word
        for gap in range(8, -1, -1)
        for word in (*(f"w{gap}x{n}" for n in range(gap)), "the")
    ]
    edited_texts = (
        " ".join([*words[:pos], "new", *words[pos + 1 :]]) for pos in range(len(words))
    )
    assert all(
        0.7 < similarity < 1
        for similarity in compute_similarities(
            spark, [(" ".join(words), text) for text in edited_texts]
        )
    )


@pytest.mark.parametrize(
    ("percent", "slice_size"), [(80, SLICE_SIZE), (80, 4), (55, 7)]
)
def test_duplicate_classes_match_brute_force(spark, percent, slice_size):
    rng, texts = Random(2), []
    for n_words, n_copies in ((3, 3), (30, 10), (100, 60), (400, 10)):
        original = generate_prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + n_words // 20))
            for _ in range(n_copies)
        ]
    texts += [texts[-1][:n_words] for n_words in range(40, 400, 20)]
    rng.shuffle(texts)
    rows = with_edge_case_rows([" ".join(words) for words in texts])
    rows.append((7, rows[8][1]))
    classes_df = find_duplicate_classes(
        make_documents_df(spark, rows), percent / 100, slice_size
    )
    assert Counter(map(tuple, classes_df.collect())) == expected_classes(rows, percent)


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_classes(make_documents_df(spark, [])).collect() == []


def test_fingerprint_classes_on_sample_data(spark, small_dir):
    expected = expected_classes(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(map(tuple, fingerprint_classes(spark, small_dir).collect())) == expected
    )
