"""Tests for distributed scoring against a sequential, bit-by-bit context-tree weighting (CTW) reference."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meterline.llm.counting import CountCombiner, most_frequent
from meterline.llm.lm_scoring import score_documents
from meterline.llm.queries import document_scores
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    read_sample_rows,
    with_edge_case_rows,
)


class Node:
    def __init__(self):
        self.counts = [0, 0]
        self.children = defaultdict(Node)
        self.log_estimate = self.log_children = self.log_weighted = 0.0

    def gain(self, context, bit, learn):
        """Return the change in weighted log probability from observing `bit`, updating the tree if `learn` is set."""
        log_estimate = self.log_estimate + math.log(
            (self.counts[bit] + 0.5) / (sum(self.counts) + 1)
        )
        log_children = self.log_children + (
            self.children[context[-1]].gain(context[:-1], bit, learn) if context else 0
        )
        log_weighted = (
            np.logaddexp(log_estimate, log_children) - math.log(2)
            if context
            else log_estimate
        )
        log_prob_delta = log_weighted - self.log_weighted
        if learn:
            self.counts[bit] += 1
            self.log_estimate, self.log_children, self.log_weighted = (
                log_estimate,
                log_children,
                log_weighted,
            )
        return log_prob_delta


def split_into_tokens(text):
    return [*(text or "").encode().lower().split(), None]


def code(trees, text, depth, learn=False):
    data = b"\xff" * depth + b" ".join(split_into_tokens(text)[:-1]) + b"\xff"
    log_prob = 0.0
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        log_prob += sum(
            trees[bits[:n]].gain(data[pos - depth : pos], int(bits[n]), learn)
            for n in range(8)
        )
    return log_prob / math.log(10)


def expected_baseline_score(text, counts):
    tokens = split_into_tokens(text)
    n_train_tokens = counts.total()
    score = sum(
        math.log10((counts[token] + 0.1) / (n_train_tokens + 0.1 * (len(counts) + 1)))
        for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        n_train_tokens,
        pytest.approx(score, abs=1e-9),
    )


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 2**20), (4, 20), (6, 0)])
def test_scores_match_sequential_reference(spark, depth, broadcast_keys):
    rng = Random(depth)
    rows = with_edge_case_rows(
        ["\t ".join(random_words(rng, 12, 30)).upper() for _ in range(20)]
    )
    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3 != 1
    ]
    trees = defaultdict(Node)
    counts = Counter(token for text in train_texts for token in split_into_tokens(text))
    for text in train_texts:
        code(trees, text, depth, learn=True)

    scored_rows = score_documents(
        make_documents_df(spark, rows), col("doc_id") % 3 != 1, depth, broadcast_keys
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        text = dict(rows)[row.doc_id]
        assert row[2:6] == expected_baseline_score(text, counts)
        assert row.score == pytest.approx(code(trees, text, depth))


def test_long_repetitive_text_has_low_bits_per_byte(spark):
    [row] = score_documents(
        make_documents_df(spark, [(1, "the same again " * 300_000)]), lit(True)
    ).collect()
    assert row.n_tokens == 900_001 and 0 < row.bits_per_byte < 0.01


def test_untrained_model_scores_eight_bits_per_byte(spark):
    [row] = score_documents(
        make_documents_df(spark, [(1, "two words")]), lit(False)
    ).collect()
    assert (
        row.n_known,
        row.train_tokens,
        row.base_score,
        row.bits_per_byte,
    ) == pytest.approx((0, 0, 0, 8))
    assert score_documents(make_documents_df(spark, []), lit(True)).collect() == []


def test_count_combiner_preserves_counts_across_flushes():
    combiner = CountCombiner(max_keys=50)
    rng = np.random.default_rng(1)
    key_batches = [rng.integers(0, 100, 20) for _ in range(30)]
    batches = [
        batch
        for keys in key_batches
        for batch in combiner.add(keys, np.ones_like(keys))
    ] + list(combiner.drain())
    keys = np.concatenate(
        [np.repeat(batch["key"].to_numpy(), batch["n"].to_numpy()) for batch in batches]
    )
    assert len(batches) > 2 and sorted(keys) == sorted(np.concatenate(key_batches))


def test_most_frequent_respects_row_limit(spark):
    counts_df = spark.range(1, 20).toDF("n")
    assert [most_frequent(counts_df, limit).count() for limit in (3, 11, 12, 19)] == [
        0,
        4,
        12,
        19,
    ]


def test_document_scores_on_sample_data(spark, small_dir):
    texts = dict(read_sample_rows(small_dir, "documents", "doc_id", "text"))
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 10 == 0}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in split_into_tokens(texts[doc_id])
    )
    rows = document_scores(spark, small_dir).collect()
    assert {row[0]: row[1:6] for row in rows} == {
        n: (n in held_out_ids, *expected_baseline_score(texts[n], counts))
        for n in texts
    }
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 3
