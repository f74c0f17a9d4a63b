"""Span-level language identification for mixed-language text.

A word's candidate languages are those observed with its script during training. Each candidate scores the word using
naive Bayes over hashed character n-grams. Viterbi decoding then finds the best label sequence for a text's words, with
a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from meterline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    slice_texts_by_bytes,
    segment_indices,
    iter_shards,
    segment_sums,
)
from meterline.llm.counting import CountCombiner
from meterline.llm.frames import limit_arrow_batch_size
from meterline.llm.scripts import N_SCRIPTS, character_table, split_by_script
from meterline.llm.words import TokenizedTexts

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.25
# Minimum fraction of letters in words that fit their assigned language for a text to count as a known language.
MIN_FIT = 0.25
MAX_LANGUAGES = 256

LONGEST_GRAM = 4
GRAM_BITS = 17
# Interpolation weight for smoothing each language's n-gram distribution with the mean over all languages.
SMOOTHING = 0.01
# A language is a candidate for any script that accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01
# A word fits if its mean n-gram log probability is at most this many standard deviations below the training mean.
FIT_DEVIATIONS = 0.5
# Letters per text exempt from the fit check, so that a name or a few loanwords don't rule out its language.
MAX_STRAY_LETTERS = 24

RESULT_TYPE = "struct<lang: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"

_N_GRAMS = 2**GRAM_BITS
_N_FEATURES = _N_GRAMS + N_SCRIPTS
_EXCLUDED_SCORE = -1e4


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model. Uses 0.5 MB per language, regardless of training set size."""

    languages: list[str]
    characters: Broadcast
    weights: Broadcast

    @classmethod
    def train(
        cls, training_docs: DataFrame, max_languages: int = MAX_LANGUAGES
    ) -> LanguageIdentifier:
        """Train a model by counting n-grams and scripts per ``lang`` over the full ``text`` of every row.

        Rows with no text, or whose ``lang`` is null or ``und``, are ignored. Duplicate rows are counted each time.
        """
        rows = training_docs.filter(col("lang") != UNDETERMINED).select(
            "lang", make_valid_utf8("text").alias("text")
        )
        languages = sorted(
            row.lang
            for row in rows.select("lang").distinct().limit(max_languages + 1).collect()
        )
        if len(languages) > max_languages:
            raise ValueError(f"The column lang has more than {max_languages} values")
        limit_arrow_batch_size(training_docs.sparkSession)
        sc = training_docs.sparkSession.sparkContext
        char_table = sc.broadcast(character_table())

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            combiner = CountCombiner()
            for shard in iter_shards(batches):
                for lang in pc.unique(shard["lang"]).to_pylist():
                    texts = (
                        shard["text"]
                        .filter(pc.equal(shard["lang"], lang))
                        .fill_null("")
                        .to_pylist()
                    )
                    counts = _count_features(texts, char_table.value)
                    feature_ids = np.flatnonzero(counts)
                    yield from combiner.add(
                        languages.index(lang) * _N_FEATURES + feature_ids,
                        counts[feature_ids],
                    )
            yield from combiner.drain()

        sums = (
            rows.mapInArrow(count_partition, "key bigint, n bigint")
            .groupBy("key")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((len(languages), _N_FEATURES), np.float32)
        counts.flat[sums["key"].to_numpy()] = sums["n"].to_numpy()
        trained_ids = np.flatnonzero(counts.any(axis=1))
        return cls(
            [languages[i] for i in trained_ids],
            char_table,
            sc.broadcast(_fit_model(counts[trained_ids])),
        )

    def identify(
        self,
        text: Column | str,
        switch_penalty: float = SWITCH_PENALTY,
        min_fit: float = 0.0,
    ) -> Column:
        """Return a struct of the primary ``lang``, a ``score``, and ``spans`` as end-exclusive code point offsets.

        The primary language is the one whose spans contain the most letters, with ties broken by sort order. The
        score, from 0 to 1, is its fraction of the letters times its posterior probability on those letters. Letters in
        a script that no trained language uses are not attributed to any language. Returns ``und`` with a score of 0
        if the text is null or has no letters, or if the model has no trained languages.

        The posterior only ranks the trained languages. If ``min_fit`` is set, a text also scores 0 unless at least
        that fraction of its letters, after an allowance of ``MAX_STRAY_LETTERS``, is in words that are about as
        probable under their assigned language as its training text.
        """
        languages = self.languages
        char_table = self.characters
        weights = self.weights

        def identify_all(texts: pa.Array) -> pa.Array:
            texts = texts.fill_null("") if languages else pa.repeat("", len(texts))
            model_args = (
                languages or [UNDETERMINED],
                char_table.value,
                *weights.value,
                switch_penalty,
                min_fit,
            )
            chunks = slice_texts_by_bytes(texts, 12 * 2**20 // max(4, len(languages)))
            return pa.concat_arrays(
                [
                    _identify_languages(texts[chunk].to_pylist(), *model_args)
                    for chunk in chunks
                ]
            )

        return arrow_udf(identify_all, RESULT_TYPE)(make_valid_utf8(text))

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE, min_fit: float = MIN_FIT
    ) -> DataFrame:
        """Filter ``docs`` to rows whose ``text`` meets ``min_fit`` and scores above ``min_score``.

        All columns and duplicate rows are preserved.
        """
        return docs.filter(
            self.identify(docs["text"], min_fit=min_fit).score > min_score
        )


def viterbi_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi decoding on a batch of texts and return the first word index and the label of each span.

    ``scores`` has one row per word and one column per label. ``offsets`` holds the index of each text's first word.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    # Order words by their position within each text so that every step operates on a contiguous range of rows.
    n_active = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    positions = np.repeat(np.arange(len(n_active)), n_active)
    step_order = (
        offsets[longest_first[segment_indices(np.zeros_like(n_active), n_active)]]
        + positions
    )
    totals = scores[step_order]
    step_offsets = lengths_to_offsets(n_active).tolist()
    for prev_start, start, end in zip(step_offsets, step_offsets[1:], step_offsets[2:]):
        prev_totals = totals[prev_start : prev_start + end - start]
        totals[start:end] += np.maximum(
            prev_totals - np.maximum.reduce(prev_totals, 1, keepdims=True), -penalty
        )
    path_scores = np.empty_like(totals)
    path_scores[step_order] = totals

    span_ends = offsets[1:][lengths > 0]
    text_starts = offsets[:-1][lengths > 0]
    is_span_start = np.roll(
        path_scores < path_scores.max(axis=1, keepdims=True) - penalty, 1, axis=0
    )
    is_span_start[text_starts] = True
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(path_scores), dtype=np.int32)[:, None]
    )
    label_by_start = np.full(len(path_scores), -1)
    while len(span_ends):
        labels = path_scores[span_ends - 1].argmax(axis=1)
        span_starts = backpointers[span_ends - 1, labels]
        label_by_start[span_starts] = labels
        span_ends = span_starts[span_starts > text_starts]
        text_starts = text_starts[span_starts > text_starts]
    return np.flatnonzero(label_by_start >= 0), label_by_start[label_by_start >= 0]


class _ShardVocabulary:
    """A shard's distinct words, lowercased and concatenated with a zero delimiter on both sides of each word."""

    def __init__(self, words: TokenizedTexts, char_table: dict[str, np.ndarray]):
        lengths = pc.binary_length(words.vocabulary).to_numpy() // 4
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer(
            words.vocabulary.buffers()[2] or b"", "<u4", offsets[-1]
        )
        self.scripts = char_table["script"][code_points[offsets[:-1]]]
        self.n_letters = segment_sums(char_table["is_letter"][code_points], offsets)
        self.lengths = lengths + 1
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self._codes = np.pad(
            np.insert(char_table["lower"][code_points], offsets[:-1], 0),
            (0, LONGEST_GRAM),
        )

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash at every position, or ``_N_GRAMS`` if it crosses a word boundary."""
        n = len(self._codes) - LONGEST_GRAM
        hashes = np.zeros(n, np.uint32)
        crosses_boundary = np.zeros(n, bool)
        for offset in range(LONGEST_GRAM):
            code_points = self._codes[offset : offset + n]
            hashes = (hashes + code_points + np.uint32(1)) * np.uint32(0x9E3779B1)
            yield np.where(
                crosses_boundary, _N_GRAMS, hashes >> np.uint32(32 - GRAM_BITS)
            )
            if offset:
                crosses_boundary |= code_points == 0


def _count_features(texts: list[str], char_table: dict[str, np.ndarray]) -> np.ndarray:
    """Return a feature vector of n-gram counts followed by letter counts per script."""
    words = split_by_script(texts, char_table["script"]).words
    vocab = _ShardVocabulary(words, char_table)
    word_counts = np.bincount(words.ids)
    position_weights = np.repeat(word_counts.astype(np.float64), vocab.lengths)
    ngram_counts = sum(
        np.bincount(ngrams, position_weights, _N_GRAMS + 1) for ngrams in vocab.grams()
    )
    script_counts = np.bincount(vocab.scripts, word_counts * vocab.n_letters, N_SCRIPTS)
    return np.concatenate([ngram_counts[:_N_GRAMS], script_counts]).astype(np.int64)


def _fit_model(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram log probabilities per language, candidate languages per script, and fit thresholds per language.

    The log probabilities are padded with a final row of zeros. A fit threshold is the minimum mean n-gram log
    probability for a word to fit that language.
    """
    if not len(counts):
        counts = np.ones((1, _N_FEATURES), np.float32)
    ngram_counts = counts[:, :_N_GRAMS].T
    script_counts = counts[:, _N_GRAMS:].T
    ngram_probs = ngram_counts / ngram_counts.sum(axis=0)
    background_probs = ngram_probs.mean(axis=1, keepdims=True) + SMOOTHING / _N_GRAMS
    # A word's n-grams of different lengths are highly correlated, so average over the lengths to avoid overcounting.
    log_probs = (
        np.log((1 - SMOOTHING) * ngram_probs + SMOOTHING * background_probs)
        / LONGEST_GRAM
    )
    candidates = script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    mean_log_probs = (ngram_probs * log_probs).sum(axis=0)
    fit_thresholds = mean_log_probs - FIT_DEVIATIONS * np.sqrt(
        (ngram_probs * (log_probs - mean_log_probs) ** 2).sum(axis=0)
    )
    return (
        np.ascontiguousarray(np.pad(log_probs, ((0, 1), (0, 0)))),
        candidates,
        fit_thresholds,
    )


def _identify_languages(
    texts: list[str],
    languages: list[str],
    char_table: dict[str, np.ndarray],
    log_probs: np.ndarray,
    candidates: np.ndarray,
    fit_thresholds: np.ndarray,
    penalty: float,
    min_fit: float,
) -> pa.Array:
    words, word_starts, word_ends = split_by_script(texts, char_table["script"])
    vocab = _ShardVocabulary(words, char_table)
    is_candidate = candidates[vocab.scripts]
    is_known_script = is_candidate.any(axis=1)
    ngram_scores = sum(log_probs.take(ngrams, axis=0) for ngrams in vocab.grams())
    likelihoods = np.where(
        is_candidate,
        np.add.reduceat(ngram_scores, vocab.starts),
        np.finfo(np.float32).min,
    )
    scores = np.maximum(
        likelihoods - likelihoods.max(axis=1, keepdims=True), _EXCLUDED_SCORE
    ).take(words.ids, axis=0)

    span_starts, labels = viterbi_spans(scores, words.offsets, penalty)
    span_offsets = np.append(span_starts, len(scores))
    text_ids = words.text_at(span_starts)
    letter_counts = np.zeros((len(texts), len(languages)))
    np.add.at(
        letter_counts,
        (text_ids, labels),
        segment_sums((vocab.n_letters * is_known_script)[words.ids], span_offsets),
    )
    primary_labels = letter_counts.argmax(axis=1)
    is_primary = labels == primary_labels[text_ids]
    text_scores = np.zeros_like(letter_counts)
    np.add.at(
        text_scores,
        text_ids[is_primary],
        np.add.reduceat(scores, span_starts, dtype=np.float64)[is_primary],
    )
    posterior = np.exp(
        text_scores[np.arange(len(texts)), primary_labels]
        - np.logaddexp.reduce(text_scores, axis=1)
    )
    total_letters = segment_sums(vocab.n_letters[words.ids], words.offsets)
    if min_fit:
        ngrams_per_word = np.add.reduceat(
            sum(ngrams < _N_GRAMS for ngrams in vocab.grams()), vocab.starts
        )
        fit_mask = (likelihoods >= ngrams_per_word[:, None] * fit_thresholds)[
            words.ids, np.repeat(labels, np.diff(span_offsets))
        ]
        fitting_letters = segment_sums(
            vocab.n_letters[words.ids] * fit_mask, words.offsets
        )
        posterior *= fitting_letters >= min_fit * (total_letters - MAX_STRAY_LETTERS)

    lang_codes = pa.array(languages)
    span_fields = [
        word_starts[span_starts],
        word_ends[span_offsets[1:] - 1],
        lang_codes.take(labels),
    ]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "end", "lang"])
    fields = [
        pc.if_else(total_letters > 0, lang_codes.take(primary_labels), UNDETERMINED),
        letter_counts.max(axis=1) / np.maximum(total_letters, 1) * posterior,
        to_list_array(spans, np.searchsorted(span_starts, words.offsets)),
    ]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "spans"])
