"""Tests for Viterbi decoding against exhaustive search, and for language identification on unseen text."""

import zlib
from itertools import product
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from meterline.llm.batches import lengths_to_offsets
from meterline.llm.language_id import LanguageIdentifier, viterbi_spans
from meterline.llm.queries import document_languages
from tests.llm.corpus import make_documents_df, read_sample_rows, with_colliding_columns

SENTENCES = {
    "de": "Über Nacht fällt der Schnee auf die Dächer und morgens gehen wir durch den weißen Wald zur Schule",
    "en": "The weather was bright with thin clouds while they walked through the town thinking of nothing",
    "hi": "आज मौसम बहुत अच्छा है और हम बाहर घूमने जा रहे हैं",
    "ja": "今日は天気が良いので、みんなで公園を散歩します",
    "ru": "Сегодня хорошая погода и мы идём гулять по старому городу",
    "zh": "今天天气很好，我们一起去公园散步",
}


def make_labelled_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "unlabelled"),
        ("und", "unknown"),
        ("en", None),
        ("digits", "123"),
    ]
    return LanguageIdentifier.train(
        make_labelled_df(
            spark, [*SENTENCES.items(), *SENTENCES.items(), *edge_case_rows]
        )
    )


def predict_languages(spark, model, texts):
    return [
        row[0]
        for row in make_documents_df(spark, enumerate(texts))
        .select(model.identify("text"))
        .collect()
    ]


@pytest.mark.parametrize("penalty", [0.0, 1.0, 3.0])
def test_viterbi_finds_optimal_path_for_each_text(penalty):
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(rng.integers(0, 7, 30))
    scores = -rng.integers(0, 5, (offsets[-1], 3)).astype(np.float32)
    span_starts, labels = viterbi_spans(scores, offsets, penalty)
    path = np.repeat(labels, np.diff([*span_starts, offsets[-1]]))

    def score_path(start, labelling):
        n_switches = sum(prev != curr for prev, curr in zip(labelling, labelling[1:]))
        return (
            sum(scores[pos, label] for pos, label in enumerate(labelling, start))
            - penalty * n_switches
        )

    for start, end in zip(offsets, offsets[1:]):
        best_score = max(
            score_path(start, labelling)
            for labelling in product(range(3), repeat=end - start)
        )
        assert score_path(start, path[start:end]) == best_score


def test_detects_language_spans_in_multilingual_text(spark, model):
    languages = ["en", "de", "ru", "hi", "en", "zh", "ja"]
    text = "😀 " + ". ".join(SENTENCES[lang] for lang in languages)
    [prediction] = predict_languages(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in prediction.spans] == [
        (x, SENTENCES[x]) for x in languages
    ]
    assert prediction.lang == "en" and 0.3 < prediction.score < 0.6


def test_single_foreign_word_switches_language_only_if_script_differs(spark, model):
    same_script, mixed_script = predict_languages(
        spark,
        model,
        [SENTENCES["en"].replace("thin", word, 1) for word in ("Wald", "мир")],
    )
    assert [span.lang for span in same_script.spans] == ["en"]
    assert [span.lang for span in mixed_script.spans] == ["en", "ru", "en"]


def test_text_without_letters_or_in_unknown_script_scores_zero(spark, model):
    assert model.languages == sorted(SENTENCES)
    *non_alphabetic, greek = predict_languages(
        spark, model, [None, "", "12 + 3 = ½ 😀", "\u0301", "καλημέρα"]
    )
    assert [(prediction.lang, prediction.score) for prediction in non_alphabetic] == [
        ("und", 0)
    ] * 4
    assert greek.lang in SENTENCES and greek.score == 0


def test_long_text_is_classified_without_truncation(spark, model):
    [prediction] = predict_languages(
        spark, model, [f"{SENTENCES['en']} " * 4000 + f"{SENTENCES['de']} " * 6000]
    )
    assert (prediction.lang, [span.lang for span in prediction.spans]) == (
        "de",
        ["en", "de"],
    )


def test_filters_out_unidentified_documents(spark, model):
    docs_df = make_documents_df(
        spark,
        [*[(1, SENTENCES["ru"])] * 2, (None, "the town"), (2, "§ 1"), (3, "καλημέρα")],
    )
    identified_df = model.keep_identified(docs_df)
    assert (identified_df.columns, [row.doc_id for row in identified_df.collect()]) == (
        docs_df.columns,
        [1, 1, None],
    )


def test_drops_unknown_languages_and_noise_despite_known_label(spark, sample_dir):
    # Synthetic samples: Finnish, Polish and random letters.
    rng = Random(1)
    unknown_texts = [
        "Eilen satoi koko päivän, joten jäimme kotiin lukemaan kirjoja ja juomaan kuumaa kahvia",
        "Wczoraj przez cały dzień padał deszcz, więc zostaliśmy w domu i czytaliśmy książki",
        " ".join(
            "".join(rng.choices(ascii_lowercase, k=rng.randrange(2, 10)))
            for _ in range(60)
        ),
    ]
    prose_rows = [
        row
        for row in read_sample_rows(sample_dir, "documents", "lang", "text")
        if row[1].count(". ") > 2
    ]
    docs_df = make_labelled_df(
        spark, [*prose_rows, *(("en", text) for text in unknown_texts)]
    )
    identified_df = LanguageIdentifier.train(docs_df).keep_identified(docs_df)
    assert [
        tuple(row) for row in identified_df.select("lang", "text").collect()
    ] == prose_rows


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = LanguageIdentifier.train(make_labelled_df(spark, []))
    assert predict_languages(spark, untrained_model, ["some words"]) == [("und", 0, [])]
    assert predict_languages(spark, untrained_model, []) == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in true_labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
