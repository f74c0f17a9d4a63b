"""Tests that lattice tokenization matches SentencePiece token IDs and that decoding restores the text."""

from collections import Counter
from itertools import product
from random import Random

import pytest

from meterline.llm.piece_coding import decode_ids, encode_documents
from meterline.llm.piece_lattice import segment_words
from meterline.llm.piece_model import PieceModel, build_piece_table
from meterline.llm.queries import PIECE_MODEL_FILE, document_pieces
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support.plans import run_with_large_data_settings


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel.load(tokenizer_dir / PIECE_MODEL_FILE)


def generate_edge_case_texts(model):
    """Generate random piece concatenations, character runs with tied merges, and words too long for a lattice."""
    rng, pieces = Random(1), list(model.ids)
    concatenated = [
        "".join(rng.choices(pieces[: rng.choice([300, 32000])], k=60))
        for _ in range(100)
    ]
    char_runs = [
        "".join(f"x{character * length}" for length in range(1, 40))
        for character in " -=a.\n"
    ]
    space_runs = [" " * length for length in (1, 14, 15, 16, 17, 31, 600)]
    long_texts = [
        "ab" * 50_000,
        f"a {'ing' * 100}é\U0010ffff",
        " ".join(random_words(rng, 500_000)),
    ]
    return [
        *concatenated,
        *char_runs,
        *space_runs,
        *long_texts,
        "<s> </s> <unk> <0x41>",
    ]


@pytest.mark.parametrize("broadcast_words", [0, 300])
def test_token_ids_match_sentencepiece_and_round_trip(spark, model, broadcast_words):
    rows = [
        *with_edge_case_rows(generate_edge_case_texts(model)),
        (1, "another text under the same id"),
    ]
    encoded_df = encode_documents(
        make_documents_df(spark, rows), model, broadcast_words
    )
    actual = (
        encoded_df.filter("round_trip")
        .select("doc_id", "ids", decode_ids("ids", model))
        .collect()
    )
    expected = Counter(
        (doc_id, tuple(model.processor.encode(text or "")), text or "")
        for doc_id, text in rows
    )
    assert (
        Counter((doc_id, tuple(ids), text) for doc_id, ids, text in actual) == expected
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = Random(2)
    scores = {
        "".join(letters): -rng.uniform(1, 9)
        for n in (1, 2, 3)
        for letters in product("ab", repeat=n)
    }
    ids = {piece: piece_id for piece_id, piece in enumerate(scores, 300)}

    def list_splits(word):
        prefixes = [piece for piece in scores if word.startswith(piece)]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in list_splits(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    words = ["".join(letters) for letters in product("ab", repeat=7)]
    pieces_df = spark.createDataFrame(build_piece_table(ids, scores, is_bpe=False))
    rows = [(word, list(range(len(word) + 1))) for word in [*words, "aéb"]]
    actual = dict(
        segment_words(
            spark.createDataFrame(rows, "word string, places array<int>"),
            pieces_df,
            3,
            3,
        ).collect()
    )
    assert actual["aéb"] == [ids["a"], 3 + 0xC3, 3 + 0xA9, ids["b"]]
    for word in words:
        pieces = [list(ids)[piece_id - 300] for piece_id in actual[word]]
        assert "".join(pieces) == word
        assert sum(map(scores.get, pieces)) == pytest.approx(
            max(sum(map(scores.get, split)) for split in list_splits(word))
        )


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    hello_ids = model.processor.encode("Hello")
    rows = [
        (None,),
        ([],),
        ([1, *hello_ids, None, -5, 10**6, 2],),
        ([model.first_byte_id + 0xC3],),
    ]
    texts = (
        spark.createDataFrame(rows, "ids array<int>")
        .coalesce(1)
        .select(decode_ids("ids", model))
        .collect()
    )
    assert [text for (text,) in texts] == ["", "", "Hello", "\ufffd"]


def test_literal_whitespace_marker_does_not_round_trip(spark, model):
    [row] = encode_documents(
        make_documents_df(spark, [(1, "a\u2581b")]), model
    ).collect()
    assert (row.ids, row.round_trip) == (model.processor.encode("a b"), False)


def test_lattice_aggregation_avoids_shuffle(spark, model):
    _, plans = run_with_large_data_settings(
        spark,
        lambda *_: encode_documents(
            make_documents_df(spark, [(1, "some words")]), model
        ),
        "",
    )
    plan_lines = plans.splitlines()
    final_agg_index, partial_agg_index = (
        i for i, line in enumerate(plan_lines) if "collect_list(struct(target" in line
    )
    assert partial_agg_index == final_agg_index + 1


def test_empty_input_returns_no_rows(spark, model):
    assert encode_documents(make_documents_df(spark, []), model).collect() == []


def test_document_pieces_on_sample_data(spark, model, small_dir):
    rows = document_pieces(spark, small_dir).orderBy("doc_id").collect()
    expected = model.processor.encode(
        [text for (text,) in read_sample_rows(small_dir, "documents", "text")]
    )
    assert [row[1:] for row in rows] == [(len(ids), ids, True) for ids in expected]
