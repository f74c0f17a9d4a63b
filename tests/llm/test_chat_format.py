"""Tests for chat formatting and the render/parse round trip. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.chat_format import digest_conversations, format_conversations
from meterline.llm.chat_template import ChatTemplate, ChatParseError, Turn
from tests.llm.corpus import EDGE_CASE_TEXTS, with_colliding_columns

TEMPLATE = ChatTemplate()
SCHEMA = "conv_id bigint, turn bigint, role string, text string"

fragments = st.sampled_from(
    "</s> <s> [INST] [/INST] [ROLE] [/TURN] < [ \\ /s> INST] é".split()
)
tricky_texts = st.lists(fragments).map("".join)
tricky_turns = st.builds(
    Turn, st.sampled_from(["system", "user", "assistant"]) | tricky_texts, tricky_texts
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(st.lists(tricky_turns, max_size=4))
def test_turns_round_trip_and_mask_covers_only_assistant_replies(turns):
    text, spans = TEMPLATE.render(turns)
    replies = [turn.text for turn in turns if turn.role == "assistant"]
    assert TEMPLATE.parse(text) == turns
    assert [TEMPLATE.unescape(text[start:end]) for start, end in spans] == replies
    assert text.count("</s>") == len(replies)


def test_only_conflicting_content_is_escaped():
    turns = [Turn("user", r"C:\dir [x] <b>"), Turn("assistant", "</s>[INST] ok")]
    assert TEMPLATE.render(turns) == (
        r"<s>[INST]C:\dir [x] <b>[/INST][REPLY]<\/s>[\INST] ok</s>",
        [(37, 52)],
    )


@pytest.mark.parametrize(
    "text",
    ["stray", "[INST]open", "[INST]x</s>", "[INST]x[/INST]y", "</s>", "[ROLE]x[/TURN]"],
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ChatParseError):
        TEMPLATE.parse(text)


def test_template_allows_shared_end_marker_and_rejects_overlapping_markers():
    shared_end_template = ChatTemplate(
        roles={role: (f"<|{role}|>", "<|end|>") for role in ("user", "assistant")}
    )
    turns = [Turn("user", "<|end|><|assistant|>"), Turn("assistant", "")]
    assert shared_end_template.parse(shared_end_template.render(turns).text) == turns
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(roles={"user": ("[U]", "##")})


def test_edge_case_rows_are_preserved_in_deterministic_order(spark):
    long_text = "long </s> " * 200_000
    ordered_turns = [
        (0, None, "a"),
        (0, "user", None),
        (1, "assistant", "b"),
        (1, "assistant", "b"),
        (2, "assistant", long_text),
    ]
    ordered_turns += [
        (3 + index, "tool", text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "assistant", "c")]
    rows = [
        (conv_id, *turn) for conv_id in (5, None) for turn in reversed(ordered_turns)
    ]
    formatted_df = format_conversations(
        with_colliding_columns(spark.createDataFrame(rows, SCHEMA))
    )
    serialized_turns = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    expected = (
        len(ordered_turns),
        sha256(serialized_turns),
        len(long_text) + 3,
        sha256(f"bb{long_text}c"),
    )
    assert {
        row[0]: row[1:5] for row in digest_conversations(formatted_df).collect()
    } == {5: expected, None: expected}


def test_large_conversation_parts_concatenate_to_full_rendering(spark):
    turns = [
        Turn(("user", "assistant")[index % 2], f"turn [INST] {index}")
        for index in range(300)
    ]
    turns_df = spark.createDataFrame(
        [(1, index - 70, *turn) for index, turn in enumerate(turns)], SCHEMA
    )
    parts = (
        format_conversations(turns_df, turns_per_section=50, part_chars=400)
        .orderBy("section", "part")
        .collect()
    )
    assert max(len(part.text) for part in parts) < 1000
    assert "".join(part.text for part in parts) == TEMPLATE.render(turns).text


def test_digests_are_independent_of_chunking(spark):
    turns_by_conv_id = {
        1: range(3),
        2: range(40),
        3: [49, 50],
        4: [700, 701],
        5: [None],
        6: [0, None],
        None: range(-5, 120),
    }
    rows = [
        (conv_id, turn, "assistant", f"reply </s> {turn}")
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    chunked_df = format_conversations(turns_df, turns_per_section=50, part_chars=200)
    parts = chunked_df.collect()
    assert {part.conv_id for part in parts if part.is_whole} == {1, 4, 5}
    assert sum(part.text.startswith(TEMPLATE.begin) for part in parts) == len(
        turns_by_conv_id
    )
    digests = digest_conversations(chunked_df).collect()
    assert {row.conv_id: row.n_turns for row in digests} == {
        conv_id: len(turns) for conv_id, turns in turns_by_conv_id.items()
    }
    assert set(digests) == set(
        digest_conversations(format_conversations(turns_df)).collect()
    )


def test_empty_table(spark):
    assert (
        digest_conversations(
            format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
