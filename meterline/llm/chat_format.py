"""Render tables of chat turns as training text with loss masks, and parse that text back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
)

from meterline.llm.chat_template import ChatTemplate, Turn
from meterline.llm.frames import map_rows
from meterline.operators.joins import stack

TURNS_PER_SECTION = 1024
PART_CHARS = 2**20

_SECTION = ("conv_id", "section")
_PARTS_SCHEMA = (
    "conv_id bigint, section bigint, part bigint, is_whole boolean, "
    "text string, loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGEST_FIELDS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_section: int = TURNS_PER_SECTION,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as ``text`` with its ``loss_spans``.

    A typical conversation produces one row, flagged ``is_whole``. A very large one is distributed across tasks in
    sections of ``turns_per_section`` turn numbers, and each section is split at turn boundaries into parts of about
    ``part_chars`` characters. Concatenating a conversation's texts in ``section`` and ``part`` order gives its full
    rendering, and each part has passed a round-trip check. The text is shuffled once.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept. A null role or text
    is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section), group in groupby(rows, itemgetter(0, 1)):
            first_row = next(group)
            last_section = first_row[2]
            is_first_section = last_section is not None
            section_turns = (
                Turn(*row[3:])
                for row in (group if is_first_section else chain([first_row], group))
            )
            for part_index, (part, is_last) in enumerate(
                _parts(section_turns, part_chars)
            ):
                is_conversation_start = is_first_section and part_index == 0
                is_whole = is_conversation_start and is_last and section == last_section
                yield conv_id, section, part_index, is_whole, *template.render(
                    part, is_conversation_start
                )

    section = coalesce(expr(f"turn div {turns_per_section:d}"), lit(2**63 - 1)).alias(
        "section"
    )
    cleaned_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    cleaned_df = turns.select(
        col("conv_id").cast("bigint"), section, "turn", *cleaned_cols
    )
    # Union in a marker row that sorts to the start of each conversation's first section, to avoid joining the text rows.
    markers_df = cleaned_df.groupBy("conv_id").agg(
        F.min("section").alias("section"), F.max("section").alias("last_section")
    )
    sort_cols = asc_nulls_last("last_section"), asc_nulls_last("turn"), "role", "text"
    sorted_df = (
        stack(cleaned_df, markers_df)
        .repartition(*_SECTION)
        .sortWithinPartitions(*_SECTION, *sort_cols)
    )
    return map_rows(
        sorted_df.select(*_SECTION, "last_section", "role", "text"),
        render_partition,
        _PARTS_SCHEMA,
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse :func:`format_conversations` output into per-conversation counts and hashes to compare with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text within the loss spans. Single-part conversations are hashed map-side.
    Hashing is order-dependent, so the parts of a multi-part conversation stream sequentially through one task.
    """

    def digest_map_side(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *part_key, is_whole, text, loss_spans in rows:
            if is_whole:
                yield *part_key, is_whole, None, None, _digest_conversation(
                    [(text, loss_spans)], template
                )
            else:
                yield *part_key, is_whole, text, loss_spans, None

    def digest_reduce_side(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, digest), parts in groupby(rows, itemgetter(0, 1)):
            yield conv_id, *(
                digest.values()
                if digest
                else _digest_conversation((part[2:] for part in parts), template)
            )

    parts_df = formatted_df.select(*_SECTION, "part", "is_whole", "text", "loss_spans")
    partial_df = map_rows(
        parts_df, digest_map_side, f"{_PARTS_SCHEMA}, digest struct<{_DIGEST_FIELDS}>"
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        *_SECTION, "part"
    )
    reduce_input_df = sorted_df.select("conv_id", "digest", "text", "loss_spans")
    return map_rows(
        reduce_input_df, digest_reduce_side, f"conv_id bigint, {_DIGEST_FIELDS}"
    )


def _digest_conversation(
    parts: Iterable[tuple[str, list[dict]]], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, loss_spans in parts:
        turns = template.parse(text)
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in loss_spans
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _parts(turns: Iterable[Turn], part_chars: int) -> Iterator[tuple[list[Turn], bool]]:
    """Group consecutive turns into parts of about ``part_chars`` characters, yielding ``(part, is_last)`` pairs."""
    part, size = [], 0
    for turn in turns:
        if part and size >= part_chars:
            yield part, False
            part, size = [], 0
        part.append(turn)
        size += len(turn.role) + len(turn.text) + 1
    yield part, True
