"""Map code points to Unicode scripts, and split text into words made of consecutive letters from one script."""

from __future__ import annotations

import sys
import unicodedata
from typing import NamedTuple

import numpy as np

from meterline.llm.batches import lengths_to_offsets, run_start_mask
from meterline.llm.words import TokenizedTexts

# Unicode blocks of widely used scripts. Letters outside these ranges are assigned to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_SCRIPT = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1

# Per code point: script id (NO_SCRIPT for non-word characters), letter flag and lowercase code point.
CHARACTER_FIELDS = [("script", "u1"), ("is_letter", "?"), ("lower", "<u4")]


class ScriptWords(NamedTuple):
    """UTF-32 encoded words with their start and end code point offsets in the source text."""

    words: TokenizedTexts
    starts: np.ndarray
    ends: np.ndarray


def character_table() -> dict[str, np.ndarray]:
    """Build the ``CHARACTER_FIELDS`` lookup for all code points. Combining marks are word characters, not letters."""
    table = {
        name: np.zeros(sys.maxunicode + 1, dtype) for name, dtype in CHARACTER_FIELDS
    }
    table["script"][:] = OTHER_SCRIPT
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table["script"][first : last + 1] = script_id
    table["lower"][:] = np.arange(sys.maxunicode + 1)
    characters = table["lower"].view("<U1")
    table["is_letter"][:] = np.char.isalpha(characters)
    is_word_char = table["is_letter"].copy()
    is_word_char[
        [
            code_point
            for code_point in range(0x3100)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = True
    table["script"][~is_word_char] = NO_SCRIPT
    for code_point in np.flatnonzero(np.char.isupper(characters)):
        table["lower"][code_point] = ord(chr(code_point).lower()[0])
    return table


def split_by_script(texts: list[str], script_lookup: np.ndarray) -> ScriptWords:
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    scripts = script_lookup[code_points]
    boundaries = np.flatnonzero(run_start_mask(scripts))
    is_word = scripts[boundaries[:-1]] != NO_SCRIPT
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_starts)
    words = TokenizedTexts.cut(
        code_points[scripts != NO_SCRIPT].tobytes(),
        4 * lengths_to_offsets(ends - starts),
        offsets,
    )
    base_offsets = np.repeat(text_starts[:-1], words.n_words)
    return ScriptWords(words, starts - base_offsets, ends - base_offsets)
