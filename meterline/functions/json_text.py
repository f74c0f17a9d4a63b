"""Strict JSON parsing that preserves value types and returns null for malformed input.

Values are kept as text, so they don't have to fit a Spark type. Spark's reader returns strings unquoted and all other
values as JSON. To distinguish the two, every string is prefixed with a one-character tag before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    concat,
    from_json,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

_UNLIMITED = str(2**31 - 1)
# Spark's JSON reader rejects very long strings by default.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": _UNLIMITED}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
    **UNLIMITED_STRING_OPTIONS,
}
_STRING_TAG = "s"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_NEXT_BRACKET_PATTERN = r'(?s)\G(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+[\[\]{}]'
_MAX_SAFE_BRACKETS = 900
_TRUNCATION_DEPTH = 100


def parse_object_members(text: Column, *names: str) -> Column:
    """Parse the named members of a JSON object into a struct of tagged values, or null if it is not a valid object.

    Spark can validate JSON of any depth, but can't return a value nested 1,000 levels deep. Input with enough
    brackets to reach that depth is validated in full, then parsed with its deeply nested containers emptied.
    """
    is_safe_depth = regexp_count(text, lit(r"[\[{]")) < _MAX_SAFE_BRACKETS
    return _parse_members(
        when(is_safe_depth, text).when(
            _parse_members(text).isNotNull(), _truncate_nesting(text)
        ),
        *names,
    )


def elements(value: Column) -> Column:
    """Return the tagged elements of a tagged array, or null if the value is not an array. JSON nulls become nulls."""
    return when(
        value.startswith("["), from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
    )


def string_value(value: Column) -> Column:
    """Return the text of a tagged value if it is a JSON string, otherwise null."""
    return when(
        value.startswith(_STRING_TAG), substring(value, len(_STRING_TAG) + 1, 2**31 - 1)
    )


def integer_text(value: Column) -> Column:
    """Return the digits of a tagged value if it is an integer of any length, otherwise null."""
    return when(value == "-0", "0").when(value.rlike(r"^-?[0-9]+\z"), value)


def _parse_members(text: Column, *names: str) -> Column:
    """Parse the named members, rejecting trailing content after the first value, which Spark's parsers ignore.

    The input is parsed as the first element of an array whose second element is a sentinel, which is reached only if
    there is no trailing content. The input can't spoof the sentinel, since all of its own keys are tagged.
    """

    def build_fields_ddl(prefix: str) -> str:
        return ", ".join(
            [*(f"`{prefix}{name}` string" for name in names), "_seal boolean"]
        )

    wrapped = concat(
        lit("["),
        regexp_replace(text, _STRING_PATTERN, f'"{_STRING_TAG}$1'),
        lit(',{"_seal":true}]'),
    )
    parsed = from_json(
        wrapped, f"array<struct<{build_fields_ddl(_STRING_TAG)}>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(
        array(parsed), lambda values: (size(values) == 2) & get(values, 1)["_seal"]
    )
    return get(get(validated, 0), 0).cast(f"struct<{build_fields_ddl('')}>")


def _truncate_nesting(text: Column) -> Column:
    """Limit the nesting of valid JSON by emptying the arrays and objects at ``_TRUNCATION_DEPTH``."""

    def truncate(chunks: Column) -> Column:
        indexed = transform(
            chunks,
            lambda chunk, index: struct(index.alias("place"), chunk.alias("piece")),
        )
        opening, closing = (
            F.filter(indexed, lambda entry: entry.piece.rlike(pattern))
            for pattern in (r"[\[{]\z", r"[\]}]\z")
        )
        # Derive a bracket's depth from its index among all brackets and its rank among the opening or closing ones.
        entries = concat(
            transform(
                opening,
                lambda entry, rank: when(
                    2 * rank - entry.place < _TRUNCATION_DEPTH, entry
                ),
            ),
            transform(
                closing,
                lambda entry, rank: _truncate_entry(entry, entry.place - 2 * rank),
            ),
        )
        return array_join(sort_array(array_compact(entries)).piece, "")

    return transform(
        array(regexp_extract_all(text, lit(_NEXT_BRACKET_PATTERN), 0)), truncate
    )[0]


def _truncate_entry(entry: Column, depth: Column) -> Column:
    bracket_only = entry.withField("piece", right(entry.piece, lit(1)))
    return when(depth < _TRUNCATION_DEPTH, entry).when(
        depth == _TRUNCATION_DEPTH, bracket_only
    )
