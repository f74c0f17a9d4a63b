"""Strict parsing of single CSV records and their fields. Malformed input becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# An RFC 4180 field: either quoted with inner quotes doubled, or unquoted with no quotes, commas or line breaks.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_CREDITS_PATTERN = r"\A-?\d{1,14}(?:\.\d{1,4})?\z"


def parse_csv_fields(line: Column, n_fields: int) -> Column:
    """Split a record into unquoted fields. Return null if quoting is invalid or the field count is not ``n_fields``.

    ``from_csv`` repairs broken quoting and pads short records, so it would accept corrupt lines.
    """
    well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )
    return when(well_formed, fields)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_time(field: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, or return null if it is invalid."""
    return when(field.rlike(_TIME_PATTERN), field.try_cast("timestamp_ntz"))


def parse_credits(field: Column) -> Column:
    """Parse a plain decimal number with up to 14 integer digits and 4 fractional digits."""
    return when(field.rlike(_CREDITS_PATTERN), field.try_cast("decimal(18,4)"))
