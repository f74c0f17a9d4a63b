"""String formatting for numbers and table cells."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    format_number,
    greatest,
    length,
    lit,
    lpad,
    rpad,
    when,
)

from meterline.functions.amounts import Ratio

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def format_decimal(value: Ratio, scale: int) -> Column:
    """Format the exact value rounded half away from zero, with thousands separators and no negative zero."""
    return format_number(value.rounded(scale), scale)


def format_amount(value: Ratio, unit: Column) -> Column:
    """Format gigabytes with three decimal places and all other units with two."""
    return when(unit == "GB", format_decimal(value, 3)).otherwise(
        format_decimal(value, 2)
    )


def format_percent(value: Ratio) -> Column:
    """Format a percentage with one decimal place, or as ``n/a`` if it is null (no baseline to compare with)."""
    return coalesce(concat(format_decimal(value, 1), lit("%")), lit("n/a"))


def format_fixed_width(value: Column, format_mask: str) -> Column:
    """Format a double using a mask such as ``999,999.00``, right-aligned with room for a sign, or as ``#`` on overflow.

    Spark's ``to_char`` would drop the sign, and treats extra decimal places as an overflow instead of rounding them.
    """
    scale = len(format_mask.partition(".")[2])
    # Cast to scale 8 first to remove floating-point error, so that half a cent always rounds away from 0.
    rounded = F.round(value.try_cast("decimal(30,8)"), scale)
    text = lpad(format_number(rounded, scale), len(format_mask) + 1, " ")
    fits_width = F.abs(rounded) < 10 ** format_mask.count("9")
    return when(fits_width, text).when(
        value.isNotNull(), " " + re.sub(r"\d", "#", format_mask)
    )


def pad_right(text: Column, width: int) -> Column:
    """Right-pad with spaces to ``width`` code points. Unlike ``rpad``, this never truncates longer strings."""
    return rpad(text, greatest(length(text), lit(width)), " ")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))
