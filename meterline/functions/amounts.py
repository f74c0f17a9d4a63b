"""Exact arithmetic on credits, bytes and money.

Amounts are summed as decimals, so results don't depend on row order. A division is kept as a
:class:`Ratio` until it is rounded, sorted or converted to a double.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    lit,
    signum,
    struct,
    try_divide,
    try_mod,
    when,
)

CREDITS = "decimal(38,4)"
MONEY = "decimal(38,2)"
BYTES_PER_GB = 1073741824

# Scale 6 fits the product of credits (scale 4) and a price (scale 2).
EXACT_DECIMAL = "decimal(38,6)"
_SMALL_EXACT_DECIMAL = "decimal(17,6)"


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``. Nulls and empty sums count as 0."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def credit_total(
    amount: Column | str = "credits_used", where: Column | None = None
) -> Column:
    """Return :func:`total` cast to the output type for credits."""
    return total(amount, where).cast(CREDITS)


def money_total(
    amount: Column | str = "usage_in_currency", where: Column | None = None
) -> Column:
    """Return :func:`total` cast to the output type for dollars."""
    return total(amount, where).cast(MONEY)


def safe_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide as doubles, because decimal division loses precision. Return null if the divisor is 0."""
    return try_divide(dividend.cast("double"), lit(divisor).cast("double")) + 0.0


def share_pct(part: Column, whole: Column) -> Column:
    return safe_divide(part, whole) * 100


def change_pct(new: Column, old: Column) -> Column:
    return share_pct(new - old, old)


def signed_log_scale(value: Column) -> Column:
    """Scale linearly near 0 and logarithmically far from it. Spark's ``asinh`` alone overflows on large negatives."""
    return signum(value) * asinh(F.abs(value))


def bytes_to_gb(size: Column) -> Column:
    return safe_divide(size, BYTES_PER_GB)


@dataclass(frozen=True)
class Ratio:
    """An exact fraction of two decimal expressions. Evaluates to null when the denominator is 0."""

    numerator: Column
    denominator: Column

    @classmethod
    def of(cls, numerator: Column, denominator: Column | int = 1) -> Ratio:
        return cls(numerator.cast(EXACT_DECIMAL), lit(denominator).cast(EXACT_DECIMAL))

    @classmethod
    def unpack(cls, packed: Column) -> Ratio:
        return cls(packed["numerator"], packed["denominator"])

    def pack(self) -> Column:
        """Pack the fraction into a single struct column for storage."""
        return struct(
            self.numerator.alias("numerator"), self.denominator.alias("denominator")
        )

    def __neg__(self) -> Ratio:
        return Ratio(-self.numerator, self.denominator)

    def over(self, divisor: Column | int) -> Ratio:
        return Ratio.of(self.numerator, self.denominator * divisor)

    def change_pct_from(self, old: Column) -> Ratio:
        """Return the percentage change from ``old`` to this value."""
        base = old * self.denominator
        return Ratio.of((self.numerator - base) * 100, base)

    def double(self) -> Column:
        return safe_divide(self.numerator, self.denominator)

    def rounded(self, scale: int) -> Column:
        """Round half away from zero to ``scale`` decimal places (at most five).

        Decimal division rounds at the sixth place, and double rounding can be off by one in the last digit.
        Truncating the exact value to one extra place before rounding avoids that error.
        """
        shifted = Ratio(self.numerator * 10 ** (scale + 1), self.denominator)
        return (shifted.truncated() * Decimal(1).scaleb(-scale - 1)).cast(
            f"decimal(38,{scale})"
        )

    def remainder(self) -> Column:
        return try_mod(self.numerator, self.denominator)

    def truncated(self) -> Column:
        """Return the integer part of the value, truncated toward zero."""
        return try_divide(self.numerator - self.remainder(), self.denominator)

    def sort_key(self) -> Column:
        """Return a sort key made of the integer part and the fractional part to 21 decimal places.

        The denominator must be positive and below 10^11, which covers days per month times bytes per GB.
        """
        fractional_part = self.remainder().cast(
            _SMALL_EXACT_DECIMAL
        ) / self.denominator.cast(_SMALL_EXACT_DECIMAL)
        return struct(self.truncated().alias("whole"), fractional_part.alias("rest"))
