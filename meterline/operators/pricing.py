"""Credit pricing based on an account's service level."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, unix_date, when

from meterline.operators.joins import join_lookup

# The separately priced service level, and the usage type under which credits are billed.
STANDARD_LEVEL = "Standard"
COMPUTE_USAGE = "compute"

_N_PLACES = 3
_BEFORE_STANDARD, _IS_STANDARD, _AFTER_STANDARD = range(_N_PLACES)


@dataclass(frozen=True)
class PriceList:
    """USD prices per credit, in whole cents, for the standard service level and for all other levels."""

    standard: Decimal = Decimal("2")
    other: Decimal = Decimal("3.7")

    def __post_init__(self) -> None:
        for price in (self.standard, self.other):
            if not 0 <= price < 100 or price != round(price, 2):
                raise ValueError(
                    f"A price must be whole cents from 0 to 99.99, not {price}"
                )

    def at_level(self, service_level: Column) -> Column:
        """Return the price for a service level, matched exactly. A null level counts as non-standard."""
        return (
            when(service_level == STANDARD_LEVEL, self.standard)
            .otherwise(self.other)
            .cast("decimal(4,2)")
        )

    def at_mark(self, rank_key: Column) -> Column:
        """Return the price for an account's maximum :func:`price_rank_key`, or 0 if it is null (never billed)."""
        is_standard = pmod(rank_key, _N_PLACES) == _IS_STANDARD
        return (
            when(rank_key.isNull(), 0)
            .when(is_standard, self.standard)
            .otherwise(self.other)
            .cast("decimal(4,2)")
        )


LIST_PRICES = PriceList()


def price_rank_key() -> Column:
    """Encode a billing row's date and service level as one integer. An account's maximum key determines its price.

    The price depends on the maximum level on the latest date, so the key only records whether a level sorts before,
    equal to or after the standard one. A numeric ``max`` uses hash aggregation; a string ``max`` needs a sort.
    """
    level = col("service_level")
    level_rank = when(level > STANDARD_LEVEL, _AFTER_STANDARD).when(
        level == STANDARD_LEVEL, _IS_STANDARD
    )
    return unix_date("usage_date").cast("long") * _N_PLACES + level_rank.otherwise(
        _BEFORE_STANDARD
    )


def with_price(
    df: DataFrame,
    billing: DataFrame,
    prices: PriceList = LIST_PRICES,
    one_per_account: bool = False,
) -> DataFrame:
    """Add each account's ``price`` as of its latest date in ``billing``, or 0 if it has no billing rows.

    Set ``one_per_account`` if ``df`` is aggregated to one row per account. There is then no key skew, and the join
    reuses the shuffles from both aggregations.
    """
    rank_keys = billing.groupBy("account").agg(F.max(price_rank_key()).alias("mark"))
    joined = (
        df.join(rank_keys, "account", "left")
        if one_per_account
        else join_lookup(df, rank_keys, ["account"])
    )
    return joined.withColumn("price", prices.at_mark(col("mark"))).drop("mark")


def filter_compute_charges(billing: DataFrame) -> DataFrame:
    """Return the billing rows that charge for credits."""
    return billing.filter(col("usage_type") == COMPUTE_USAGE)
