"""Current and historical credit prices per account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from meterline.functions.amounts import (
    MONEY,
    Ratio,
    credit_total,
    money_total,
    safe_divide,
    total,
)
from meterline.functions.dates import next_year_month, year_month
from meterline.operators.joins import stack
from meterline.operators.pricing import (
    LIST_PRICES,
    PriceList,
    filter_compute_charges,
    price_rank_key,
)
from meterline.operators.series import aggregate_daily_credits
from meterline.periods import DEFAULT_AS_OF
from meterline.sources.catalog import BILLING, METERING, DataDir

_COST_TYPE = "decimal(38,5)"


def credit_price(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Return each account's price per credit, based on the maximum service level on its latest billed date.

    Accounts that are metered but have never been billed get a price of 0 and are flagged ``rate_missing``.
    """
    billing_df = BILLING.read(spark, data_dir, last=as_of)
    levels_df = billing_df.groupBy("account", "service_level").agg(
        F.max("usage_date").alias("level_date")
    )
    metered_accounts_df = (
        METERING.read(spark, data_dir, last=as_of).select("account").distinct()
    )
    account_groups = stack(levels_df, metered_accounts_df).groupBy("account")
    latest_df = account_groups.agg(
        F.max(struct("level_date", "service_level")).alias("latest")
    )
    rate_missing = col("level_date").isNull()
    price = (
        when(rate_missing, 0)
        .otherwise(prices.at_level(col("service_level")))
        .cast("decimal(4,2)")
    )
    return latest_df.select("account", "latest.*").withColumns(
        {"price": price, "rate_missing": rate_missing}
    )


def service_level_history(
    spark: SparkSession, data_dir: DataDir, prices: PriceList = LIST_PRICES
) -> DataFrame:
    """Build an SCD Type 2 history of service level and price per account. ``valid_to`` is exclusive, null if current."""
    date_window = Window.partitionBy("account").orderBy("valid_from")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_df = (
        BILLING.read(spark, data_dir)
        .filter(col("service_level").isNotNull())
        .groupBy("account", col("usage_date").alias("valid_from"))
        .agg(F.max("service_level").alias("service_level"))
    )
    numbered_df = daily_df.withColumns(
        {
            "previous_level": lag("service_level").over(date_window),
            "day_no": row_number().over(date_window),
            "end_no": count("*").over(unbounded_window) + 1,
        }
    )
    return numbered_df.filter(
        ~col("service_level").eqNullSafe(col("previous_level"))
    ).select(
        "account",
        "valid_from",
        lead("valid_from").over(date_window).alias("valid_to"),
        "service_level",
        "previous_level",
        prices.at_level(col("service_level")).alias("price"),
        (coalesce(lead("day_no").over(date_window), "end_no") - col("day_no"))
        .cast("int")
        .alias("n_days"),
    )


def cost_at_daily_price(
    spark: SparkSession, data_dir: DataDir, prices: PriceList = LIST_PRICES
) -> DataFrame:
    """Compute monthly cost both at the service level in effect each day and at the latest service level.

    ``unpriced_credits`` are credits used before the account was first billed.
    """
    rank_keys_df = (
        BILLING.read(spark, data_dir)
        .groupBy("account", "usage_date")
        .agg(F.max(price_rank_key()).alias("mark"))
    )
    # The price rank key (``mark``) increases with the date, so its running maximum acts as an as-of join.
    running_window = Window.partitionBy("account").orderBy("usage_date")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_df = stack(
        aggregate_daily_credits(METERING.read(spark, data_dir), "account"), rank_keys_df
    ).withColumns(
        {
            "price": prices.at_mark(F.max("mark").over(running_window)),
            "latest_price": prices.at_mark(F.max("mark").over(unbounded_window)),
        }
    )
    credits = col("credits")
    month_groups = daily_df.filter(credits.isNotNull()).groupBy(
        "account", year_month("usage_date").alias("month")
    )
    return month_groups.agg(
        credit_total(credits).alias("credits"),
        total(credits * col("price")).cast(_COST_TYPE).alias("cost"),
        total(credits * col("latest_price"))
        .cast(_COST_TYPE)
        .alias("cost_at_latest_price"),
        credit_total(credits, col("price") == 0).alias("unpriced_credits"),
    )


def price_volume_split(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Decompose the month-over-month change in billed compute cost into volume and price effects.

    The volume effect is the credit change at the prior month's price, in whole cents. The price effect is the remainder.
    """
    month_window = Window.partitionBy("account").orderBy("month")
    monthly_df = (
        filter_compute_charges(BILLING.read(spark, data_dir))
        .groupBy("account", year_month("usage_date").alias("month"))
        .agg(credit_total("quantity").alias("credits"), money_total().alias("cost"))
        .filter(col("credits") > 0)
        .withColumn(
            "before", lag(struct("month", "credits", "cost")).over(month_window)
        )
        .filter(next_year_month(col("before.month")) == col("month"))
    )
    credit_change = col("credits") - col("before.credits")
    effects_df = monthly_df.withColumns(
        {
            "effective_price": safe_divide(col("cost"), col("credits")),
            "cost_change": (col("cost") - col("before.cost")).cast(MONEY),
            "volume_effect": Ratio.of(
                credit_change * col("before.cost"), col("before.credits")
            ).rounded(2),
        }
    )
    return effects_df.withColumn(
        "price_effect", col("cost_change") - col("volume_effect")
    ).drop("before")
