"""Trend rows computed with the legacy report's formulas, including their known bugs.

These exist to help reconcile old figures when migrating to the corrected report. Nothing else should depend on them.
The legacy formulas differ as follows:

* Months are filtered by month number only, so months from earlier years are included.
* The forecast adds the mean per *row* rather than the mean per day, for each day after the last usage.
* The percentage change is multiplied by the price twice.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from meterline.functions.amounts import (
    EXACT_DECIMAL,
    Ratio,
    bytes_to_gb,
    share_pct,
    total,
)
from meterline.functions.dates import year_month
from meterline.operators.joins import join_lookup
from meterline.operators.pricing import LIST_PRICES, PriceList, with_price
from meterline.operators.trend import in_open_month
from meterline.periods import DEFAULT_AS_OF, Period, month_end, month_start
from meterline.sources.catalog import BILLING, METERING, STORAGE, DataDir
from meterline.sources.workspace import materialize

# Key, credits and forecast of the placeholder month that the legacy account row uses as a fallback.
PLACEHOLDER_KEY = 10990101
PLACEHOLDER_CREDITS = Decimal("0.01")
PLACEHOLDER_FORECAST = Decimal("0.1")

# The legacy storage row defines the prior month as the month containing the as-of date minus this lookback.
STORAGE_LOOKBACK = timedelta(days=30)


def account_trend_as_written(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Compute the legacy account trend, which compares each account's two *oldest* eligible months.

    The placeholder is ordered after all real months, so it becomes the current month if an account has only one.
    """
    month = when(_is_eligible(as_of), year_month("usage_date")).alias("month")
    monthly_totals = _aggregate_months(
        _read_metering(spark, data_dir, as_of), as_of, "account", month
    )
    placeholder = struct(
        lit(PLACEHOLDER_KEY).alias("month"),
        lit(PLACEHOLDER_CREDITS).cast(EXACT_DECIMAL).alias("credits"),
        Ratio.of(lit(PLACEHOLDER_FORECAST)).pack().alias("forecast"),
    )
    eligible = collect_list(
        when(col("month").isNotNull(), struct("month", "credits", "forecast"))
    )
    sorted_months = concat(sort_array(eligible), array(placeholder, placeholder))
    month_pairs = monthly_totals.groupBy("account").agg(
        sorted_months[1].alias("current"), sorted_months[0].alias("prior")
    )

    return with_price(
        month_pairs,
        BILLING.read(spark, data_dir, last=as_of),
        prices,
        one_per_account=True,
    ).select(
        "account",
        col("current.month").alias("current_key"),
        col("prior.month").alias("prior_key"),
        *_build_metric_columns(
            col("current.credits"),
            Ratio.unpack(col("current.forecast")),
            col("prior.credits"),
        ),
    )


def name_trend_as_written(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Compute the legacy trend per warehouse or service, comparing the account's newest and oldest eligible months.

    If a name has no credits in the oldest month, ``change_pct`` falls back to its forecast.
    """
    eligible = _read_metering(spark, data_dir, as_of).filter(_is_eligible(as_of))
    monthly_totals = _aggregate_months(
        eligible, as_of, "account", "name", year_month("usage_date").alias("month")
    )
    month_struct = struct("month", "credits", "forecast")
    name_bounds = materialize(
        monthly_totals.groupBy("account", "name").agg(
            F.max(month_struct).alias("newest"), F.min(month_struct).alias("oldest")
        )
    )
    account_bounds = name_bounds.groupBy("account").agg(
        F.max("newest.month").alias("current"), F.min("oldest.month").alias("prior")
    )
    accounts = with_price(
        account_bounds,
        BILLING.read(spark, data_dir, last=as_of),
        prices,
        one_per_account=True,
    )

    in_current = col("newest.month") == col("current")
    in_prior = col("oldest.month") == col("prior")
    forecast = when(in_current, col("newest.forecast")).otherwise(
        Ratio.of(lit(0)).pack()
    )
    metrics = _build_metric_columns(
        when(in_current, col("newest.credits")).otherwise(0),
        Ratio.unpack(forecast),
        when(in_prior, col("oldest.credits")).otherwise(0),
    )
    trends = (
        join_lookup(name_bounds, accounts, ["account"])
        .filter(in_current | in_prior)
        .select("account", "name", *metrics)
    )
    return trends.withColumn("change_pct", coalesce("change_pct", "forecast"))


def storage_trend_as_written(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the legacy storage trend, whose forecast and change also include the prior month.

    If an account has no rows in the prior month, its prior total falls back to one byte per row in its entire history
    and ``used_fallback`` is true.
    """
    size_column = "average_database_bytes"
    usage_date = col("usage_date")
    is_current = in_open_month(Period(as_of))
    lookback_date = as_of - STORAGE_LOOKBACK
    in_prior_month = usage_date.between(
        month_start(lookback_date), month_end(lookback_date)
    )
    prior_bytes = F.sum(when(in_prior_month, col(size_column)))
    sums = (
        STORAGE.read(spark, data_dir, last=as_of)
        .filter(col(size_column).isNotNull())
        .groupBy("account")
        .agg(
            total(size_column, is_current).alias("bytes"),
            greatest(count_if(is_current), lit(1)).alias("n_rows"),
            F.max(usage_date).alias("last_date"),
            coalesce(prior_bytes, count("*")).alias("prior"),
            prior_bytes.isNull().alias("used_fallback"),
        )
    )
    forecast = _row_mean_forecast(col("bytes"), _days_after_last_usage(as_of)).double()
    return sums.select(
        "account",
        bytes_to_gb(col("bytes")).alias("mtd"),
        bytes_to_gb(forecast + col("prior")).alias("forecast"),
        bytes_to_gb(col("prior")).alias("prior_month"),
        share_pct(forecast, col("prior")).alias("change_pct"),
        "used_fallback",
    )


def _read_metering(spark: SparkSession, data_dir: DataDir, as_of: date) -> DataFrame:
    return METERING.read(spark, data_dir, last=as_of).filter(
        col("credits_used").isNotNull()
    )


def _is_eligible(as_of: date) -> Column:
    return F.month("usage_date") <= as_of.month


def _days_after_last_usage(as_of: date) -> Column:
    return datediff(lit(month_end(as_of)), "last_date")


def _row_mean_forecast(amount: Column, remaining_days: Column) -> Ratio:
    return Ratio.of(amount * (col("n_rows") + remaining_days), col("n_rows"))


def _aggregate_months(
    metering: DataFrame, as_of: date, *keys: Column | str
) -> DataFrame:
    """Compute ``credits`` and the packed ``forecast`` per key.

    Only months with the same month number as ``as_of`` are extrapolated.
    """
    sums = metering.groupBy(*keys).agg(
        total("credits_used").cast(EXACT_DECIMAL).alias("credits"),
        count("*").alias("n_rows"),
        F.max("usage_date").alias("last_date"),
    )
    remaining_days = when(
        col("month") % 100 == as_of.month, _days_after_last_usage(as_of)
    ).otherwise(0)
    return sums.withColumn(
        "forecast", _row_mean_forecast(col("credits"), remaining_days).pack()
    )


def _build_metric_columns(
    credits: Column, forecast: Ratio, prior_credits: Column
) -> list[Column]:
    price = col("price").cast("double")
    metrics = {
        "mtd": credits.cast("double") * price,
        "forecast": forecast.double() * price,
        "prior_month": prior_credits.cast("double") * price,
        "change_pct": forecast.change_pct_from(prior_credits).double() * price * price,
    }
    # Adding 0.0 normalizes the negative zero that an unpriced account can produce.
    return [(value + 0.0).alias(name) for name, value in metrics.items()]
