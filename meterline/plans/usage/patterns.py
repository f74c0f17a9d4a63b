"""Credit usage patterns over time: hour-of-week profiles, peak hours and spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    datediff,
    floor,
    get,
    hour,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    unix_date,
    weekday,
    zeroifnull,
)

from meterline.functions.amounts import CREDITS, credit_total, safe_divide, share_pct
from meterline.functions.dates import hour_start, year_month
from meterline.operators.joins import join_lookup, prefilter_by_keys
from meterline.operators.series import complete_grid, aggregate_daily_credits
from meterline.sources.catalog import METERING, DataDir
from meterline.sources.workspace import materialize

_HOURS_OF_WEEK = range(7 * 24)


def hour_of_week_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate each account's credits for all 168 hours of the week; ``weekday`` 1 is Monday.

    ``mean_credits`` is per occurrence of that weekday between the account's first and last usage, including idle days.
    """
    hour_of_week = (weekday("usage_date") * 24 + hour("start_time")).alias("hour")
    stats_struct = struct(
        credit_total().alias("credits"),
        F.min("usage_date").alias("first"),
        F.max("usage_date").alias("last"),
    )
    hourly_stats = (
        METERING.read(spark, data_dir)
        .groupBy("account", hour_of_week)
        .agg(stats_struct.alias("cell"))
    )

    account_window = Window.partitionBy("account")
    grid = complete_grid(
        hourly_stats, ["account"], "hour", _HOURS_OF_WEEK, "cell"
    ).select(
        "account",
        (floor(col("hour") / 24) + 1).cast("int").alias("weekday"),
        (col("hour") % 24).alias("hour_of_day"),
        zeroifnull("cell.credits").alias("credits"),
        F.min("cell.first").over(account_window).alias("first"),
        F.max("cell.last").over(account_window).alias("last"),
        F.sum("cell.credits").over(account_window).alias("all_credits"),
    )
    days_until_weekday = pmod(col("weekday") - 1 - weekday("first"), 7)
    occurrences = floor((datediff("last", "first") - days_until_weekday) / 7) + 1
    return grid.select(
        "account",
        "weekday",
        "hour_of_day",
        "credits",
        safe_divide(col("credits"), occurrences).alias("mean_credits"),
        share_pct(col("credits"), col("all_credits")).alias("share_pct"),
    )


def monthly_peak_hours(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the clock hour with the most credits per account and month, and its top warehouse or service."""
    metering = METERING.read(spark, data_dir).withColumn(
        "hour", hour_start(col("start_time"))
    )

    def max_by_credits(tiebreaker: str) -> Column:
        return F.min(struct((-col("credits")).alias("negated"), tiebreaker))

    peaks = materialize(
        metering.groupBy("account", "hour")
        .agg(credit_total().alias("credits"))
        .groupBy("account", year_month("hour").alias("month"))
        .agg(count("*").alias("n_hours"), max_by_credits("hour")["hour"].alias("hour"))
    )
    # Names dominate the row size. A second scan, prefiltered to roughly the peak hours, avoids shuffling most of them.
    by_name = (
        join_lookup(
            prefilter_by_keys(metering, peaks, ["account", "hour"]),
            peaks,
            ["account", "hour"],
            "inner",
        )
        .groupBy(*peaks.columns, "name")
        .agg(credit_total().alias("credits"))
    )
    return by_name.groupBy(
        "account", "month", "n_hours", col("hour").alias("peak_hour")
    ).agg(
        credit_total("credits").alias("peak_credits"),
        count("*").alias("n_names"),
        max_by_credits("name")["name"].alias("top_name"),
        (-max_by_credits("name")["negated"]).alias("top_name_credits"),
    )


def daily_credit_spikes(
    spark: SparkSession,
    data_dir: DataDir,
    factor: int = 3,
    baseline_days: int = 28,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Find days on which a warehouse or service used more than ``factor`` times its baseline credits.

    The baseline is the median over active days in the preceding ``baseline_days``, and requires at least
    ``min_baseline_days`` of them.
    """
    credits = col("credits")
    daily_credits = aggregate_daily_credits(
        METERING.read(spark, data_dir), "account", "name"
    ).filter(credits > 0)
    baseline_window = (
        Window.partitionBy("account", "name")
        .orderBy(unix_date("usage_date"))
        .rangeBetween(-baseline_days, -1)
    )
    n_days = size("earlier")
    # The minimum is a lower bound on the median, so most days can be filtered out before sorting.
    candidates = (
        daily_credits.withColumn("earlier", collect_list(credits).over(baseline_window))
        .filter(
            (n_days >= min_baseline_days) & (credits > array_min("earlier") * factor)
        )
        .withColumn("earlier", sort_array("earlier"))
    )
    twice_median = get("earlier", shiftright(n_days - 1, 1)) + get(
        "earlier", shiftright(n_days, 1)
    )
    return candidates.filter(credits * 2 > twice_median * factor).select(
        "account",
        "name",
        "usage_date",
        credits.cast(CREDITS),
        safe_divide(twice_median, 2).alias("baseline"),
        n_days.alias("n_baseline_days"),
        safe_divide(credits * 2, twice_median).alias("ratio"),
    )
