"""Metrics across all accounts. Each group covers a large part of the table, so they use mergeable aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    percentile_approx,
    size,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from meterline.functions.amounts import CREDITS, credit_total
from meterline.functions.dates import year_month
from meterline.operators.joins import join_lookup
from meterline.operators.ordered import add_running_totals
from meterline.operators.series import (
    aggregate_daily_credits,
    aggregate_monthly_credits,
)
from meterline.sources.catalog import METERING, DataDir
from meterline.sources.workspace import broadcast_if_small, materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000
# Spark's quantile summaries store doubles, which preserve all four decimal places only below this limit.
_DOUBLE_SAFE_LIMIT = 10**11
# Distinct counts are exact up to 2**_SKETCH_BITS, and beyond that have a standard error of 0.8%.
_SKETCH_BITS = 14
_N_CUT_POINTS = 100


def approx_credit_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate p50, p90 and p99 of hourly credits per service type and month, with at most 0.1% rank error.

    Every quantile is a value from the source data, with no interpolation.
    """
    credits = col("credits_used")
    group_keys = ["service_type", "month"]
    metering = (
        METERING.read(spark, data_dir)
        .filter(credits.isNotNull())
        .withColumn("month", year_month("usage_date"))
    )
    estimates = percentile_approx(
        credits.cast("double"), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    group_stats = metering.groupBy(*group_keys).agg(
        count("*").alias("n_rows"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
    decimal_quantiles = {
        name: col(name).try_cast(METERING.types["credits_used"]) for name in QUANTILES
    }
    # Parquet min/max statistics answer this check without scanning any rows.
    extreme_values = metering.filter(
        (credits >= _DOUBLE_SAFE_LIMIT) | (credits <= -_DOUBLE_SAFE_LIMIT)
    )
    if extreme_values.isEmpty():
        return group_stats.withColumns(decimal_quantiles)
    group_stats = materialize(group_stats)
    full_precision_quantiles = {
        name: when(F.abs(name) < _DOUBLE_SAFE_LIMIT, decimal_quantiles[name]).otherwise(
            col("nearest")[name]
        )
        for name in QUANTILES
    }
    return (
        join_lookup(
            group_stats,
            _find_nearest_rank_values(extreme_values, group_stats, group_keys),
            group_keys,
        )
        .withColumns(full_precision_quantiles)
        .drop("nearest")
    )


def _find_nearest_rank_values(
    extreme_values: DataFrame, group_stats: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Find the extreme value nearest in rank to each quantile, per group. Extreme values lie in the two tails."""
    value_counts = extreme_values.groupBy(*group_keys, "credits_used").count()
    ranked_df = add_running_totals(
        value_counts, group_keys, ["credits_used"], {"n_up_to": col("count")}
    )
    rank_offset = when(
        col("credits_used") > 0, col("n_rows") - col("n_up_to_total")
    ).otherwise(0)
    last_rank = col("n_up_to") + rank_offset

    def nearest_value(name: str) -> Column:
        target_rank = ceil(col("n_rows") * QUANTILES[name])
        distance = greatest(
            target_rank - last_rank, last_rank - col("count") + 1 - target_rank
        )
        return F.min(struct(distance, "credits_used"))["credits_used"].alias(name)

    return (
        join_lookup(ranked_df, group_stats, group_keys)
        .groupBy(*group_keys)
        .agg(struct(*map(nearest_value, QUANTILES)).alias("nearest"))
    )


def approx_active_names(
    spark: SparkSession, data_dir: DataDir, window_days: int = 30
) -> DataFrame:
    """Estimate distinct counts of accounts and of warehouses or services using credits in each date's trailing window.

    Builds one theta sketch per date and count, then unions them over the window. Unlike Spark's HyperLogLog
    sketches, these give the same estimate regardless of row order or duplicates.
    """
    key_hashes = {
        "n_accounts": xxhash64("account"),
        "n_names": xxhash64("account", isnull("name"), "name"),
    }
    sketch_aggs = (
        theta_sketch_agg(key_hash, _SKETCH_BITS).alias(name)
        for name, key_hash in key_hashes.items()
    )
    daily_sketches = (
        _read_active_metering(spark, data_dir)
        .groupBy("usage_date")
        .agg(count("*").alias("n_rows"), *sketch_aggs)
    )
    # Partition dates into blocks for parallelism. Each date is also copied to the next block to cover its lookback.
    epoch_day = unix_date("usage_date")
    block_id = floor(epoch_day / window_days)
    trailing_window = (
        Window.partitionBy("block").orderBy(epoch_day).rangeBetween(1 - window_days, 0)
    )
    rolling_counts = daily_sketches.withColumn(
        "block", explode(array(block_id, block_id + 1))
    ).withColumns(
        {
            "n_rows": F.sum("n_rows").over(trailing_window),
            **{
                name: theta_sketch_estimate(
                    theta_union_agg(name, _SKETCH_BITS).over(trailing_window)
                )
                for name in key_hashes
            },
        }
    )
    return rolling_counts.filter(col("block") == block_id).drop("block")


def approx_heavy_accounts(
    spark: SparkSession, data_dir: DataDir, min_share_pct: int = 1
) -> DataFrame:
    """Find each date's heavy hitters: accounts that used at least ``min_share_pct`` of that date's credits.

    Map-side aggregation reduces credits to one row per account and date, so an exact result is cheap to compute.
    """
    daily_credits = aggregate_daily_credits(
        _read_active_metering(spark, data_dir), "account"
    )
    # Safe to broadcast: there is one row per date regardless of data volume.
    daily_totals = broadcast(
        daily_credits.groupBy("usage_date").agg(
            credit_total("credits").alias("day_credits")
        )
    )
    heavy_hitters = join_lookup(daily_credits, daily_totals, ["usage_date"]).filter(
        col("credits") * 100 >= col("day_credits") * min_share_pct
    )
    return heavy_hitters.select(
        "usage_date", "account", col("credits").cast(CREDITS), "day_credits"
    )


def approx_peer_percentile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each warehouse or service's percentile rank by monthly credits within its service type.

    A sketch of each peer group gives 100 evenly spaced quantiles as cut points. The percentile is the number of cut
    points at or below a row's credits, which avoids sorting any group and is accurate to within one point.
    """
    peer_keys = ["month", "service_type"]
    monthly_credits = materialize(
        aggregate_monthly_credits(
            METERING.read(spark, data_dir), "service_type", "account", "name"
        )
    )
    credits = col("credits").cast("double")
    probabilities = [(index + 0.5) / _N_CUT_POINTS for index in range(_N_CUT_POINTS)]
    # Cut points depend on merge order, so compute them once: a retried task must see the same values.
    peer_stats = broadcast_if_small(
        monthly_credits.groupBy(*peer_keys).agg(
            count("*").alias("n_peers"),
            percentile_approx(credits, probabilities, _QUANTILE_ACCURACY).alias("cuts"),
        )
    )
    bucket_index = size(F.filter("cuts", lambda cut_point: cut_point <= col("own")))
    return join_lookup(
        monthly_credits.withColumn("own", credits), peer_stats, peer_keys
    ).select(
        *peer_keys,
        "account",
        "name",
        "credits",
        "n_peers",
        (bucket_index * 100 / _N_CUT_POINTS).alias("percentile"),
    )


def _read_active_metering(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return METERING.read(spark, data_dir).filter(col("credits_used") > 0)
