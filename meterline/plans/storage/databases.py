"""Per-database breakdown and data gap checks for each account's storage line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from meterline.functions.amounts import BYTES_PER_GB, bytes_to_gb, share_pct, total
from meterline.operators import trend
from meterline.operators.joins import join_lookup
from meterline.periods import DEFAULT_AS_OF, Period
from meterline.sources.catalog import STORAGE, DataDir
from meterline.sources.workspace import materialize


def database_storage_trend(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each database's storage metrics, latest name and share of the account's month-to-date total."""
    period = Period(as_of)
    by_name = (
        STORAGE.read(spark, data_dir, period.prior_start, as_of)
        .groupBy("account", "database_id", "database_name")
        .agg(
            F.max("usage_date").alias("until"),
            *trend.month_sum_aggs("average_database_bytes", period),
        )
    )
    latest_name = F.max(struct("until", "database_name"))["database_name"].alias(
        "database_name"
    )
    by_database = materialize(
        by_name.groupBy("account", "database_id").agg(
            latest_name, *trend.month_sum_merge_aggs()
        )
    )
    by_account = by_database.groupBy("account").agg(total("mtd").alias("account_mtd"))
    share = share_pct(col("mtd"), col("account_mtd"))
    shares = join_lookup(by_database, by_account, ["account"]).withColumn(
        "share_pct", share
    )
    return trend.with_metrics(shares, period, BYTES_PER_GB).select(
        "account", "database_id", "database_name", *trend.METRIC_COLUMNS, "share_pct"
    )


def storage_missing_prior(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find accounts with storage this month but no prior-month rows, whose month-over-month change is undefined.

    ``last_earlier_date`` distinguishes a data gap from a new account, for which it is null.
    """
    period = Period(as_of)
    usage_date = col("usage_date")
    is_current_month = trend.in_open_month(period)
    by_database = (
        STORAGE.read(spark, data_dir, last=as_of)
        .groupBy("account", "database_id")
        .agg(
            F.min(when(is_current_month, usage_date)).alias("first_date"),
            total("average_database_bytes", is_current_month).alias("bytes"),
            F.max(when(~is_current_month, usage_date)).alias("last_earlier_date"),
        )
    )
    by_account = by_database.groupBy("account").agg(
        F.min("first_date").alias("first_date"),
        count("first_date").alias("n_databases"),
        bytes_to_gb(total("bytes")).alias("mtd_gb"),
        F.max("last_earlier_date").alias("last_earlier_date"),
    )
    is_missing_prior_month = col("last_earlier_date").isNull() | (
        col("last_earlier_date") < period.prior_start
    )
    return by_account.filter((col("n_databases") > 0) & is_missing_prior_month)
