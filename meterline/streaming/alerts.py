"""Alerts for accounts whose month-to-date credits exceed the prior month's total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    min_by,
    to_date,
    trunc,
    zeroifnull,
)

from meterline.functions.amounts import total
from meterline.functions.dates import days_to_month_end, month_index, year_month
from meterline.operators.joins import join_lookup, prefilter_by_keys
from meterline.sources.catalog import METERING, MONTH_PARTITION, DataDir
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.output import OutputStore
from meterline.sources.workspace import materialize
from meterline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    build_month_partition_filter,
    merge_idempotently,
    run_batches,
)

SCHEMA = (
    "account string, month int, prior_month decimal(38,4), crossed_at timestamp_ntz, "
    "credits_at_crossing decimal(38,4), days_left int"
)
HOURS_SCHEMA = "account string, start_time timestamp_ntz, credits decimal(38,4)"

_MONTH_KEY = ("account", "month")
_DAY_KEY = ("account", "usage_date")
_HOUR_KEY = ("account", "start_time")


def stream_prior_month_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per account and month, at the first hour its running credits exceed the prior month's total.

    Each micro-batch is merged into the keyed table ``hourly_credits``, which is too large to duplicate in the state
    store. The batch's accounts are then re-evaluated for each updated month and the month after it, so late data can
    update or retract an alert in the keyed table ``prior_month_alerts``.
    """
    output = OutputStore(spark, output_dir)
    hourly_table = KeyedTable(
        spark,
        output.path("hourly_credits"),
        _HOUR_KEY,
        HOURS_SCHEMA,
        year_month("start_time"),
    )
    alerts_table = KeyedTable(
        spark, output.path("prior_month_alerts"), _MONTH_KEY, SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_idempotently(
            hourly_table, batch_df, [batch_id], total("credits").alias("credits")
        )
        if not alerts_table.version:
            alerts_table.upsert(find_first_crossings(hourly_table.read()))
            return
        month_start = trunc(to_date("start_time"), "month")
        updated_months = materialize(
            batch_df.select("account", month_start.alias("first")).distinct()
        )
        affected_months = _expand_month_offsets(updated_months, 0, 1)
        required_months = _expand_month_offsets(updated_months, -1, 0, 1)
        hourly_df = hourly_table.read(
            build_month_partition_filter(required_months, "month"),
            required_months.withColumnRenamed("month", MONTH_PARTITION),
        )
        # Size shuffles for the stored table: even one new row per account reads back three full months of hourly data.
        with hourly_table.sized_shuffles(spark), hourly_table.sized_shuffles(
            batch_df.sparkSession
        ):
            crossings = find_first_crossings(materialize(hourly_df))
            alerts_table.upsert(
                join_lookup(affected_months.distinct(), crossings, _MONTH_KEY),
                removed=col("crossed_at").isNull(),
            )

    metering = METERING.stream(spark, data_dir, cadence.source_options)
    run_batches(
        metering.select(*_HOUR_KEY, col("credits_used").alias("credits")),
        alerts_table.path,
        cadence,
        process_batch,
    )
    return alerts_table.read()


def _expand_month_offsets(account_months: DataFrame, *offsets: int) -> DataFrame:
    months = array(*(year_month(add_months("first", offset)) for offset in offsets))
    return account_months.select("account", explode(months).alias("month"))


def find_first_crossings(hours: DataFrame) -> DataFrame:
    """Compute alerts from ``credits`` aggregated by account and ``start_time``.

    Daily totals identify the days on which the threshold could have been crossed, so only those days' rows are sorted.
    """
    hourly_df = hours.withColumn("usage_date", col("start_time").cast("date"))
    intraday_window = (
        Window.partitionBy(*_DAY_KEY)
        .orderBy("start_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidate_days = materialize(_find_candidate_days(hourly_df))
    return (
        join_lookup(
            prefilter_by_keys(hourly_df, candidate_days, _DAY_KEY),
            candidate_days,
            _DAY_KEY,
            "inner",
        )
        .withColumn("running", col("opening") + F.sum("credits").over(intraday_window))
        .filter(col("running") > col("prior_month"))
        .groupBy("account", year_month("usage_date").alias("month"), "prior_month")
        .agg(
            F.min("start_time").alias("crossed_at"),
            min_by("running", "start_time").alias("credits_at_crossing"),
        )
        .withColumn("days_left", days_to_month_end("crossed_at"))
    )


def _find_candidate_days(hours: DataFrame) -> DataFrame:
    """Return days whose ``opening`` total is at most ``prior_month`` but exceeds it once positive credits are added."""
    daily_df = hours.groupBy(*_DAY_KEY).agg(
        total("credits").alias("net"),
        total("credits", col("credits") > 0).alias("rise"),
    )
    month = month_index("usage_date")
    preceding_days_window = (
        Window.partitionBy("account", month)
        .orderBy("usage_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_month_window = (
        Window.partitionBy("account").orderBy(month).rangeBetween(-1, -1)
    )
    opening = col("opening")
    prior_month = col("prior_month")
    return (
        daily_df.withColumn(
            "opening", zeroifnull(F.sum("net").over(preceding_days_window))
        )
        .withColumn("prior_month", F.sum("net").over(prior_month_window))
        .filter(
            (prior_month > 0)
            & (opening <= prior_month)
            & (opening + col("rise") > prior_month)
        )
        .select(*_DAY_KEY, "opening", "prior_month")
    )
