"""Streaming aggregations.

Data can arrive arbitrarily late, so keys never expire. Spark's state store is used only when the key count is bounded
by the number of accounts. Aggregates whose key space grows over time are stored only in their output table, and each
micro-batch is merged into it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, window, zeroifnull

from meterline.functions.amounts import credit_total, safe_divide, total
from meterline.functions.dates import year_month
from meterline.operators import handler, rendering, report_lines, trend
from meterline.operators.joins import stack
from meterline.operators.pricing import (
    LIST_PRICES,
    PriceList,
    filter_compute_charges,
    price_rank_key,
)
from meterline.periods import DEFAULT_AS_OF, Period
from meterline.sources.catalog import BILLING, METERING, REQUESTS, STORAGE, DataDir
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.output import OutputStore, date_partition
from meterline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_stream,
    merge_idempotently,
    run_batches,
)

BURN_SCHEMA = (
    "account string, window_start timestamp_ntz, window_end timestamp_ntz, n_rows bigint, credits decimal(38,4), "
    "cloud_services_credits decimal(38,4)"
)
_DAILY_SUMS_SCHEMA = (
    "account string, usage_date date, credits decimal(38,4), billed decimal(38,2)"
)
PRICE_SCHEMA = f"{_DAILY_SUMS_SCHEMA}, effective_price double, list_price decimal(4,2)"
MESSAGES_SCHEMA = (
    "account string, run_id bigint, batch_no int, n_attempts bigint, n_invalid bigint, request_id bigint, "
    "received_at timestamp_ntz, message string"
)

_DAY_KEY = ("account", "usage_date")


def stream_sliding_burn(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain credits per account over 24-hour windows with a 6-hour slide, in the keyed table ``sliding_burn``."""
    path = OutputStore(spark, output_dir).path("sliding_burn")
    key_cols = ("account", "window_start", "window_end")
    table = KeyedTable(spark, path, key_cols, BURN_SCHEMA, year_month("window_start"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate into 6-hour tumbling windows, since each row is then expanded into four sliding windows.
        tumbling_df = batch_df.groupBy(
            "account", window("start_time", "6 hours")["start"].alias("quarter")
        ).agg(
            count("*").alias("n_rows"),
            credit_total().alias("credits"),
            credit_total("credits_used_cloud_services").alias("cloud_services_credits"),
        )
        sliding_df = tumbling_df.withColumn(
            "window", window("quarter", "24 hours", "6 hours")
        )
        window_bounds = {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
        }
        sum_aggs = (
            total(name).alias(name)
            for name in ("n_rows", "credits", "cloud_services_credits")
        )
        merge_idempotently(
            table, sliding_df.withColumns(window_bounds), [batch_id], *sum_aggs
        )

    run_batches(
        METERING.stream(spark, data_dir, cadence.source_options),
        path,
        cadence,
        process_batch,
    )
    return table.read()


def stream_account_report(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the account report for one as-of date in the keyed table ``live_account_report``.

    The three sources are unioned into a single aggregation instead of being joined. State holds credits rather than
    dollars, so a new service level also reprices earlier usage.
    """
    period = Period(as_of)
    options = cadence.source_options
    events = report_lines.build_account_events(
        METERING.stream(spark, data_dir, options, period.prior_start, as_of),
        STORAGE.stream(spark, data_dir, options, period.prior_start, as_of),
        BILLING.stream(spark, data_dir, options, last=as_of),
    )
    lines = report_lines.build_account_lines(
        report_lines.aggregate_account_events(events, period),
        period.remaining_days,
        prices,
    )
    path = OutputStore(spark, output_dir).path(
        date_partition("live_account_report", as_of)
    )
    return upsert_stream(
        lines.select("account", "name", "unit", *trend.metrics_as_doubles()),
        path,
        ["account", "unit"],
        cadence,
    )


def stream_effective_price(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the daily price each account paid per metered credit in the keyed table ``effective_price``.

    A day is emitted once both its metering and billing data have arrived. Partial totals are staged in the keyed table
    ``metered_and_billed``, with one row per account and day; a stream-stream join would retain every row of both inputs.
    """
    metering = METERING.stream(spark, data_dir, cadence.source_options)
    billing = filter_compute_charges(
        BILLING.stream(spark, data_dir, cadence.source_options)
    )
    events = stack(
        metering.select(*_DAY_KEY, zeroifnull("credits_used").alias("credits")),
        billing.select(
            *_DAY_KEY,
            zeroifnull("usage_in_currency").alias("billed"),
            price_rank_key().alias("mark"),
        ),
    )
    output = OutputStore(spark, output_dir)
    staging_table = KeyedTable(
        spark,
        output.path("metered_and_billed"),
        _DAY_KEY,
        f"{_DAILY_SUMS_SCHEMA}, mark long",
        year_month("usage_date"),
    )
    price_table = KeyedTable(
        spark, output.path("effective_price"), _DAY_KEY, PRICE_SCHEMA
    )
    credits = col("credits")
    billed = col("billed")
    unit_prices = {
        "effective_price": safe_divide(billed, credits),
        "list_price": prices.at_mark(col("mark")),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggs = (
            F.sum(credits).alias("credits"),
            F.sum(billed).alias("billed"),
            F.max("mark").alias("mark"),
        )
        merge_idempotently(staging_table, batch_df, [batch_id], *aggs)
        price_table.upsert(
            staging_table.last_written()
            .filter(credits.isNotNull() & billed.isNotNull())
            .withColumns(unit_prices)
        )

    run_batches(events, price_table.path, cadence, process_batch)
    return price_table.read()


def stream_request_messages(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one message per batch of a run, from its earliest valid request, in the keyed table ``batch_outbox``."""
    table = KeyedTable(
        spark,
        OutputStore(spark, output_dir).path("batch_outbox"),
        handler.BATCH_KEY,
        MESSAGES_SCHEMA,
    )
    request_cols = ("received_at", "request_id", "message")
    earliest_request = F.min(when(col("request_id").isNotNull(), struct(*request_cols)))

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        messages = handler.first_valid_attempts(requests).withColumn(
            "message", rendering.message(col("lines"))
        )
        count_aggs = (total(name).alias(name) for name in ("n_attempts", "n_invalid"))
        merge_idempotently(
            table,
            messages,
            [batch_id],
            *count_aggs,
            *(earliest_request[name].alias(name) for name in request_cols),
        )

    run_batches(
        REQUESTS.stream(spark, data_dir, cadence.source_options),
        table.path,
        cadence,
        process_batch,
    )
    return table.read()
