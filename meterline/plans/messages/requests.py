"""Bulk processing of message handler requests. Each request contains one JSON batch of report rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    nullif,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from meterline.functions.amounts import total
from meterline.operators import handler, rendering
from meterline.operators.joins import join_lookup
from meterline.operators.ordered import concat_ordered_text
from meterline.operators.pricing import LIST_PRICES, PriceList
from meterline.operators.report_lines import NAME_REPORT
from meterline.periods import DEFAULT_AS_OF
from meterline.plans.reports.daily import refresh_reports
from meterline.sources.catalog import REQUESTS, SETTINGS, DataDir
from meterline.sources.output import OutputStore

STATUS_OK = 200
STATUS_FAILED = 400
ROWS_PER_BATCH = 100

_BATCHES_PER_CHUNK = 1024


def request_messages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Render each request's batch as a text table. For an invalid body, ``valid`` is false and the message is null."""
    parsed = handler.parse_requests(REQUESTS.read(spark, data_dir))
    return parsed.select(
        "request_id",
        "account",
        "valid",
        rendering.message(col("lines")).alias("message"),
    )


def handle_requests(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Render each request, format its text for both chat channels and assign a status code. Nothing is posted.

    Processing short-circuits on the first failure: the second channel is handled only if the first succeeded, and the
    status is 200 only if both did. Overwrites the ``handled_requests`` table and queues new payloads in
    ``request_outbox``.
    """
    output = OutputStore(spark, output_dir)
    channel_flags = handler.with_channel_flags(
        SETTINGS.read(spark, data_dir).select("account", "webhooks")
    )
    requests = join_lookup(
        request_messages(spark, data_dir), channel_flags, ["account"]
    )

    succeeded, text_columns = col("valid"), []
    for channel in handler.CHANNELS:
        succeeded &= col(f"has_{channel}")
        text_columns.append(
            when(
                succeeded, rendering.wrap_in_code_fence(col("message"), channel)
            ).alias(f"{channel}_text")
        )
    status_code = (
        when(succeeded, STATUS_OK).otherwise(STATUS_FAILED).alias("status_code")
    )
    handled = output.replace(
        "handled_requests",
        requests.select("request_id", "account", status_code, *text_columns),
    )

    payloads = rendering.explode_by_channel(
        handled, {channel: col(f"{channel}_text") for channel in handler.CHANNELS}
    )
    key_columns = ("request_id", "channel")
    output.enqueue(
        "request_outbox", payloads.select(*key_columns, "account", "text"), key_columns
    )
    return handled


def reassemble_run_messages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reassemble one message per daily run, using the first valid request for each batch.

    ``has_gap`` is true if any batch up to the highest batch number seen has no valid request.
    """
    run_key = ("account", "run_id")
    has_valid_request = col("request_id").isNotNull()
    batches = handler.first_valid_attempts(REQUESTS.read(spark, data_dir))
    # Aggregate in two stages so a long run is spread across tasks; the final stage only concatenates the chunks.
    chunks = (
        batches.withColumn("lines", nullif("lines", lit("")))
        .groupBy(*run_key, floor(col("batch_no") / _BATCHES_PER_CHUNK).alias("piece"))
        .agg(
            total("n_attempts").alias("n_requests"),
            count_if(has_valid_request).alias("n_batches"),
            total("n_rows").alias("n_rows"),
            count_if(has_valid_request & (col("batch_no") >= 0)).alias("n_in_sequence"),
            F.max("batch_no").alias("last_batch"),
            nullif(concat_ordered_text(["batch_no"], "lines"), lit("")).alias("lines"),
        )
    )
    return chunks.groupBy(*run_key).agg(
        *(
            total(column).alias(column)
            for column in ("n_requests", "n_batches", "n_rows")
        ),
        (total("n_in_sequence") <= F.max("last_batch")).alias("has_gap"),
        when(
            total("n_batches") > 0,
            rendering.message(concat_ordered_text(["piece"], "lines")),
        ).alias("message"),
    )


def report_request_bodies(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Serialize the name report as batched JSON request bodies, for teams that run their own message handler.

    Refreshes the name report. Rows are sorted by forecast, descending; batches and their rows are numbered from 0.
    """
    lines = refresh_reports(
        OutputStore(spark, output_dir), data_dir, as_of, [NAME_REPORT], prices
    )[NAME_REPORT]
    paged = rendering.paginate(
        rendering.render_report_lines(lines).drop("line"), rows_per_batch
    )
    fields = ("label", "forecast", "change")

    def to_json_array(row: Column, index: Column) -> Column:
        return array(
            index.cast("variant"), *(row[field].cast("variant") for field in fields)
        )

    data = transform(
        sort_array(collect_list(struct("position", *fields))), to_json_array
    )
    return paged.groupBy("account", (col("page_no") - 1).alias("batch_no")).agg(
        count("*").alias("n_rows"), to_json(struct(data.alias("data"))).alias("body")
    )
