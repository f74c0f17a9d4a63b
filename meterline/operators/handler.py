"""Parse the message handler's inputs: JSON batches of report rows and each account's webhook URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    nvl,
    size,
    struct,
    transform,
    when,
)

from meterline.functions.json_text import (
    elements,
    integer_text,
    parse_object_members,
    string_value,
)
from meterline.functions.text import strip
from meterline.operators.partitioning import repartition_for_parsing
from meterline.operators.rendering import CODE_FENCES, format_table_line

CHANNELS = tuple(CODE_FENCES)
BATCH_KEY = ("account", "run_id", "batch_no")
MISSING_FORECAST = "None"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with ``valid``, ``n_rows`` and ``lines`` (its rows as newline-separated table lines).

    A valid body is a JSON object whose ``data`` is an array of rows ``[anything, name, forecast, change]``. Name and
    change are strings; the forecast is a string, an integer or null. Invalid bodies never raise an error. They produce
    nulls and an error code in ``fault``: ``not_an_object``, ``no_data`` or ``bad_row``.
    """
    error_code = (
        when(isnull("body"), "not_an_object")
        .when(isnull("rows"), "no_data")
        .when(exists("rows", lambda row: row.isNull()), "bad_row")
    )
    is_valid = isnull("fault")
    lines = array_join(
        transform(
            "rows",
            lambda row: format_table_line(row["name"], row["forecast"], row["change"]),
        ),
        "\n",
    )
    return (
        repartition_for_parsing(requests, "request_id")
        .withColumn("body", parse_object_members(col("body"), "data"))
        .withColumn(
            "rows",
            transform(
                transform(elements(col("body.data")), elements), _parse_row_cells
            ),
        )
        .withColumn("fault", error_code)
        .withColumns(
            {
                "valid": is_valid,
                "n_rows": when(is_valid, size("rows")),
                "lines": when(is_valid, lines),
            }
        )
        .drop("body", "rows")
    )


def _parse_row_cells(row: Column) -> Column:
    """Parse a row of JSON values into a struct of ``name``, ``forecast`` and ``change`` strings, or null if invalid."""
    name, forecast, change = (get(row, index) for index in (1, 2, 3))
    forecast_text = when(forecast.isNull(), MISSING_FORECAST).otherwise(
        nvl(string_value(forecast), integer_text(forecast))
    )
    cells = {
        "name": string_value(name),
        "forecast": forecast_text,
        "change": strip(string_value(change)),
    }
    is_valid = (
        (size(row) == 4)
        & isnotnull(cells["name"])
        & isnotnull(forecast_text)
        & isnotnull(string_value(change))
    )
    return when(
        is_valid,
        struct(*(cell.alias(field_name) for field_name, cell in cells.items())),
    )


def first_valid_attempts(requests: DataFrame) -> DataFrame:
    """Deduplicate retried requests to one row per account, run and batch.

    ``n_attempts`` and ``n_invalid`` count the batch's requests. ``received_at``, ``request_id``, ``n_rows`` and
    ``lines`` come from the earliest valid request, and are null if there is none.
    """
    valid_attempt = when(
        col("valid"), struct("received_at", "request_id", "n_rows", "lines")
    )
    batches = parse_requests(requests).groupBy(*BATCH_KEY)
    return batches.agg(
        count("*").alias("n_attempts"),
        count_if(~col("valid")).alias("n_invalid"),
        F.min(valid_attempt).alias("first"),
    ).select(*BATCH_KEY, "n_attempts", "n_invalid", "first.*")


def with_webhook_urls(settings: DataFrame) -> DataFrame:
    """Replace ``webhooks`` with ``slack_url`` and ``teams_url``, each null unless it is a non-empty string.

    The URLs are secrets. Jobs must convert them to flags, or drop them after use, before persisting anything.
    """
    url_keys = [f"{channel}_url" for channel in CHANNELS]
    parsed = settings.withColumn(
        "webhooks", parse_object_members(col("webhooks"), *url_keys)
    )
    url_columns = {
        key: nullif(string_value(col("webhooks")[key]), lit("")) for key in url_keys
    }
    return parsed.withColumns(url_columns).drop("webhooks")


def with_channel_flags(settings: DataFrame) -> DataFrame:
    """Replace ``webhooks`` with ``has_slack`` and ``has_teams``, which indicate whether a webhook URL is set."""
    flags = {
        f"has_{channel}": col(f"{channel}_url").isNotNull() for channel in CHANNELS
    }
    return (
        with_webhook_urls(settings)
        .withColumns(flags)
        .drop(*(f"{channel}_url" for channel in CHANNELS))
    )
