"""Jobs that build each account's daily chat message from raw usage data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from meterline.operators import rendering
from meterline.operators.handler import CHANNELS, with_channel_flags
from meterline.operators.joins import stack
from meterline.operators.pricing import LIST_PRICES, PriceList
from meterline.operators.report_lines import (
    ACCOUNT_REPORT,
    NAME_REPORT,
    REPORTS,
    Report,
)
from meterline.periods import DEFAULT_AS_OF
from meterline.plans.reports.daily import refresh_reports
from meterline.sources.catalog import SETTINGS, DataDir
from meterline.sources.output import OutputStore, date_partition
from meterline.sources.workspace import materialize

OUTBOX_TABLE = "outbox"
OUTBOX_KEY = ("account", "channel")
ROWS_PER_PAGE = 50

_RENDERERS = {
    ACCOUNT_REPORT: rendering.short_messages,
    NAME_REPORT: rendering.detailed_messages,
}


def account_messages(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Render each account's short message: one line for compute and one for storage.

    Refreshes the account report, then overwrites the ``as_of`` partition of the ``account_messages`` table.
    """
    return _refresh_messages(
        OutputStore(spark, output_dir), data_dir, as_of, ACCOUNT_REPORT, prices
    )


def name_messages(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Render each account's detailed message: billed total, every warehouse or service and storage, largest first.

    Refreshes the name report, then overwrites the ``as_of`` partition of the ``name_messages`` table. Each message
    must fit in a single string value; :func:`paged_name_messages` has no such limit.
    """
    return _refresh_messages(
        OutputStore(spark, output_dir), data_dir, as_of, NAME_REPORT, prices
    )


def paged_name_messages(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
    rows_per_page: int = ROWS_PER_PAGE,
) -> DataFrame:
    """Paginate the detailed message to fit chat service size limits. Each page has its own header and footnote.

    Refreshes the name report, then overwrites the ``as_of`` partition of the ``name_message_pages`` table.
    """
    output = OutputStore(spark, output_dir)
    lines = refresh_reports(output, data_dir, as_of, [NAME_REPORT], prices)[NAME_REPORT]
    return output.replace(
        date_partition("name_message_pages", as_of),
        rendering.render_paged_messages(lines, rows_per_page),
    )


def daily_notification_run(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Refresh both reports and queue each account's message for its chat channels. Schedule this job daily.

    Each installed account gets one message in its configured format per channel with a webhook URL. Payloads are
    written to ``outbox`` as JSON objects, without the URLs. A rerun adds only payloads that aren't already queued.
    """
    output = OutputStore(spark, output_dir)
    recipients = get_recipient_accounts(spark, data_dir, as_of)
    reports = refresh_recipient_lines(output, data_dir, as_of, prices, recipients)
    payloads = fan_out_to_channels(
        stack(*(_RENDERERS[report](lines) for report, lines in reports.items())),
        recipients,
    )
    queued = output.enqueue(
        date_partition(OUTBOX_TABLE, as_of),
        payloads.select(*OUTBOX_KEY, "report_format", "text"),
        OUTBOX_KEY,
    )
    return queued.select(lit(as_of).alias("as_of"), "*")


def get_recipient_accounts(
    spark: SparkSession, data_dir: DataDir, as_of: date
) -> DataFrame:
    """Return the installed accounts that have a webhook URL, with their ``report_format`` and a flag per channel."""
    installed = with_channel_flags(
        SETTINGS.read(spark, data_dir).filter(col("installed_on") <= as_of)
    )
    return materialize(installed).filter(
        greatest(*(f"has_{channel}" for channel in CHANNELS))
    )


def refresh_recipient_lines(
    output: OutputStore,
    data_dir: DataDir,
    as_of: date,
    prices: PriceList,
    recipients: DataFrame,
) -> dict[Report, DataFrame]:
    """Refresh both reports and return each report's lines, filtered to the ``recipients`` that selected it."""
    return {
        report: lines.join(
            recipients.filter(col("report_format") == report.name),
            "account",
            "left_semi",
        )
        for report, lines in refresh_reports(
            output, data_dir, as_of, REPORTS, prices
        ).items()
    }


def fan_out_to_channels(messages: DataFrame, recipients: DataFrame) -> DataFrame:
    """Explode each ``message`` into one ``text`` row per channel for which its account has a webhook URL."""
    texts = {
        channel: when(
            col(f"has_{channel}"), rendering.wrap_in_code_fence(col("message"), channel)
        )
        for channel in CHANNELS
    }
    return rendering.explode_by_channel(messages.join(recipients, "account"), texts)


def _refresh_messages(
    output: OutputStore,
    data_dir: DataDir,
    as_of: date,
    report: Report,
    prices: PriceList,
) -> DataFrame:
    lines = refresh_reports(output, data_dir, as_of, [report], prices)[report]
    return output.replace(
        date_partition(f"{report.name}_messages", as_of), _RENDERERS[report](lines)
    )
