"""Render chat messages as a text table with a header, one line per report row and a footnote."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from meterline.functions.text import format_amount, pad_right, format_percent
from meterline.operators.ordered import (
    concat_lines_per_group,
    concat_ordered_text,
    add_running_totals,
)
from meterline.operators.trend import get_exact_metric

# The fixed text and column widths of a message.
NAME_WIDTH = 19
FORECAST_WIDTH = 12
SEPARATOR = " | "
HEADER = SEPARATOR.join(
    ["Account".ljust(NAME_WIDTH), "Forecast*".ljust(FORECAST_WIDTH), "Change"]
)
DIVIDER = "-" * len(HEADER)
FOOTNOTE = "* Forecast components may be ±15-25%"
SIZE_SUFFIX = "(GB)"

# The opening and closing code fences each chat service needs to show a message in a fixed-width font.
CODE_FENCES = {"slack": ("```", "```"), "teams": ("```\n", "\n```")}

NAME_ORDER = ("largest_first", "name", "kind")


def format_table_line(name: Column, forecast: Column, change: Column) -> Column:
    """Format one table line. The forecast gets a dollar sign unless the name ends with :data:`SIZE_SUFFIX`."""
    forecast_text = when(name.endswith(SIZE_SUFFIX), forecast).otherwise(
        concat(lit("$"), forecast)
    )
    return concat_ws(
        SEPARATOR,
        pad_right(name, NAME_WIDTH),
        pad_right(forecast_text, FORECAST_WIDTH),
        change,
    )


def message(lines: Column) -> Column:
    """Add the header and footnote to the concatenated ``lines``. Empty input gives only the footnote; null stays null."""
    full_message = concat(lit(f"{HEADER}\n{DIVIDER}\n"), lines, lit(f"\n{FOOTNOTE}"))
    return when(lines == "", FOOTNOTE).otherwise(full_message)


def wrap_in_code_fence(text: Column, channel: str) -> Column:
    opening, closing = CODE_FENCES[channel]
    return concat(lit(opening), text, lit(closing))


def explode_by_channel(
    df: DataFrame, text_by_channel: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into one row per channel with non-null text, adding ``channel`` and ``text``."""
    channel_texts = array(
        *(
            struct(lit(channel).alias("channel"), text.alias("text"))
            for channel, text in text_by_channel.items()
        )
    )
    return df.select("*", inline(channel_texts)).filter(col("text").isNotNull())


def render_report_lines(report_lines: DataFrame) -> DataFrame:
    """Render each report line as ``label``, ``forecast`` and ``change`` cells and as a formatted table ``line``.

    ``largest_first`` is a sort key that orders by the exact forecast, descending.
    """
    cells = report_lines.select(
        "account",
        "kind",
        "name",
        (-get_exact_metric("forecast")).sort_key().alias("largest_first"),
        coalesce("name", lit("")).alias("label"),
        format_amount(get_exact_metric("forecast"), col("unit")).alias("forecast"),
        format_percent(get_exact_metric("change_pct")).alias("change"),
    )
    return cells.withColumn(
        "line", format_table_line(col("label"), col("forecast"), col("change"))
    )


def short_messages(report_lines: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``message`` per account for an account report, which has at most two lines per account."""
    return (
        render_report_lines(report_lines)
        .groupBy("account")
        .agg(
            count("*").alias("n_rows"),
            message(concat_ordered_text(["largest_first", "kind"], "line")).alias(
                "message"
            ),
        )
    )


def detailed_messages(report_lines: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``message`` per account for a name report, where one account can have very many lines."""
    concatenated = concat_lines_per_group(
        render_report_lines(report_lines), ["account"], NAME_ORDER, "line"
    )
    return concatenated.select(
        "account", col("n_lines").alias("n_rows"), message(col("line")).alias("message")
    )


def paginate(lines: DataFrame, rows_per_page: int) -> DataFrame:
    """Add 1-based ``position`` and ``page_no`` and the account's ``n_pages`` to :func:`render_report_lines` output."""
    if rows_per_page < 1:
        raise ValueError(f"A page needs at least one row, not {rows_per_page}")

    def get_page_number(position_column: str) -> Column:
        return ceil(col(position_column) / rows_per_page).cast("int")

    numbered = add_running_totals(lines, ["account"], NAME_ORDER, {"position": lit(1)})
    return numbered.withColumns(
        {
            "page_no": get_page_number("position"),
            "n_pages": get_page_number("position_total"),
        }
    )


def render_paged_messages(report_lines: DataFrame, rows_per_page: int) -> DataFrame:
    """Return ``n_rows`` and ``message`` per account and page. No step collects more than a page of text per group."""
    return (
        paginate(
            render_report_lines(report_lines).select("account", *NAME_ORDER, "line"),
            rows_per_page,
        )
        .groupBy("account", "page_no", "n_pages")
        .agg(
            count("*").alias("n_rows"),
            message(concat_ordered_text(["position"], "line")).alias("message"),
        )
    )
