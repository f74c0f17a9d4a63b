"""Daily time series operators. A series has one row per key and date, so window sizes are bounded by the date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lead,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from meterline.functions.amounts import credit_total, total
from meterline.functions.dates import year_month


def aggregate_daily_credits(metering_df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``credits`` per key and ``usage_date``. Dates without rows are omitted."""
    return metering_df.groupBy(*keys, "usage_date").agg(
        total("credits_used").alias("credits")
    )


def aggregate_monthly_credits(metering_df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``credits`` per key and ``month``. Months without rows are omitted."""
    return metering_df.groupBy(*keys, year_month("usage_date").alias("month")).agg(
        credit_total().alias("credits")
    )


def get_daily_database_sizes(storage_df: DataFrame) -> DataFrame:
    """Return each database's latest loaded non-null size in ``bytes`` per date, breaking ties by the largest size."""
    latest_size = F.max(struct("loaded_at", "average_database_bytes"))[
        "average_database_bytes"
    ]
    non_null_df = storage_df.filter(col("average_database_bytes").isNotNull())
    return non_null_df.groupBy("account", "database_id", "usage_date").agg(
        latest_size.alias("bytes")
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str = "usage_date",
    through: Column | None = None,
) -> DataFrame:
    """Forward-fill gaps in ``time_col`` for each key, keeping the source row's ``time_col`` value in ``observed``.

    ``time_col`` is a date or integer column. If ``through`` is given, each key's last row is filled up to that value.
    The result stays partitioned by ``keys``, so subsequent windows over them need no shuffle.
    """
    gap_end = lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col)) - 1
    return (
        df.withColumn(
            "_until", coalesce(gap_end, col(time_col) if through is None else through)
        )
        .withColumnRenamed(time_col, "observed")
        .withColumn(time_col, explode(sequence("observed", "_until")))
        .drop("_until")
    )


def fill_with_zeros(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    time_col: str = "usage_date",
    through: Column | None = None,
) -> DataFrame:
    """Fill gaps like :func:`forward_fill`, but set ``amount_col`` to 0 in the generated rows."""
    filled_df = forward_fill(df, keys, time_col, through)
    return filled_df.withColumn(
        amount_col, when(col(time_col) == col("observed"), col(amount_col)).otherwise(0)
    )


def complete_grid(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    positions: range,
    value_col: str,
) -> DataFrame:
    """Densify to one row per key and position in ``positions``, with a null ``value_col`` for missing positions."""
    map_df = df.groupBy(*keys).agg(
        map_from_entries(collect_list(struct(position_col, value_col))).alias("_cells")
    )
    exploded_positions = explode(sequence(lit(positions[0]), lit(positions[-1])))
    grid_df = map_df.withColumn(position_col, exploded_positions)
    return grid_df.select(
        *keys,
        position_col,
        try_element_at("_cells", col(position_col)).alias(value_col),
    )


def collect_in_date_order(value: Column) -> Column:
    """Aggregate one ``value`` per ``usage_date`` into an array, oldest first."""
    return sort_array(collect_list(struct("usage_date", value.alias("value"))))["value"]


def lower_median(array_col: str) -> Column:
    """Return the median of an array, using the lower middle value if its length is even."""
    return get(sort_array(array_col), shiftright(size(array_col) - 1, 1))
