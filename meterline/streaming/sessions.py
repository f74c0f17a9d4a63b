"""Sessionization of metering data into periods of continuous activity.

Spark's streaming session windows are emitted only after the watermark closes them, and late data is dropped. Instead,
each micro-batch is merged with the stored sessions, so open sessions are visible and a late row can merge two sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_interval,
    session_window,
    timestamp_add,
)

from meterline.functions.amounts import total
from meterline.functions.dates import hour_start, year_month
from meterline.operators.joins import join_lookup, stack
from meterline.sources.catalog import METERING, MONTH_PARTITION, DataDir
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.output import OutputStore
from meterline.sources.workspace import broadcast_if_small
from meterline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    is_pending,
    run_batches,
)

SCHEMA = (
    "account string, name string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "n_rows bigint, credits decimal(38,4)"
)

_SERIES_KEY = ("account", "name")
_SESSION_KEY = (*_SERIES_KEY, "session_start", "session_end")


def stream_activity_sessions(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain open and closed sessions per warehouse or service in the keyed table ``activity_sessions``.

    Each row with positive credits covers one hour from its start time. Overlapping or adjacent hours form a session.
    """
    path = OutputStore(spark, output_dir).path("activity_sessions")
    table = KeyedTable(spark, path, _SESSION_KEY, SCHEMA, year_month("session_end"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_metadata = {"position": [batch_id]}
        if not table.version:
            table.upsert(_merge_intervals(_build_intervals(batch_df)), commit_metadata)
        # The merge is additive, so skip replayed batches to avoid double counting.
        elif is_pending(table, [batch_id]):
            first_month = batch_df.agg(year_month(F.min("start_time"))).first()[0]
            existing_sessions = table.read(col(MONTH_PARTITION) >= lit(first_month))
            table.upsert(
                compute_session_changes(existing_sessions, batch_df),
                commit_metadata,
                removed=col("n_rows").isNull(),
            )

    active_df = METERING.stream(spark, data_dir, cadence.source_options).filter(
        col("credits_used") > 0
    )
    run_batches(
        active_df.select(*_SERIES_KEY, "start_time", "credits_used"),
        path,
        cadence,
        process_batch,
    )
    return table.read()


def compute_session_changes(
    existing_sessions: DataFrame, metering: DataFrame
) -> DataFrame:
    """Return sessions created or updated by new ``metering`` rows, plus tombstones (null metrics) for superseded ones."""
    start = col("session_start")
    end = col("session_end")
    batch_bounds = metering.groupBy(*_SERIES_KEY).agg(
        F.min("start_time").alias("earliest"),
        _add_one_hour(F.max("start_time")).alias("latest"),
    )
    overlaps_batch = (end >= col("earliest")) & (start <= col("latest"))
    candidate_sessions = join_lookup(
        existing_sessions, broadcast_if_small(batch_bounds), _SERIES_KEY, "inner"
    ).filter(overlaps_batch)
    existing_intervals = candidate_sessions.select(
        *_SERIES_KEY,
        start.alias("start"),
        _interval_length(start, end),
        "n_rows",
        "credits",
    )
    sessions = _merge_intervals(stack(existing_intervals, _build_intervals(metering)))
    return stack(
        sessions,
        join_lookup(
            candidate_sessions.select(*_SESSION_KEY),
            sessions.select(*_SESSION_KEY),
            _SESSION_KEY,
            "left_anti",
        ),
    )


def _build_intervals(metering: DataFrame) -> DataFrame:
    """Convert metering rows to intervals (``start``, ``length``) that may still overlap or be adjacent.

    Spark's partial aggregation combines identical intervals before the shuffle, reducing hour-aligned rows to at most
    24 per series per day. Unaligned rows may all be distinct, so they are pre-aggregated by clock hour. This is safe
    because a series' rows within the same hour always share a session.
    """
    start_time = col("start_time")
    bucketed_df = metering.withColumn("hour", hour_start(start_time))
    aligned_intervals = bucketed_df.filter(start_time == col("hour")).select(
        *_SERIES_KEY,
        start_time.alias("start"),
        make_interval(hours=lit(1)).alias("length"),
        lit(1).alias("n_rows"),
        col("credits_used").alias("credits"),
    )
    unaligned_intervals = (
        bucketed_df.filter(start_time != col("hour"))
        .groupBy(*_SERIES_KEY, "hour")
        .agg(
            F.min(start_time).alias("start"),
            _interval_length(F.min(start_time), _add_one_hour(F.max(start_time))),
            count("*").alias("n_rows"),
            total("credits_used").alias("credits"),
        )
    )
    return stack(aligned_intervals, unaligned_intervals.drop("hour"))


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each series' overlapping or adjacent intervals into sessions."""
    sessions = intervals.groupBy(
        *_SERIES_KEY, session_window("start", col("length"))
    ).agg(
        col("session_window.start").alias("session_start"),
        col("session_window.end").alias("session_end"),
        total("n_rows").alias("n_rows"),
        total("credits").alias("credits"),
    )
    return sessions.drop("session_window")


def _interval_length(start: Column, end: Column) -> Column:
    return make_interval(secs=(end - start).cast("decimal(18,6)")).alias("length")


def _add_one_hour(timestamp: Column) -> Column:
    return timestamp_add("HOUR", lit(1), timestamp)
