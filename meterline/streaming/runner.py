"""Helpers for running streaming queries that write to keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from meterline.operators.joins import merge_aggregates
from meterline.operators.partitioning import (
    SHUFFLE_PARTITIONS_SETTING,
    get_num_shuffle_partitions,
    small_tasks,
)
from meterline.session import configured
from meterline.sources.catalog import MONTH_PARTITION
from meterline.sources.keyed_table import KeyedTable

# State grows with the number of accounts, so it is kept on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings. These never affect a stream's result.

    Without an ``interval``, the job processes all available files and exits, and the next run resumes from the
    checkpoint. With an interval such as ``"5 minutes"``, it keeps running.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None

    @property
    def source_options(self) -> dict[str, str]:
        rate_limit = (
            {"maxFilesPerTrigger": str(self.max_files_per_batch)}
            if self.max_files_per_batch
            else {}
        )
        # By default, Spark ignores late-arriving files that are more than a week older than the newest file.
        return {"maxFileAge": "36500d", **rate_limit}

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = TriggerConfig()


def run_batches(
    stream: DataFrame,
    path: str,
    cadence: TriggerConfig,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its ID, checkpointing under ``path``.

    On restart, Spark replays the unfinished batch with the same ID, so ``process_batch`` must be idempotent.
    A batch may be a full backfill, so reads and shuffles are split into small tasks according to its size.
    """
    spark = stream.sparkSession

    def process_with_small_tasks(batch_df: DataFrame, batch_id: int) -> None:
        # Configure both sessions: the batch uses the stream's cloned session, while stored tables use the original.
        with small_tasks(batch_df.sparkSession, batch_df), small_tasks(spark, batch_df):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{path}/_progress"
    )
    with small_tasks(spark), configured(spark, _get_stream_settings(spark)):
        query = (
            writer.trigger(**cadence.trigger)
            .foreachBatch(process_with_small_tasks)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def upsert_stream(
    updates: DataFrame, path: str, key_cols: Sequence[str], cadence: TriggerConfig
) -> DataFrame:
    """Upsert a streaming aggregate into the keyed table at ``path`` and return the table's rows.

    Each update contains the full new value for its key, so writes are idempotent.
    """
    table = KeyedTable(updates.sparkSession, path, key_cols, updates.schema)
    run_batches(updates, path, cadence, lambda batch_df, _: table.upsert(batch_df))
    return table.read()


def merge_idempotently(
    table: KeyedTable, batch_df: DataFrame, position: list[int], *aggs: Column
) -> None:
    """Merge ``batch_df`` into ``table`` by key using the aggregates ``aggs``, unless it has already been applied.

    ``position`` starts with the batch ID and is committed with the data, so a replay is a no-op. The table is the
    only state: only the month partitions in ``batch_df`` are read, and only the batch's keys are shuffled.
    """
    if not table.version:
        table.upsert(batch_df.groupBy(*table.key).agg(*aggs), {"position": position})
    elif is_pending(table, position):
        existing_df = table.read(
            (
                None
                if table.month is None
                else build_month_partition_filter(batch_df, table.month)
            ),
            batch_df.select(*table.key),
        )
        table.upsert(
            merge_aggregates(existing_df, batch_df, table.key, *aggs),
            {"position": position},
        )


def is_pending(table: KeyedTable, position: list[int]) -> bool:
    return not table.version or position > table.note["position"]


def build_month_partition_filter(df: DataFrame, month_col: Column | str) -> Column:
    """Build a partition filter on ``usage_month`` for the months present in ``df``."""
    return col(MONTH_PARTITION).isin(df.agg(collect_set(month_col)).first()[0])


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings a stream captures at startup: shuffle partitions and defaults for unset state store options."""
    state_defaults = {
        name: value
        for name, value in STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    return state_defaults | {
        SHUFFLE_PARTITIONS_SETTING: str(get_num_shuffle_partitions(spark))
    }
