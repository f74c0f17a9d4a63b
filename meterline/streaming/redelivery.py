"""Daily totals over an at-least-once stream, where duplicates can arrive arbitrarily late.

Spark's streaming ``dropDuplicates`` would keep every row in state indefinitely and shuffle all copies of a row to one
task. Instead, seen rows are stored in Parquet by date, so each micro-batch reads only the dates it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from meterline.functions.amounts import total
from meterline.functions.dates import year_month
from meterline.operators.joins import join_lookup, deduplicate_rows
from meterline.periods import month_number
from meterline.sources.catalog import METERING, MONTH_PARTITION, DataDir
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.output import OutputStore
from meterline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    is_pending,
    merge_idempotently,
    run_batches,
)

SCHEMA = "account string, usage_date date, n_rows bigint, credits decimal(38,4), last_start_time timestamp_ntz"

_DAY_KEY = ("account", "usage_date")
# These columns rarely differ when the others match, so they aren't worth hashing.
_DERIVED_COLUMNS = ("usage_date", "credits_used")


def stream_daily_credits(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily credits per account in the keyed table ``daily_credits``, counting redelivered rows once.

    Rows are duplicates if they match on every column except ``loaded_at``. New rows are tagged with their batch ID,
    written to the keyed table ``seen_rows``, then read back and merged into the totals.
    """
    output = OutputStore(spark, output_dir)
    month = year_month("usage_date")
    metering = METERING.stream(spark, data_dir, cadence.source_options).drop(
        "loaded_at"
    )
    seen_schema = f"{metering.schema.toDDL()}, batch bigint"
    seen_table = KeyedTable(
        spark, output.path("seen_rows"), metering.columns, seen_schema, month
    )
    totals_table = KeyedTable(
        spark, output.path("daily_credits"), _DAY_KEY, SCHEMA, month
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(seen_table, [batch_id]):
            new_df = _deduplicate_against_seen(
                batch_df, seen_table
            ).sortWithinPartitions(month, "usage_date")
            seen_table.upsert(
                new_df.withColumn("batch", lit(batch_id)), {"position": [batch_id]}
            )
        inserted_df = (
            seen_table.last_written()
            .filter(col("batch") == batch_id)
            .withColumn("n_rows", lit(1))
        )
        inserted_df = inserted_df.withColumnsRenamed(
            {"credits_used": "credits", "start_time": "last_start_time"}
        )
        sum_aggs = (total(name).alias(name) for name in ("n_rows", "credits"))
        merge_idempotently(
            totals_table,
            inserted_df,
            [batch_id],
            *sum_aggs,
            F.max("last_start_time").alias("last_start_time"),
        )

    run_batches(metering, totals_table.path, cadence, process_batch)
    return totals_table.read()


def _deduplicate_against_seen(batch_df: DataFrame, seen_table: KeyedTable) -> DataFrame:
    """Deduplicate ``batch_df`` and drop rows already seen in earlier batches."""
    deduplicated_df = deduplicate_rows(
        batch_df, batch_df.drop(*_DERIVED_COLUMNS).columns
    )
    if not seen_table.version:
        return deduplicated_df
    dates = batch_df.agg(collect_set("usage_date")).first()[0]
    months = set(map(month_number, dates))
    seen_df = seen_table.read(
        col(MONTH_PARTITION).isin(months), wanted=batch_df
    ).filter(col("usage_date").isin(dates))
    return join_lookup(
        deduplicated_df, seen_df.select(*seen_table.key), seen_table.key, "left_anti"
    )
