"""Monthly spend adjusted for restatements that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from meterline.functions.amounts import MONEY, total
from meterline.functions.dates import year_month
from meterline.operators.joins import stack
from meterline.operators.restatements import CHARGE_KEY
from meterline.sources.catalog import BILLING, RESTATEMENTS, DataDir
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.output import OutputStore
from meterline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    merge_idempotently,
    run_batches,
)

SCHEMA = "account string, month int, original_spend decimal(38,2), restated_spend decimal(38,2), n_changed bigint"

_MONTH_KEY = ("account", "month")
_CHANGE_TYPE = "struct<change_id: bigint, amount: decimal(18,2)>"
# Each row holds a charge's current values and its values before the last batch that updated it.
_CHARGES_SCHEMA = (
    ", ".join(f"{name} {BILLING.types[name]}" for name in CHARGE_KEY)
    + f", billed {MONEY}, change {_CHANGE_TYPE}, old_billed {MONEY}, old_change {_CHANGE_TYPE}, batch bigint"
)


def stream_restated_spend(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    cadence: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each account's original and restated monthly spend in the keyed table ``restated_spend``.

    The keyed table ``charges`` holds each charge's billed total and its change with the highest ``change_id``. Each
    micro-batch updates the charges with new restatements or billing rows, then applies the deltas to the monthly
    totals. Billing data is read only once.
    """
    output = OutputStore(spark, output_dir)
    charges_table = KeyedTable(
        spark,
        output.path("charges"),
        CHARGE_KEY,
        _CHARGES_SCHEMA,
        year_month("usage_date"),
    )
    spend_table = KeyedTable(spark, output.path("restated_spend"), _MONTH_KEY, SCHEMA)
    amount = col("usage_in_currency")
    change = struct("change_id", when(~col("is_deleted"), amount).alias("amount"))
    events = stack(
        BILLING.stream(spark, data_dir, cadence.source_options).select(
            *CHARGE_KEY, amount.alias("billed")
        ),
        RESTATEMENTS.stream(spark, data_dir, cadence.source_options).select(
            *CHARGE_KEY, change.alias("change")
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_idempotently(
            charges_table,
            batch_df.withColumn("batch", lit(batch_id)),
            [batch_id],
            *_charge_merge_aggs(batch_id),
        )
        new_metrics = _compute_charge_metrics("billed", "change")
        old_metrics = _compute_charge_metrics("old_billed", "old_change")
        updated_charges = (
            charges_table.last_written()
            .filter(col("batch") == batch_id)
            .withColumn("month", year_month("usage_date"))
        )
        deltas = updated_charges.select(
            *_MONTH_KEY,
            *(
                (new_metrics[name] - old_metrics[name]).alias(name)
                for name in new_metrics
            ),
        )
        merge_idempotently(
            spend_table,
            deltas,
            [batch_id],
            *(total(name).alias(name) for name in new_metrics),
        )

    run_batches(events, spend_table.path, cadence, process_batch)
    return spend_table.read()


def _charge_merge_aggs(batch_id: int) -> list[Column]:
    is_earlier_batch = col("batch") < batch_id
    return [
        total("billed").alias("billed"),
        F.max("change").alias("change"),
        total("billed", is_earlier_batch).alias("old_billed"),
        F.max(when(is_earlier_batch, col("change"))).alias("old_change"),
        F.max("batch").alias("batch"),
    ]


def _compute_charge_metrics(billed_col: str, change_col: str) -> dict[str, Column]:
    """Return expressions for a charge's contribution to each monthly metric."""
    is_changed = col(change_col).isNotNull()
    return {
        "original_spend": col(billed_col),
        "restated_spend": when(
            is_changed, zeroifnull(f"{change_col}.amount")
        ).otherwise(col(billed_col)),
        "n_changed": is_changed.cast("long"),
    }
