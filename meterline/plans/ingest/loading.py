"""Jobs that write new or corrected versions of the source tables. The sources themselves are never modified.

The merged and cleaned tables retain their source's columns, so other jobs can use them as drop-in replacements.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, zeroifnull

from meterline.functions.amounts import CREDITS, total
from meterline.operators import exports
from meterline.operators.joins import stack
from meterline.operators.partitioning import repartition_for_parsing, small_tasks
from meterline.operators.restatements import apply_restatements
from meterline.sources.catalog import (
    BILLING,
    CHARGE_TYPES,
    CREDIT_COLUMNS,
    EXPORTS,
    METERING,
    MONTH_PARTITION,
    RESTATEMENTS,
    DataDir,
)
from meterline.sources.output import OutputStore, with_month_partition
from meterline.sources.workspace import materialize

LOADED_EXPORTS_TABLE = "metering_loaded"
QUARANTINE_TABLE = "metering_quarantine"
MERGED_METERING_TABLE = "metering_merged"
CLEANED_METERING_TABLE = "metering_cleaned"
RESTATED_BILLING_TABLE = "billing_restated"


def load_metering_exports(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate the export lines, load the valid rows and quarantine the rest.

    Valid rows are appended to ``metering_loaded``, partitioned by usage month. Rejected lines are appended to
    ``metering_quarantine`` with their file, raw text and rejection reason. Lines that are already stored are skipped.
    Returns the union of both tables.
    """
    output = OutputStore(spark, output_dir)
    with small_tasks(spark, EXPORTS.read(spark, data_dir)):
        lines = read_export_lines(spark, data_dir)
        for table in (LOADED_EXPORTS_TABLE, QUARANTINE_TABLE):
            lines = output.not_stored(table, lines, ["line_id"])
        # Materialize instead of caching: appending to a table makes Spark recompute every cache that reads it.
        parsed = materialize(exports.parse_lines(lines))

    is_accepted = col("status") == exports.ACCEPTED_STATUS
    accepted = with_month_partition(
        parsed.filter(is_accepted).select("line_id", *exports.FIELDS), "start_time"
    )
    rejected = parsed.filter(~is_accepted).select(*EXPORTS.columns, "status")
    stored = stack(
        output.append(LOADED_EXPORTS_TABLE, accepted, MONTH_PARTITION).withColumn(
            "status", lit(exports.ACCEPTED_STATUS)
        ),
        output.append(QUARANTINE_TABLE, rejected),
    )
    return stored.select("line_id", "status", *exports.FIELDS)


def merge_metering_exports(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert exported hourly readings into the metering history and return a summary per account and date.

    Overwrites the ``metering_merged`` table. New rows get ``loaded_at`` as their load timestamp, which defaults to the
    end of their usage date. Only history dates present in the exports are joined; the rest are copied without a shuffle.
    """
    output = OutputStore(spark, output_dir)
    output.check_apart(MERGED_METERING_TABLE, data_dir, METERING, EXPORTS)
    history = METERING.read(spark, data_dir)
    with small_tasks(spark, history, EXPORTS.read(spark, data_dir)):
        parsed = exports.parse_lines(read_export_lines(spark, data_dir))
        stored = output.replace_by_month(
            MERGED_METERING_TABLE,
            exports.merge_into(history, parsed, loaded_at),
            "start_time",
        )
    return stored.groupBy(
        "account", col("start_time").cast("date").alias("usage_date")
    ).agg(
        count("*").alias("n_rows"),
        count_if(col("replaced")).alias("n_updated"),
        count_if(~col("replaced")).alias("n_inserted"),
        total("credits_used").cast(CREDITS).alias("credits"),
    )


def merge_billing_restatements(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Return the billing table with all corrections and withdrawals applied. Restated rows carry their ``change_id``.

    Overwrites the ``billing_restated`` table, where a restated row's load timestamp is the time of its change.
    """
    output = OutputStore(spark, output_dir)
    output.check_apart(RESTATED_BILLING_TABLE, data_dir, BILLING, RESTATEMENTS)
    billing = BILLING.read(spark, data_dir)
    changes = RESTATEMENTS.read(spark, data_dir)
    with small_tasks(spark, billing, changes):
        stored = output.replace_by_month(
            RESTATED_BILLING_TABLE, apply_restatements(billing, changes), "usage_date"
        )
    return stored.select(*CHARGE_TYPES, "change_id")


def metering_latest_rows(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the metering history, keeping the most recently loaded version of each reading.

    Ties are broken by highest credits. ``overcount`` is the excess credits that a report on the raw table would
    include. Overwrites the ``metering_cleaned`` table.
    """
    output = OutputStore(spark, output_dir)
    output.check_apart(CLEANED_METERING_TABLE, data_dir, METERING)
    history = METERING.read(spark, data_dir)
    with small_tasks(spark, history):
        return output.replace_by_month(
            CLEANED_METERING_TABLE, get_latest_readings(history), "start_time"
        )


def get_latest_readings(metering: DataFrame) -> DataFrame:
    key_columns = ("account", "service_type", "entity_id", "name", "start_time")
    version = struct(
        "loaded_at",
        "credits_used",
        "credits_used_compute",
        "credits_used_cloud_services",
    )
    # Spark sorts by the grouping columns here, which is much faster with numeric columns before string columns.
    return (
        metering.groupBy("start_time", "entity_id", "account", "name", "service_type")
        .agg(
            F.max(version).alias("kept"),
            count("*").alias("n_versions"),
            total("credits_used").alias("credits"),
        )
        .select(
            *key_columns,
            *(f"kept.{column}" for column in (*CREDIT_COLUMNS, "loaded_at")),
            "n_versions",
            (col("credits") - zeroifnull("kept.credits_used"))
            .cast(CREDITS)
            .alias("overcount"),
        )
    )


def read_export_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return repartition_for_parsing(EXPORTS.read(spark, data_dir), "line_id")
