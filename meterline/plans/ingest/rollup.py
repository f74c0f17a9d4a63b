"""A rollup table of daily credits, updated incrementally as new data is loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from meterline.functions.amounts import total
from meterline.functions.dates import timestamp_ntz_literal, year_month
from meterline.periods import DEFAULT_AS_OF, month_start
from meterline.sources.catalog import CREDIT_SUM_ALIASES, METERING, DataDir
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.output import OutputStore
from meterline.sources.workspace import materialize
from meterline.streaming.runner import AVAILABLE_NOW, merge_idempotently, run_batches

DAILY_ROLLUP_TABLE = "daily_rollup"
SCHEMA = (
    "account string, name string, usage_date date, n_rows bigint, credits_compute decimal(38,4), "
    "credits_cloud_services decimal(38,4), credits decimal(38,4), last_loaded_at timestamp_ntz"
)

_ROLLUP_KEY = ("account", "name", "usage_date")
_FIRST_BUILD = 0


def incremental_daily_rollup(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    first_build_before: date = month_start(DEFAULT_AS_OF),
) -> DataFrame:
    """Incrementally update and return daily credits per warehouse or service, including late-arriving rows.

    The keyed table ``daily_rollup`` is initially built from rows loaded before ``first_build_before``. Later loads are
    merged one calendar month at a time, and only the affected days are written. Spark's file source checkpoints the
    processed files, so a restart or a later run reads exactly the unprocessed ones, regardless of ``loaded_at``.
    """
    table = KeyedTable(
        spark,
        OutputStore(spark, output_dir).path(DAILY_ROLLUP_TABLE),
        _ROLLUP_KEY,
        SCHEMA,
        year_month("usage_date"),
    )
    sum_exprs = [
        total(name).alias(name) for name in ("n_rows", *CREDIT_SUM_ALIASES.values())
    ]
    agg_exprs = [*sum_exprs, F.max("last_loaded_at").alias("last_loaded_at")]
    step = when(
        col("loaded_at") >= timestamp_ntz_literal(first_build_before),
        year_month("loaded_at"),
    ).otherwise(_FIRST_BUILD)

    def merge_batch(metering: DataFrame, batch_id: int) -> None:
        rows = metering.withColumns(
            {"step": step, "n_rows": lit(1), "last_loaded_at": col("loaded_at")}
        )
        daily_totals = materialize(
            rows.withColumnsRenamed(CREDIT_SUM_ALIASES)
            .groupBy(*_ROLLUP_KEY, "step")
            .agg(*agg_exprs)
        )
        for step_id in sorted(daily_totals.agg(collect_set("step")).first()[0]):
            merge_idempotently(
                table,
                daily_totals.filter(col("step") == step_id),
                [batch_id, step_id],
                *agg_exprs,
            )

    run_batches(
        METERING.stream(spark, data_dir, AVAILABLE_NOW.source_options),
        table.path,
        AVAILABLE_NOW,
        merge_batch,
    )
    return table.read()
