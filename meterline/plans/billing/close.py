"""Month-end close: apply all corrections to the three sources in one run and build the final monthly statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from meterline.functions.amounts import credit_total, bytes_to_gb, money_total, total
from meterline.functions.dates import year_month
from meterline.operators import exports
from meterline.operators.joins import stack
from meterline.operators.pricing import LIST_PRICES, PriceList, price_rank_key
from meterline.operators.restatements import apply_restatements
from meterline.operators.series import forward_fill, get_daily_database_sizes
from meterline.periods import DEFAULT_AS_OF, month_end
from meterline.plans.ingest.loading import (
    QUARANTINE_TABLE,
    read_export_lines,
    get_latest_readings,
)
from meterline.sources.catalog import (
    BILLING,
    EXPORTS,
    METERING,
    RESTATEMENTS,
    STORAGE,
    DataDir,
)
from meterline.sources.output import OutputStore
from meterline.sources.workspace import materialize

STATEMENTS_TABLE = "monthly_statements"


def month_end_close(
    spark: SparkSession,
    data_dir: DataDir,
    last_month: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    prices: PriceList = LIST_PRICES,
) -> DataFrame:
    """Build final monthly statements per account through the month of ``last_month``, with corrected and raw totals.

    Metering is deduplicated to the latest readings and merged with the exports. Storage is deduplicated and
    forward-filled. Billing has all restatements applied. Credits are priced at the month-end service level.

    Rejected export lines are appended to ``metering_quarantine`` unless already present, and ``monthly_statements``
    is overwritten, partitioned by month. The sources are not modified, so the job is idempotent.
    """
    store = OutputStore(spark, output_dir)
    end_date = month_end(last_month)
    store.check_apart(
        STATEMENTS_TABLE, data_dir, METERING, STORAGE, BILLING, EXPORTS, RESTATEMENTS
    )
    parsed_df = materialize(exports.parse_lines(read_export_lines(spark, data_dir)))
    rejected_df = parsed_df.filter(col("status") != exports.ACCEPTED_STATUS).select(
        *EXPORTS.columns, "status"
    )
    store.append(
        QUARANTINE_TABLE, store.not_stored(QUARANTINE_TABLE, rejected_df, ["line_id"])
    )

    def select_measures(df: DataFrame, **measures: Column) -> DataFrame:
        usage_date = (
            to_date("start_time") if "start_time" in df.columns else col("usage_date")
        )
        measure_cols = (measure.alias(name) for name, measure in measures.items())
        return df.filter(usage_date <= end_date).select(
            "account", year_month(usage_date).alias("month"), *measure_cols
        )

    # Read storage without a date filter: a later reading of a database can cause a gap in a closed month to be filled.
    metering_df, billing_df = (
        source.read(spark, data_dir, last=end_date) for source in (METERING, BILLING)
    )
    storage_df = STORAGE.read(spark, data_dir)
    restatements_df = RESTATEMENTS.read(spark, data_dir, last=end_date)
    credits = col("credits_used")
    dollars = col("usage_in_currency")
    measures_df = stack(
        select_measures(
            exports.merge_into(get_latest_readings(metering_df), parsed_df),
            credits=credits,
        ),
        select_measures(
            forward_fill(
                get_daily_database_sizes(storage_df), ("account", "database_id")
            ),
            size=col("bytes"),
        ),
        select_measures(
            apply_restatements(billing_df, restatements_df),
            billed=dollars,
            mark=price_rank_key(),
        ),
        select_measures(metering_df, raw_credits=credits),
        select_measures(storage_df, raw_size=col("average_database_bytes")),
        select_measures(billing_df, raw_billed=dollars),
    )
    statements_df = _build_statements(measures_df, prices)
    return store.replace(STATEMENTS_TABLE, statements_df, "month").select(
        *statements_df.columns
    )


def _build_statements(measures_df: DataFrame, prices: PriceList) -> DataFrame:
    monthly_df = measures_df.groupBy("account", "month").agg(
        F.max("mark").alias("mark"),
        credit_total("credits").alias("credits"),
        bytes_to_gb(total("size")).alias("storage_gb"),
        money_total("billed").alias("billed"),
        credit_total("raw_credits").alias("raw_credits"),
        bytes_to_gb(total("raw_size")).alias("raw_storage_gb"),
        money_total("raw_billed").alias("raw_billed"),
    )
    price = prices.at_mark(
        F.max("mark").over(Window.partitionBy("account").orderBy("month"))
    )
    cost = (col("credits") * price).cast("decimal(38,5)").alias("compute_cost")
    total_cols = ("storage_gb", "billed", "raw_credits", "raw_storage_gb", "raw_billed")
    return monthly_df.select(
        "account", "month", "credits", price.alias("price"), cost, *total_cols
    )
