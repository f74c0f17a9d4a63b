"""Cost-saving analyses that identify where an account may be overspending."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    datediff,
    hour,
    isnull,
    lit,
    lpad,
    max_by,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from meterline.functions.amounts import (
    EXACT_DECIMAL,
    credit_total,
    bytes_to_gb,
    share_pct,
    total,
)
from meterline.functions.dates import year_month
from meterline.operators.joins import join_lookup, stack
from meterline.operators.overlap import SETS_PER_TILE, find_most_similar_sets
from meterline.operators.series import get_daily_database_sizes
from meterline.periods import DEFAULT_AS_OF, RUN_RATE_DAYS, Period
from meterline.sources.catalog import METERING, STORAGE, DataDir
from meterline.sources.workspace import materialize

# The service_type value for warehouses.
WAREHOUSE = "WAREHOUSE"


def cloud_services_overhead(
    spark: SparkSession, data_dir: DataDir, allowance_pct: int = 10
) -> DataFrame:
    """Return cloud services credits as a percentage of compute credits per account and month (reports only sum them).

    ``excess_credits`` sums the cloud services credits above ``allowance_pct`` of the same day's compute credits.
    ``n_days_over`` counts the days that exceeded the allowance.
    """
    by_day = METERING.read(spark, data_dir).groupBy("account", "usage_date")
    daily_totals = by_day.agg(
        total("credits_used_compute").alias("compute"),
        total("credits_used_cloud_services").alias("cloud"),
    )
    excess = col("cloud") - col("compute") * allowance_pct / 100
    return daily_totals.groupBy("account", year_month("usage_date").alias("month")).agg(
        credit_total("compute").alias("credits_compute"),
        credit_total("cloud").alias("credits_cloud_services"),
        share_pct(total("cloud"), total("compute")).alias("overhead_pct"),
        count_if(excess > 0).alias("n_days_over"),
        total(excess, excess > 0).cast(EXACT_DECIMAL).alias("excess_credits"),
    )


def dormant_storage_accounts(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    idle_days: int = 7,
) -> DataFrame:
    """Return accounts that stored data but used no credits in the last ``idle_days`` days.

    ``size_gb`` is the size on the latest ``size_date``, and ``last_used`` is the latest date with credit usage, if any.
    """
    idle_start = as_of - timedelta(days=idle_days - 1)
    latest_storage = (
        get_daily_database_sizes(STORAGE.read(spark, data_dir, idle_start, as_of))
        .groupBy("account", "usage_date")
        .agg(bytes_to_gb(total("bytes")).alias("size_gb"))
        .groupBy("account")
        .agg(
            F.max("usage_date").alias("size_date"),
            max_by("size_gb", "usage_date").alias("size_gb"),
        )
    )
    usage = METERING.read(spark, data_dir, last=as_of).filter(col("credits_used") > 0)
    accounts = latest_storage.join(
        usage.groupBy("account").agg(F.max("usage_date").alias("last_used")),
        "account",
        "left",
    )
    return accounts.filter(
        (col("size_gb") > 0) & (isnull("last_used") | (col("last_used") < idle_start))
    )


def warehouse_merge_candidates(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Match each warehouse to the one in its account with the most similar active hours over the last 30 days.

    Merging such a pair could save credits. ``overlap_pct`` is the Jaccard similarity of their active hours, as a
    percentage. Ties are broken by lowest ID, and a warehouse with no overlapping hours has a null ``partner_id``.
    """
    warehouses = materialize(_build_active_hour_bitmaps(spark, data_dir, as_of))
    # Pair warehouses with identical bitmaps directly, so the similarity search needs only one representative of each.
    bitmap_key = ["account", "hours"]
    entity_id = col("entity_id")
    representatives = warehouses.groupBy(*bitmap_key, "n_hours").agg(
        F.min(entity_id).alias("entity_id")
    )
    joined = join_lookup(
        warehouses,
        representatives.select(*bitmap_key, entity_id.alias("first")),
        bitmap_key,
    )
    duplicates = joined.filter("entity_id != first").withColumns(
        {"shared_hours": col("n_hours"), "overlap": lit(1.0)}
    )
    candidates = stack(
        duplicates.withColumn("partner_id", col("first")),
        duplicates.withColumns({"partner_id": entity_id, "entity_id": col("first")}),
        find_most_similar_sets(representatives, sets_per_tile),
    )
    best_match_agg = F.min(
        struct((-col("overlap")).alias("negated"), "partner_id", "shared_hours")
    )
    best_matches = candidates.groupBy("account", "entity_id").agg(
        best_match_agg.alias("best")
    )
    return warehouses.join(best_matches, ["account", "entity_id"], "left").select(
        *warehouses.drop("hours").columns,
        "best.partner_id",
        zeroifnull("best.shared_hours").alias("shared_hours"),
        zeroifnull(-100 * col("best.negated")).alias("overlap_pct"),
    )


def _build_active_hour_bitmaps(
    spark: SparkSession, data_dir: DataDir, as_of: date
) -> DataFrame:
    """Return each warehouse's latest ``name``, total ``credits`` and a bitmap of its active ``hours``."""
    start_date = Period(as_of).run_rate_start
    usage = METERING.read(spark, data_dir, start_date, as_of).filter(
        (col("service_type") == WAREHOUSE)
        & col("entity_id").isNotNull()
        & (col("credits_used") > 0)
    )
    daily_usage = usage.groupBy(
        "account",
        "entity_id",
        "name",
        datediff("usage_date", lit(start_date)).alias("day"),
    ).agg(
        F.max("start_time").alias("latest"),
        total("credits_used").alias("credits"),
        bit_or(call_function("shiftleft", lit(1), hour("start_time"))).alias("hours"),
    )
    daily_masks = [
        zeroifnull(bit_or(when(col("day") == day, col("hours"))))
        for day in range(RUN_RATE_DAYS)
    ]
    warehouses = daily_usage.groupBy("account", "entity_id").agg(
        F.max(struct("latest", "name"))["name"].alias("name"),
        credit_total("credits").alias("credits"),
        array(*daily_masks).alias("hours"),
    )
    n_hours = aggregate("hours", lit(0), lambda acc, mask: acc + bit_count(mask))
    bitmap = unhex(
        array_join(transform("hours", lambda mask: lpad(F.hex(mask), 6, "0")), "")
    )
    return warehouses.withColumns({"n_hours": n_hours, "hours": bitmap})
