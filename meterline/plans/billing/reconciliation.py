"""Reconciliation of metered credits against billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from meterline.functions.amounts import credit_total, money_total
from meterline.functions.dates import year_month
from meterline.operators.allocation import allocate
from meterline.operators.joins import join_lookup, stack
from meterline.operators.pricing import filter_compute_charges
from meterline.operators.series import aggregate_monthly_credits
from meterline.sources.catalog import BILLING, METERING, DataDir


def metered_vs_billed(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each account and date where metered and billed credits differ.

    ``status`` is ``unbilled`` or ``unmetered`` if one side has no rows, and ``mismatch`` otherwise.
    """
    join_keys = ["account", "usage_date"]
    metered_df = (
        METERING.read(spark, data_dir)
        .groupBy(*join_keys)
        .agg(credit_total().alias("metered"))
    )
    billed_df = (
        filter_compute_charges(BILLING.read(spark, data_dir))
        .groupBy(*join_keys)
        .agg(credit_total("quantity").alias("billed"))
    )
    status = when(col("billed").isNull(), "unbilled").when(
        col("metered").isNull(), "unmetered"
    )
    comparison_df = metered_df.join(billed_df, join_keys, "full").select(
        *join_keys,
        zeroifnull("metered").alias("metered"),
        zeroifnull("billed").alias("billed"),
        (zeroifnull("metered") - zeroifnull("billed")).alias("difference"),
        status.otherwise("mismatch").alias("status"),
    )
    return comparison_df.filter(col("difference") != 0)


def billed_cost_allocation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Allocate each account's monthly compute bill to warehouses and services pro rata by credits, exact to the cent.

    If no warehouse or service used credits in a month, the full bill is returned as one row flagged ``unallocated``.
    """
    join_keys = ["account", "month"]
    charges_df = filter_compute_charges(BILLING.read(spark, data_dir))
    bills_df = charges_df.groupBy(
        "account", year_month("usage_date").alias("month")
    ).agg(money_total().alias("amount"))
    usage_df = aggregate_monthly_credits(
        METERING.read(spark, data_dir), "account", "name"
    ).filter(col("credits") > 0)
    cost_pools_df = join_lookup(
        bills_df,
        usage_df.groupBy(*join_keys).agg(credit_total("credits").alias("total_weight")),
        join_keys,
    )

    weighted_df = join_lookup(usage_df, cost_pools_df, join_keys, "inner").withColumn(
        "weight", col("credits")
    )
    unallocated_df = cost_pools_df.filter(col("total_weight").isNull()).withColumns(
        {"weight": lit(1), "total_weight": lit(1)}
    )
    return allocate(stack(weighted_df, unallocated_df), join_keys, "name").select(
        *join_keys,
        "name",
        zeroifnull("credits").alias("credits"),
        col("share").alias("cost"),
        col("credits").isNull().alias("unallocated"),
    )
