"""Rankings of accounts, warehouses and services by usage and cost."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from meterline.functions.amounts import EXACT_DECIMAL, safe_divide, share_pct, total
from meterline.operators import trend
from meterline.operators.joins import join_lookup
from meterline.operators.ordered import top_n_per_group, add_running_totals
from meterline.operators.pricing import LIST_PRICES, PriceList, with_price
from meterline.operators.series import aggregate_monthly_credits
from meterline.periods import DEFAULT_AS_OF, Period
from meterline.sources.catalog import BILLING, METERING, DataDir
from meterline.sources.workspace import materialize


def top_cost_movers(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_AS_OF, top: int = 5
) -> DataFrame:
    """Return each account's warehouses or services whose credit forecast differs most from the prior month.

    ``share_pct`` is a name's share of the sum of absolute changes in its account.
    """
    period = Period(as_of)
    scale = trend.common_denominator(period)
    movers = (
        METERING.read(spark, data_dir, period.prior_start, as_of)
        .groupBy("account", "name")
        .agg(*trend.month_sum_aggs("credits_used", period))
        .withColumn(
            "scaled_delta", trend.scaled_forecast(period) - col("prior_month") * scale
        )
        .filter(col("scaled_delta") != 0)
    )
    abs_delta = F.abs("scaled_delta")
    account_totals = movers.groupBy("account").agg(total(abs_delta).alias("movement"))
    top_movers = top_n_per_group(movers, ["account"], [abs_delta.desc(), "name"], top)
    return join_lookup(top_movers, account_totals, ["account"]).select(
        "account",
        "rank_no",
        "name",
        trend.mean_forecast(period.remaining_days).double().alias("forecast"),
        col("prior_month").cast("double"),
        safe_divide(col("scaled_delta"), scale).alias("delta"),
        share_pct(abs_delta, col("movement")).alias("share_pct"),
    )


def top_accounts_by_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    prices: PriceList = LIST_PRICES,
    top: int = 20,
) -> DataFrame:
    """Return the top accounts by forecast compute cost, with their share of the forecast across all accounts."""
    period = Period(as_of)
    metering = METERING.read(spark, data_dir, period.month_start, as_of)
    sums = metering.groupBy("account").agg(
        *trend.month_sum_aggs("credits_used", period)
    )
    costs = trend.convert_credits_to_dollars(
        with_price(
            sums,
            BILLING.read(spark, data_dir, last=as_of),
            prices,
            one_per_account=True,
        )
    )
    forecasts = materialize(
        costs.select("account", "mtd", trend.scaled_forecast(period).alias("scaled"))
    )
    grand_total = forecasts.agg(total("scaled")).scalar()

    sort_struct = struct(
        (-col("scaled")).alias("largest_first"), "account", "mtd", "scaled"
    )
    top_accounts = forecasts.orderBy(desc("scaled"), "account").limit(top)
    collected_df = top_accounts.agg(sort_array(collect_list(sort_struct)).alias("all"))
    ranked_df = collected_df.select(
        "all", posexplode("all").alias("index", "leader"), grand_total.alias("overall")
    )
    rank_no = col("index") + 1
    running_total = aggregate(
        F.slice("all.scaled", 1, rank_no),
        lit(0).cast(EXACT_DECIMAL),
        lambda acc, x: acc + x,
    )
    return ranked_df.select(
        rank_no.alias("rank_no"),
        "leader.account",
        col("leader.mtd").cast("double").alias("mtd"),
        safe_divide(col("leader.scaled"), trend.common_denominator(period)).alias(
            "forecast"
        ),
        share_pct(col("leader.scaled"), col("overall")).alias("share_pct"),
        share_pct(running_total, col("overall")).alias("cumulative_pct"),
    )


def credit_concentration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top warehouse or service per account and month, and the fewest needed to reach 80% of credits."""
    group_keys = ["account", "month"]
    credits = col("credits")
    monthly_credits = aggregate_monthly_credits(
        METERING.read(spark, data_dir), "account", "name"
    ).filter(credits > 0)
    ranked_df = add_running_totals(
        monthly_credits, group_keys, [credits.desc(), "name"], {"running": credits}
    )
    preceding_total = col("running") - credits
    group_total = col("running_total")
    return ranked_df.groupBy(*group_keys).agg(
        count("*").alias("n_names"),
        F.max(group_total).alias("credits"),
        F.max(when(preceding_total == 0, col("name"))).alias("top_name"),
        share_pct(F.max(credits), F.max(group_total)).alias("top_share_pct"),
        count_if(preceding_total * 100 < group_total * 80).alias("names_for_80_pct"),
    )
