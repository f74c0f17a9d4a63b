"""Change point detection, clustering and anomaly scoring on account and warehouse usage history."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    desc,
    get,
    greatest,
    inline,
    lag,
    lit,
    map_from_entries,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from meterline.functions.amounts import (
    CREDITS,
    MONEY,
    credit_total,
    bytes_to_gb,
    safe_divide,
    total,
)
from meterline.functions.dates import is_workday
from meterline.operators.fitting import detect_change_points
from meterline.operators.joins import join_lookup, stack
from meterline.operators.partitioning import small_tasks, repartition_by_keys
from meterline.operators.series import (
    aggregate_daily_credits,
    get_daily_database_sizes,
    fill_with_zeros,
    collect_in_date_order,
    lower_median,
)
from meterline.sources.catalog import BILLING, METERING, STORAGE, DataDir
from meterline.sources.workspace import materialize

_HOURS = range(24)
_PROFILES_PER_TASK = 250_000
_MIN_TRAINING_TASKS = 8
_SEED = 1

_NEIGHBOURS_EACH_SIDE = 4
# Shrink correlations and floor standard deviations to keep the covariance matrix non-singular.
_CORRELATION_SHRINKAGE = 0.9
_MIN_DEVIATION = 0.01


def usage_level_shifts(
    spark: SparkSession, data_dir: DataDir, min_days: int = 14, penalty: float = 3.0
) -> DataFrame:
    """Segment each account's daily credits at change points to detect sustained level shifts.

    ``shift`` is the change in the daily mean from the previous segment. A higher ``penalty`` gives fewer segments.
    """
    daily_credits = repartition_by_keys(
        aggregate_daily_credits(METERING.read(spark, data_dir), "account"), "account"
    )
    account_series = (
        fill_with_zeros(daily_credits, ["account"], "credits")
        .groupBy("account")
        .agg(
            F.min("usage_date").alias("start"),
            collect_in_date_order(col("credits").cast(CREDITS)).alias("series"),
        )
    )

    def summarize_segment(end: Column, index: Column) -> Column:
        begin = get("bounds", index)
        credits = aggregate(
            F.slice("series", begin + 1, end - begin),
            lit(0).cast(CREDITS),
            lambda acc, x: acc + x,
        )
        return struct(
            date_add("start", begin).alias("first_date"),
            date_add("start", end - 1).alias("last_date"),
            (end - begin).alias("n_days"),
            safe_divide(credits, end - begin).alias("mean_credits"),
        )

    change_points = account_series.withColumn(
        "bounds",
        detect_change_points(col("series").cast("array<double>"), min_days, penalty),
    )
    segments = change_points.select(
        "account",
        inline(transform(F.slice("bounds", 2, size("bounds")), summarize_segment)),
    )
    previous_mean = lag("mean_credits").over(
        Window.partitionBy("account").orderBy("first_date")
    )
    return segments.withColumn("shift", col("mean_credits") - previous_mean)


def load_profile_clusters(
    spark: SparkSession, data_dir: DataDir, n_clusters: int = 8
) -> DataFrame:
    """Cluster warehouses and services by hourly load profile (e.g. office hours or nightly batches) using k-means.

    ``profile`` is the share of credits in each UTC hour, and ``distance`` is its Euclidean distance to the centroid.
    """
    profiles = materialize(_build_hourly_profiles(METERING.read(spark, data_dir)))
    clustered_df = _assign_clusters(profiles, n_clusters)
    centroids = clustered_df.groupBy("cluster_id").agg(
        array(*(avg(col("profile")[h]) for h in _HOURS)).alias("centre")
    )
    squared_distance = sum(
        (col("profile")[hour] - col("centre")[hour]) ** 2 for hour in _HOURS
    )
    # Safe to broadcast: there is one centroid per cluster regardless of data volume.
    return join_lookup(clustered_df, broadcast(centroids), ["cluster_id"]).select(
        "account",
        "name",
        "profile",
        "cluster_id",
        sqrt(squared_distance).alias("distance"),
    )


def usage_anomaly_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank each account's days by a multivariate anomaly score over credits, storage and billed dollars.

    Each feature is compared with its rolling median over days of the same type, workday or weekend. ``score`` is
    the Mahalanobis distance of the three residuals under the account's own covariance, so a high bill without
    matching credits scores higher than a busy day. ``main_factor`` is the feature with the largest absolute z-score.
    """
    feature_cols = ("credits", "storage_gb", "billed")
    account_window = Window.partitionBy("account")
    rolling_window = (
        Window.partitionBy("account", is_workday("usage_date"))
        .orderBy("usage_date")
        .rowsBetween(-_NEIGHBOURS_EACH_SIDE, _NEIGHBOURS_EACH_SIDE)
    )
    z = {name: col(f"z_{name}") for name in feature_cols}

    def scaled_residual(name: str) -> Column:
        """Scale the residual by the account's mean and apply asinh so one outlier can't mask others. 0 if unknown."""
        baseline = lower_median(f"near_{name}")
        return zeroifnull(
            asinh(
                safe_divide(
                    col(name) - baseline,
                    avg(F.abs(name).cast("double")).over(account_window),
                )
            )
        )

    def standardize(name: str) -> Column:
        return z[name] / greatest(
            sqrt(avg(z[name] ** 2).over(account_window)), lit(_MIN_DEVIATION)
        )

    daily_features = (
        _build_daily_usage_features(spark, data_dir)
        .withColumns(
            {
                f"near_{name}": collect_list(col(name).cast("double")).over(
                    rolling_window
                )
                for name in feature_cols
            }
        )
        .withColumns({f"z_{name}": scaled_residual(name) for name in feature_cols})
        .withColumns({f"z_{name}": standardize(name) for name in feature_cols})
    )
    main_factor = greatest(
        *(
            struct(F.abs(z[name]).alias("size"), lit(name).alias("name"))
            for name in feature_cols
        )
    )
    scored_df = daily_features.select(
        "account",
        "usage_date",
        *feature_cols,
        F.round(_mahalanobis_distance(*z.values(), account_window), 6).alias("score"),
        when(main_factor["size"] > 0, main_factor["name"]).alias("main_factor"),
    )
    return scored_df.withColumn(
        "rank_no",
        row_number().over(account_window.orderBy(desc("score"), "usage_date")),
    )


def _build_hourly_profiles(metering: DataFrame) -> DataFrame:
    hourly_credits = (
        metering.filter(col("credits_used") > 0)
        .groupBy("account", "name", F.hour("start_time").alias("hour"))
        .agg(total("credits_used").alias("credits"))
    )
    by_name = hourly_credits.groupBy("account", "name").agg(
        map_from_entries(
            collect_list(struct("hour", col("credits").cast("double")))
        ).alias("by_hour"),
        total("credits").cast("double").alias("credits"),
    )
    shares = (
        zeroifnull(try_element_at("by_hour", lit(hour))) / col("credits")
        for hour in _HOURS
    )
    return by_name.select("account", "name", array(*shares).alias("profile"))


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    n_profiles, has_distinct_profiles = profiles.agg(
        count("*"), F.min("profile") != F.max("profile")
    ).first()
    if not has_distinct_profiles:
        return profiles.withColumn("cluster_id", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    # Seeded centroid initialization depends on row position, so partition and sort deterministically.
    n_tasks = max(_MIN_TRAINING_TASKS, n_profiles // _PROFILES_PER_TASK)
    training_df = vectors.repartition(n_tasks, "account", "name").sortWithinPartitions(
        "account", "name"
    )
    k_means = KMeans(
        k=n_clusters,
        seed=_SEED,
        initSteps=5,
        maxIter=100,
        solver="row",
        predictionCol="cluster_id",
    )
    return k_means.fit(training_df).transform(vectors).drop("features")


def _build_daily_usage_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build features for each account and date with data. Missing credits are 0; missing storage or billing is null.

    The result is repartitioned by account into tasks of bounded size, so per-account windows need no further shuffle.
    """
    group_keys = ("account", "usage_date")
    metering, storage, billing = (
        source.read(spark, data_dir) for source in (METERING, STORAGE, BILLING)
    )
    combined_df = stack(
        metering.select(*group_keys, col("credits_used").alias("credits")),
        get_daily_database_sizes(storage).select(*group_keys, "bytes"),
        billing.select(*group_keys, zeroifnull("usage_in_currency").alias("billed")),
    )
    daily_features = combined_df.groupBy(*group_keys).agg(
        credit_total("credits").alias("credits"),
        bytes_to_gb(F.sum("bytes")).alias("storage_gb"),
        F.sum("billed").cast(MONEY).alias("billed"),
    )
    with small_tasks(spark, metering, storage, billing) as n_tasks:
        return materialize(daily_features).repartition(n_tasks, "account")


def _mahalanobis_distance(
    a: Column, b: Column, c: Column, window: WindowSpec
) -> Column:
    """Return the Mahalanobis distance of three standardized values from 0, using their correlations over ``window``."""
    ab, ac, bc = (
        avg(x * y).over(window) * _CORRELATION_SHRINKAGE
        for x, y in ((a, b), (a, c), (b, c))
    )
    determinant = 1 + 2 * ab * ac * bc - ab**2 - ac**2 - bc**2
    squared_terms = a**2 * (1 - bc**2) + b**2 * (1 - ac**2) + c**2 * (1 - ab**2)
    cross_terms = (
        a * b * (ac * bc - ab) + a * c * (ab * bc - ac) + b * c * (ab * ac - bc)
    )
    return sqrt((squared_terms + 2 * cross_terms) / determinant)
