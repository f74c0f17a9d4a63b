"""Helpers to inspect Spark physical plans."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from meterline.session import configured
from tests.support.compare import Rows, collect_rows

# Disable automatic broadcast joins and partition coalescing so that small tables behave like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Lower the AQE thresholds so that a few thousand rows with the same key count as skew.
SKEWED_DATA_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.shuffle.partitions": "50",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

_NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "FlatMapGroupsInPandas",
)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return _get_executed_plan(df).split("== Initial Plan ==")[0]


def run_with_large_data_settings(
    spark: SparkSession, job: Callable[..., DataFrame], data_dir: str
) -> tuple[Rows, str]:
    """Run a job and return its rows, along with the plans of its result and of every write and checkpoint."""
    with configured(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "2"}
    ), _capture_materialized_plans(spark) as plans:
        result_df = job(spark, data_dir)
        plans.append(_get_executed_plan(result_df))
        return collect_rows(result_df), "\n".join(plans)


def assert_scalable(plans: str) -> None:
    """Reject cross joins, non-scalable Python UDFs, and single-partition shuffles of anything but partial aggregates."""
    assert [operator for operator in _NON_SCALABLE_OPERATORS if operator in plans] == []
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plans)
    )


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def _capture_materialized_plans(spark: SparkSession) -> Iterator[list[str]]:
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(method):
        def wrapper(df, *args):
            plans.append(_get_executed_plan(df))
            return method(df, *args)

        return wrapper

    patches = {
        "write": property(with_plan_capture(dataframe_cls.write.fget)),
        "checkpoint": with_plan_capture(dataframe_cls.checkpoint),
    }
    with patch.multiple(dataframe_cls, **patches):
        yield plans
