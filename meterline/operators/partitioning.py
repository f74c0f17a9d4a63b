"""Partition tuning for workloads where Spark's size-based defaults produce too few or too many tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterline.session import configured, is_local_mode

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Maximum compressed bytes per task under small_tasks(), for file scans and coalesced shuffle partitions.
# The file open cost is scaled down proportionally, so that small files are still packed into one task.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
}
_SHUFFLE_TASKS_PER_SCAN_TASK = 2


def get_num_cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution won't resize.

    This is the session setting, capped at the core count in local mode, where extra partitions bring no benefit.
    """
    n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return (
        min(n_partitions, get_num_cores(spark))
        if is_local_mode(spark)
        else n_partitions
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for CPU-intensive work. A later ``groupBy`` on the same keys reuses this shuffle."""
    return df.repartition(get_num_shuffle_partitions(df.sparkSession), *keys)


def repartition_for_parsing(scan: DataFrame, id_column: str) -> DataFrame:
    """Repartition text data for parsing, unless it already has more partitions than there are cores.

    Text compresses so well that a few row groups, each read by a single task, can take minutes to parse.
    """
    has_enough_partitions = scan.rdd.getNumPartitions() > get_num_cores(
        scan.sparkSession
    )
    return scan if has_enough_partitions else repartition_by_keys(scan, id_column)


@contextmanager
def small_tasks(spark: SparkSession, *scans: DataFrame) -> Iterator[int]:
    """Temporarily cap partition sizes, so that more input produces more tasks rather than larger ones.

    Usage rows expand to about twenty times their on-disk size when sorted or grouped, so default-sized partitions
    need gigabytes of memory. The shuffle partition count scales with ``scans`` and is yielded. Session settings
    already below :data:`PARTITION_SIZE_SETTINGS` are preserved.
    """
    size_settings = {
        name: str(min(max_bytes, _parse_byte_size(spark.conf.get(name))))
        for name, max_bytes in PARTITION_SIZE_SETTINGS.items()
    }
    with configured(spark, size_settings):
        n_scan_tasks = sum(scan.rdd.getNumPartitions() for scan in scans)
        n_shuffle_partitions = max(
            get_num_shuffle_partitions(spark),
            _SHUFFLE_TASKS_PER_SCAN_TASK * n_scan_tasks,
        )
        with configured(
            spark,
            {SHUFFLE_PARTITIONS_SETTING: str(n_shuffle_partitions)} if scans else {},
        ):
            yield n_shuffle_partitions


@contextmanager
def enough_tasks(spark: SparkSession, scan: DataFrame) -> Iterator[None]:
    """Temporarily raise the shuffle partition count if it is too low for ``scan``. It is never lowered."""
    min_partitions = _SHUFFLE_TASKS_PER_SCAN_TASK * scan.rdd.getNumPartitions()
    with configured(
        spark,
        {
            SHUFFLE_PARTITIONS_SETTING: str(
                max(int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)), min_partitions)
            )
        },
    ):
        yield


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``128m`` or ``1GB``, to bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
