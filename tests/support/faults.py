"""Fault injection helpers that simulate mid-job crashes and loss of intermediate data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_at(
    owner: object, name: str, call_no: int, after: bool = False
) -> Iterator[None]:
    """Inject and expect a crash just before, or just ``after``, call ``call_no`` (1-based) of ``owner.name``."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("simulated stop")

    with patch.object(owner, name, call_or_crash), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


@contextmanager
def unreadable(paths: list[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that reading them fails, and restore them on exit."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as happens when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
