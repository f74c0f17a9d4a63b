"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from meterline.functions.amounts import total
from meterline.session import is_local_mode

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="meterline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize ``lookup`` and add a broadcast hint if it is small enough and auto-broadcast is enabled.

    Adaptive query execution makes the same choice, but only after shuffling the other side of the join.
    """
    checkpointed = materialize(lookup)
    if lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
        return checkpointed
    # JSON size, including column names, approximates in-memory size regardless of column types.
    estimated_bytes = checkpointed.agg(
        total(octet_length(to_json(struct("*"))))
    ).first()[0]
    return (
        broadcast(checkpointed)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else checkpointed
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
