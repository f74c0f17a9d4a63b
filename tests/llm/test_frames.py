"""Tests for the size limit on Arrow batches passed to tasks."""

import pyarrow as pa

from meterline.llm.batches import SHARD_BYTES
from meterline.llm.frames import limit_arrow_batch_size

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(ARROW_BATCH_BYTES_SETTING, "100")
    for session in (default_session, custom_session):
        limit_arrow_batch_size(session)
    texts = default_session.range(0, 2000, numPartitions=1).selectExpr(
        "repeat('x', 10000)"
    )
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert max(row.n for row in batch_sizes.collect()) < 3 * SHARD_BYTES
    assert custom_session.conf.get(ARROW_BATCH_BYTES_SETTING) == "100"
