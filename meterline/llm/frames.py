"""Corpus table readers and DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from meterline.llm.batches import SHARD_BYTES, tuples_to_batches, batches_to_tuples
from meterline.operators.partitioning import get_num_cores
from meterline.session import configured
from meterline.sources.output import OutputStore
from meterline.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def ensure_parallelism(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Repartition a table that has too few files to keep half of the cores busy. Larger tables aren't shuffled."""
    n_cores = get_num_cores(df.sparkSession)
    is_small = (
        2 * len(df.inputFiles()) < n_cores and df.rdd.getNumPartitions() <= n_cores
    )
    return df.repartition(n_cores, id_col) if is_small else df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default allows 64 MB batches, and the executor and its Python workers each hold several copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * SHARD_BYTES))


def text_bytes(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary").alias("text")


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and immediately clean up its upstream shuffle files."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df.select("*"))


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`staged`, but as Parquet, where short texts and lists take a quarter the space."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return OutputStore(df.sparkSession, None).replace("rows", df.select("*"))


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` in order, using Arrow batches for input and output."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return tuples_to_batches(transform(batches_to_tuples(batches)), row_type)

    return df.mapInArrow(transform_batches, schema)
