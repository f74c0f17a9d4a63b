"""Order-dependent operations on groups that may be too large for one task.

A window or ``collect_list`` processes a whole group in one task. These operators range-partition on the full sort
key instead, so a skewed group spans many tasks, and then combine one small result per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from meterline.functions.amounts import total
from meterline.operators.joins import join_lookup
from meterline.sources.workspace import materialize

_RANGE_ID_COLUMN = "_range"


def _partition_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return df.repartitionByRange(*group_by, *order_by).withColumn(
        _RANGE_ID_COLUMN, spark_partition_id()
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total ``x`` and a group total ``x_total`` for each entry ``x`` of ``amounts``.

    ``order_by`` must be unique within a group, and amounts must not be null. The running total of 1 is the row number.
    """
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    partitioned = materialize(_partition_by_range(df, group_by, order_by))
    # Only a partition's first and last group can span partitions, so this broadcasts at most two rows per partition.
    offsets = broadcast(_compute_range_offsets(partitioned, group_by, amounts))

    partition_window = Window.partitionBy(*group_by, _RANGE_ID_COLUMN).orderBy(
        *order_by
    )
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, amount in amounts.items():
        totals[name] = F.sum(amount).over(running_window) + zeroifnull(
            f"_earlier_{name}"
        )
        totals[f"{name}_total"] = F.sum(amount).over(full_window) + zeroifnull(
            f"_other_{name}"
        )
    return (
        join_lookup(partitioned, offsets, [*group_by, _RANGE_ID_COLUMN])
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def _compute_range_offsets(
    partitioned: DataFrame, group_by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """For each partition of a multi-partition group, sum the group's amounts in preceding and all other partitions."""
    group_window = Window.partitionBy(*group_by).orderBy(_RANGE_ID_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned.groupBy(*group_by, _RANGE_ID_COLUMN)
        .agg(*(total(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *group_by,
            _RANGE_ID_COLUMN,
            count("*").over(full_window).alias("_n_ranges"),
            *(
                F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in amounts
            ),
            *(
                (F.sum(name).over(full_window) - col(name)).alias(f"_other_{name}")
                for name in amounts
            ),
        )
        .filter(col("_n_ranges") > 1)
    )


def concat_ordered_text(
    order_by: Sequence[Column | str], text_column: str, descending: bool = False
) -> Column:
    """Concatenate ``text_column`` with newlines, sorted by ``order_by`` and skipping nulls. For bounded groups only."""
    return array_join(
        sort_array(collect_list(struct(*order_by, text_column)), asc=not descending)[
            text_column
        ],
        "\n",
    )


def concat_lines_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    text_column: str,
    descending: bool = False,
) -> DataFrame:
    """Return one row per group with ``n_lines`` and its newline-separated ``text_column``, sorted by ``order_by``.

    Lines are sorted and concatenated per partition, so the final aggregation only merges a few chunks per group.
    """
    grouped = _partition_by_range(df, group_by, order_by).groupBy(
        *group_by, _RANGE_ID_COLUMN
    )
    chunks = grouped.agg(
        count("*").alias("n_lines"),
        concat_ordered_text(order_by, text_column, descending).alias(text_column),
    )
    full_text = concat_ordered_text([_RANGE_ID_COLUMN], text_column, descending)
    return chunks.groupBy(*group_by).agg(
        total("n_lines").alias("n_lines"), full_text.alias(text_column)
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``rank_no``.

    Spark applies the rank limit before and after the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    rank_no = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= n)
