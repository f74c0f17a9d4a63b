"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from meterline.llm.frames import staged
from meterline.operators.joins import join_lookup


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots themselves have no row.

    ``raw_edges`` is a two-column undirected edge list and may contain duplicates. Neighbours are only aggregated to
    their minimum or joined, never collected, and the number of iterations is logarithmic in the component size.
    """
    edges = staged(_canonicalize_edges(raw_edges))
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges


def with_component(df: DataFrame, components: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the component root of each ``doc_id``, defaulting to the id itself."""
    roots = components.select(
        col("node").alias("doc_id"), col("root").alias(output_col)
    )
    return df.join(roots, "doc_id", "left").withColumn(
        output_col, coalesce(output_col, "doc_id")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").filter("one != other")
    return pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    ).distinct()


def _min_neighbors(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_col)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = join_lookup(edges, _min_neighbors(edges, "root"), ["root"])
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = join_lookup(edges, _min_neighbors(edges, "node"), ["node"], "inner")
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _canonicalize_edges(joined.select(source, "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_upper", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(((F.max("is_upper") > 0) & (count("*") > 1)).alias("bad"))
        .filter("bad")
        .isEmpty()
    )
