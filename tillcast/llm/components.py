"""Distributed connected components, computed without collecting the graph to the driver.

Uses the large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    expr,
    greatest,
    inline,
    least,
)

from tillcast.llm.execution import skew_safe_join, checkpoint_and_release_shuffles
from tillcast.sources.scratch import get_shared_dir


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Write an iteration's edges to the shared directory and read them back.

    This gives Spark accurate size statistics. A checkpoint would keep the size estimate, whose
    number of digits multiplies with every iteration.
    """
    path = f"{get_shared_dir(edges.sparkSession)}/links-{uuid4().hex}"
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _with_min_neighbour(
    edges: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    """Add ``lowest``, the minimum ID among the node in ``node_col`` and its neighbours."""
    min_neighbours = checkpoint_and_release_shuffles(
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", node_col)
    )
    return skew_safe_join(
        edges, min_neighbours, node_col, neighbour_col, "left"
    ).withColumn("lowest", coalesce("lowest", node_col))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        inline(
            expr(
                "array(struct(high AS node, true AS up), struct(low AS node, false AS up))"
            )
        )
    )
    return (
        endpoints.groupBy("node")
        .agg((bool_or("up") & (count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node ID reachable from it.

    ``edges`` must have two long columns. The number of iterations is logarithmic in the length of
    the longest path, and a node's adjacency list is never collected in one place.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    current_edges = checkpoint_and_release_shuffles(
        oriented_edges.filter("high != low").distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoint_and_release_shuffles(
            _with_min_neighbour(current_edges, "low", "high")
            .selectExpr("high", "lowest AS low")
            .distinct()
        )
        joined = _with_min_neighbour(current_edges, "high", "low")
        current_edges = _materialize_edges(
            joined.selectExpr(
                "IF(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct()
        )
    return current_edges.union(
        current_edges.select("low").distinct().select("low", "low")
    ).toDF("node", "component")
