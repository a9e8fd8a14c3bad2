"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases
the edge count or collects a node's neighbours in one task, and the number of steps is logarithmic
in the component size, even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_salted
from tillbook.sources.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` in an edge list with its `component`, identified by its minimum node ID.

    Component roots (the minimum nodes) and isolated nodes are omitted from the result.
    """
    endpoints = F.greatest(src_col, dst_col).alias("high"), F.least(
        src_col, dst_col
    ).alias("low")
    edges = materialize(
        df.select(*endpoints).filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _with_min_neighbour(edges: DataFrame, end: str) -> DataFrame:
    """Add `lowest`: the minimum lower-ID neighbour of each edge's `end` node, or null if none."""
    min_neighbours = edges.groupBy(F.col("high").alias(end)).agg(
        F.min("low").alias("lowest")
    )
    return join_salted(edges, min_neighbours, [end], F.struct("high", "low"), "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-ID neighbours to the minimum of the node and its neighbours."""
    new_low = F.coalesce("lowest", "low").alias("low")
    return _with_min_neighbour(edges, "low").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(edges, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower-ID neighbour has exactly one edge."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            (F.bool_or(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
        )
        .filter("unsettled")
        .isEmpty()
    )
