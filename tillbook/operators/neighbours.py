"""Distributed k-nearest-neighbour search that avoids an all-pairs comparison.

Space is partitioned into cells with similar point counts by recursively splitting oversized cells
on the executors. Each point is first queried against its own cell, which bounds its search radius,
and then against only the other cells within that radius.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.operators.joins import join_salted, prepare_for_skew_join
from tillbook.operators.kernels import (
    CellTree,
    as_matrix,
    find_cells_in_radius,
    fit_cell_tree,
    find_nearest_in_radius,
)
from tillbook.sources.scratch import materialize

MIN_CELL_SIZE, MAX_CELL_SIZE = 4, 2048
# Each level splits a cell into at most 2^8 child cells, sampling 32 points per child.
_SPLITS_PER_LEVEL = 8
_SAMPLE_PER_CELL = 32
# Approximate maximum number of points that a task routes through one cell's tree.
_POINTS_PER_SALT = 20_000
_TREE_SCHEMA = (
    "cell long, lanes long, origin array<double>, rotation array<array<double>>, "
    "axes array<long>, cuts array<double>"
)
_MATCH_SCHEMA = pa.schema(
    {"point": pa.int64(), "other": pa.int64(), "distance": pa.float64()}
)


def nearest_neighbours(
    df: DataFrame,
    key: str,
    vector_col: str,
    k: int,
    slack: float = 0.0,
    cell_size: int | None = None,
) -> DataFrame:
    """Return each row's `k` nearest other rows as `key`, `peer_rank`, `peer_id` and `distance`.

    `key` must be a unique bigint and `vector_col` an array of finite doubles. The distance is
    Euclidean and the search is exact for any `cell_size`. A positive `slack` makes it approximate:
    it searches fewer cells and may return a neighbour up to `1 + slack` times as far away as the
    true neighbour of that rank.
    """
    rows = materialize(
        df.select(F.col(key).alias("id"), F.col(vector_col).alias("vector"))
    )
    points = materialize(_distinct_points(rows, k + 1))
    candidates = _nearest_points(
        points.select("point", "vector"), k + 1, slack, cell_size
    ).join(
        points.select(
            F.col("point").alias("other"), F.explode("members").alias("peer_id")
        ),
        "other",
    )
    # Rows with the same vector share candidates. Keep k + 1, since one may be the row itself.
    top_candidates = prepare_for_skew_join(_keep_nearest(candidates, "point", k + 1))
    peers = (
        rows.join(points, "vector").join(top_candidates, "point").where("peer_id != id")
    )
    ranked = _keep_nearest(peers, "id", k)
    return ranked.select(F.col("id").alias(key), "peer_rank", "peer_id", "distance")


def _distinct_points(df: DataFrame, max_members: int) -> DataFrame:
    """Deduplicate vectors, keeping the lowest `max_members` ids of each, as lower ids win ties."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        df.withColumn("place", row_number)
        .where(F.col("place") <= max_members)
        .groupBy("vector")
        .agg(F.min("id").alias("point"), F.collect_list("id").alias("members"))
    )


def _keep_nearest(pairs: DataFrame, query_col: str, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(query_col).orderBy("distance", "peer_id")
    )
    return pairs.withColumn("peer_rank", rank).where(F.col("peer_rank") <= k)


def _nearest_points(
    points: DataFrame, k: int, slack: float, cell_size: int | None
) -> DataFrame:
    """Return candidate pairs as `point`, `other` and `distance`.

    The candidates include each point's `k` nearest points, counting the point itself.
    """
    if cell_size is None:
        cell_size = min(
            max(2 * math.isqrt(points.count()), MIN_CELL_SIZE), MAX_CELL_SIZE
        )
    root_points = materialize(points.withColumn("cell", F.lit(0).cast("long")))
    indexed_points = root_points.withColumn("reach", F.lit(0.0))
    levels = []
    while not (
        trees := materialize(_fit_oversized_cell_trees(indexed_points, cell_size))
    ).isEmpty():
        levels.append(trees)
        indexed_points = materialize(_assign_to_child_cells(indexed_points, trees))
    local_matches = materialize(
        _search_cells(
            indexed_points.withColumn("reach", F.lit(math.inf)), indexed_points, k
        )
    )

    kth_distance = F.when(F.count("*") == k, F.max("distance")).otherwise(math.inf)
    radii = local_matches.groupBy("point").agg(kth_distance.alias("reach"))
    queries = root_points.join(
        indexed_points.select("point", F.col("cell").alias("home")), "point"
    )
    cell_queries = reduce(
        lambda df, trees: _assign_to_child_cells(df, trees, slack),
        levels,
        queries.join(radii, "point"),
    )
    return local_matches.unionByName(
        _search_cells(cell_queries.where("cell != home"), indexed_points, k)
    )


def _fit_oversized_cell_trees(indexed_points: DataFrame, cell_size: int) -> DataFrame:
    """Fit a tree to a bounded sample of each cell that has more than `cell_size` points."""

    def fit(sample: pa.Table) -> pa.Table:
        points = as_matrix(sample.sort_by("point")["vector"])
        if not np.isfinite(points).all():
            raise ValueError("vectors must be finite")
        tree = fit_cell_tree(points, sample["depth"][0].as_py())
        fields = {name: [value.tolist()] for name, value in tree._asdict().items()}
        return pa.table(
            {"cell": sample["cell"][:1], "lanes": sample["lanes"][:1], **fields}
        )

    count = F.col("count")
    # Sample-based splits are slightly uneven, so target a cell size below the limit.
    depth = F.least(F.ceil(F.log2(1.5 * count / cell_size)), F.lit(_SPLITS_PER_LEVEL))
    split_params = {"depth": depth, "lanes": F.ceil(count / _POINTS_PER_SALT)}
    oversized_cells = materialize(
        indexed_points.groupBy("cell")
        .count()
        .where(count > cell_size)
        .withColumns(split_params)
    )
    is_sampled = F.pmod(F.xxhash64("point", "cell"), count) < _SAMPLE_PER_CELL * F.pow(
        2, "depth"
    )
    sample = join_salted(
        indexed_points, oversized_cells, ["cell"], F.col("point")
    ).where(is_sampled)
    return sample.groupBy("cell").applyInArrow(fit, _TREE_SCHEMA)


def _assign_to_child_cells(
    points: DataFrame, trees: DataFrame, slack: float = 0.0
) -> DataFrame:
    """Replicate each point of a split cell to every child cell within `reach / (1 + slack)`."""

    def assign_leaves(batch: pa.Table, tree_table: pa.Table) -> pa.Table:
        batch = batch.drop_columns("lane")
        if not len(batch) or not len(tree_table):
            return batch
        tree = CellTree(
            *(np.array(tree_table[name][0].as_py()) for name in CellTree._fields)
        )
        radii = batch["reach"].to_numpy() / (1 + slack)
        point_idx, leaves = find_cells_in_radius(
            tree, as_matrix(batch["vector"]), radii
        )
        return (
            batch.take(point_idx)
            .drop_columns("leaf")
            .append_column("leaf", pa.array(leaves))
        )

    salt = F.pmod(F.xxhash64("point"), F.coalesce("lanes", F.lit(1)))
    salted_points = (
        join_salted(
            points, trees.select("cell", "lanes"), ["cell"], F.col("point"), "left"
        )
        .withColumns({"lane": salt, "leaf": F.lit(None).cast("long")})
        .drop("lanes")
    )
    salted_trees = trees.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    child_cell = F.when(F.isnull("leaf"), F.col("cell")).otherwise(
        F.xxhash64("cell", "leaf")
    )
    return (
        _group_with_fresh_aliases(salted_points, "cell", "lane")
        .cogroup(_group_with_fresh_aliases(salted_trees, "cell", "lane"))
        .applyInArrow(assign_leaves, salted_points.drop("lane").schema)
        .withColumn("cell", child_cell)
        .drop("leaf")
    )


def _group_with_fresh_aliases(df: DataFrame, *keys: str) -> GroupedData:
    # Both sides of a cogroup may share lineage. Aliasing avoids ambiguous column references.
    return df.select(*(F.col(name).alias(name) for name in df.columns)).groupBy(*keys)


def _search_cells(
    cell_queries: DataFrame, indexed_points: DataFrame, k: int
) -> DataFrame:
    """For each query against a cell, find the cell's `k` nearest points within radius `reach`."""

    def search(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not len(queries) or not len(points):
            return _MATCH_SCHEMA.empty_table()
        points = points.sort_by("point")
        radii = queries["reach"].to_numpy()
        query_idx, point_idx, distances = find_nearest_in_radius(
            as_matrix(queries["vector"]), radii, as_matrix(points["vector"]), k
        )
        pair_ids = queries["point"].take(query_idx), points["point"].take(point_idx)
        return pa.table([*pair_ids, distances], schema=_MATCH_SCHEMA)

    return (
        _group_with_fresh_aliases(
            cell_queries.select("cell", "point", "vector", "reach"), "cell"
        )
        .cogroup(
            _group_with_fresh_aliases(
                indexed_points.select("cell", "point", "vector"), "cell"
            )
        )
        .applyInArrow(search, from_arrow_schema(_MATCH_SCHEMA))
    )
