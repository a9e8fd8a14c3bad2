"""NumPy kernels that run inside tasks, each on a batch or a cell of bounded size.

They are pickled by value, so Tillbook does not need to be installed on the executors.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of distances computed per block, sized to fit in the CPU cache.
_BLOCK_SIZE = 100_000
# A conservative bound on the relative rounding error of a squared distance.
_ROUNDING_TOLERANCE = 1e-9
# Terms are treated as collinear when their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-10


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix, without per-row Python objects."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def invert_moments(
    moments: np.ndarray, num_required: int | None = None
) -> np.ndarray | None:
    """Return a generalized inverse of a cross-product matrix.

    Returns None unless the first `num_required` terms (all by default) are identifiable. The
    remaining terms may be constant or collinear.
    """
    scale = np.sqrt(np.diag(moments))
    scale_matrix = np.outer(*[np.where(scale > 0, scale, 1)] * 2)
    eigvals, eigvecs = np.linalg.eigh(moments / scale_matrix)
    is_zero = eigvals < _RANK_TOLERANCE
    if (eigvecs[:num_required, is_zero] ** 2).sum() > _RANK_TOLERANCE:
        return None
    return (
        (eigvecs[:, ~is_zero] / eigvals[~is_zero])
        @ eigvecs[:, ~is_zero].T
        / scale_matrix
    )


def fit_exponential_smoothing(
    values: np.ndarray, lengths: np.ndarray, alphas: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exponentially smooth the series concatenated in `values`, vectorized over series and alphas.

    Returns each series' best alpha (the first on ties), final level and sum of squared errors.
    """
    starts = np.cumsum(lengths) - lengths
    levels = np.repeat(values[starts, None], len(alphas), axis=1)
    squared_errors = np.zeros_like(levels)
    for step in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        errors = values[starts[active] + step, None] - levels[active]
        squared_errors[active] += errors * errors
        levels[active] += alphas * errors
    series_idx = np.arange(len(lengths))
    best_idx = squared_errors.argmin(axis=1)
    return (
        alphas[best_idx],
        levels[series_idx, best_idx],
        squared_errors[series_idx, best_idx],
    )


def fit_column_factors(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, iterations: int
) -> np.ndarray:
    """Fit `value = row factor x column factor` to sparse data by iterative proportional fitting."""
    row_totals = np.bincount(rows, values)
    column_totals = np.bincount(columns, values)
    column_factors = np.ones(len(column_totals))
    for _ in range(iterations):
        row_factors = row_totals / np.bincount(rows, column_factors[columns])
        column_factors = column_totals / np.bincount(columns, row_factors[rows])
    return column_factors


class CellTree(NamedTuple):
    """A k-d tree whose median splits along principal axes give cells with equal point counts.

    Node `i` has the children `2i` and `2i + 1`. The root is 1, and the leaves are the cells.
    """

    origin: np.ndarray
    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.axes).bit_length() - 1

    def rotate(self, points: np.ndarray) -> np.ndarray:
        """Project points onto the tree's axes, with rounding independent of the batch size."""
        return np.einsum("ij,jk->ik", points - self.origin, self.rotation)


def fit_cell_tree(sample: np.ndarray, depth: int) -> CellTree:
    """Build a tree by splitting each node along the highest-variance axis of its sample points."""
    rotation = np.linalg.eigh(np.atleast_2d(np.cov((sample - sample[0]).T)))[1]
    tree = CellTree(
        sample[0], rotation, np.zeros(2**depth, dtype=int), np.zeros(2**depth)
    )
    node_points = {1: tree.rotate(sample)}
    for node in range(1, 2**depth):
        points = node_points.pop(node)
        if len(points):
            tree.axes[node] = points.var(axis=0).argmax()
            # Split between distinct values so that both children get points, even with many ties.
            values = np.unique(points[:, tree.axes[node]])
            tree.cuts[node] = values[[len(values) // 2 - 1, len(values) // 2]].mean()
        is_above = points[:, tree.axes[node]] > tree.cuts[node]
        node_points[2 * node], node_points[2 * node + 1] = (
            points[~is_above],
            points[is_above],
        )
    return tree


def find_cells_in_radius(
    tree: CellTree, points: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point indices, cells) for each point's own cell and all others within its radius."""
    rotated = tree.rotate(points)
    point_idx = np.arange(len(points))
    nodes = np.ones(len(points), dtype=np.int64)
    cell_offsets = np.zeros_like(rotated)
    for _ in range(tree.depth):
        axis = tree.axes[nodes]
        split_offset = rotated[point_idx, axis] - tree.cuts[nodes]
        near_child = 2 * nodes + (split_offset > 0)
        far_offsets = cell_offsets.copy()
        far_offsets[np.arange(len(point_idx)), axis] = split_offset
        crosses_split = np.linalg.norm(far_offsets, axis=1) < radii[point_idx] * (
            1 + _ROUNDING_TOLERANCE
        )
        point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
        nodes = np.concatenate([near_child, near_child[crosses_split] ^ 1])
        cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
    return point_idx, nodes


def find_nearest_in_radius(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's `k` nearest points within its radius.

    Returns query indices, point indices and distances.
    """
    k = min(k, len(points))
    centre = points.mean(axis=0)
    centred_queries = queries - centre
    centred_points = points - centre
    # |q - p|^2 - |q|^2 = |p|^2 - 2 q.p ranks the points by distance with one matrix product.
    left = np.column_stack([centred_queries, np.ones(len(queries))])
    right = np.vstack([-2 * centred_points.T, (centred_points**2).sum(axis=1)])
    thresholds = radii**2 * (1 + _ROUNDING_TOLERANCE) - (centred_queries**2).sum(
        axis=1
    ) * (1 - _ROUNDING_TOLERANCE)
    query_idx, point_idx = [], []
    batch_size = 1 + _BLOCK_SIZE // len(points)
    for start in range(0, len(queries), batch_size):
        scores = left[start : start + batch_size] @ right
        in_radius = np.flatnonzero(
            scores.min(axis=1) <= thresholds[start : start + batch_size]
        )
        query_idx.append(np.repeat(start + in_radius, k))
        point_idx.append(np.argpartition(scores[in_radius], k - 1)[:, :k].flatten())
    query_idx = np.concatenate(query_idx)
    point_idx = np.concatenate(point_idx)
    distances = np.linalg.norm(points[point_idx] - queries[query_idx], axis=1)
    mask = distances <= radii[query_idx]
    return query_idx[mask], point_idx[mask], distances[mask]
