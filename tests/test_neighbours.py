import numpy as np
import pyarrow as pa
import pytest

from tillbook.operators.kernels import find_cells_in_radius, fit_cell_tree
from tillbook.operators.neighbours import nearest_neighbours


def search(spark, vectors: np.ndarray, k: int, **options):
    df = spark.createDataFrame(
        pa.table({"key": range(len(vectors)), "v": vectors.tolist()})
    )
    return (
        nearest_neighbours(df, "key", "v", k, **options)
        .orderBy("key", "peer_rank")
        .toPandas()
    )


def pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


@pytest.fixture(scope="module")
def vectors():
    """Return two clusters of unequal variance, an outlier, and duplicates (a third of all rows)."""
    rng = np.random.default_rng(2)
    clusters = [
        rng.normal(mean, stddev, (150, 12)) for mean, stddev in ((0, 1), (2, 0.01))
    ]
    return rng.permutation(
        np.vstack([*clusters, np.full((1, 12), 500.0), np.zeros((150, 12))])
    )


@pytest.mark.parametrize("cell_size", [1, 3, 40, None, 10_000])
def test_search_is_exact_for_any_cell_size(spark, vectors, cell_size):
    result = search(spark, vectors, 5, cell_size=cell_size)
    distances = pairwise_distances(vectors)
    expected_ids = np.argsort(distances, axis=1, kind="stable")[:, :5]
    assert result["peer_id"].tolist() == expected_ids.ravel().tolist()
    assert np.allclose(result["distance"], distances[result["key"], result["peer_id"]])


def test_approximate_search_has_high_recall_and_bounded_error(spark, vectors):
    result = search(spark, vectors, 5, cell_size=40, slack=0.5)
    exact_distances = np.sort(pairwise_distances(vectors), axis=1)[:, :5].ravel()
    assert (result["distance"] <= 1.5 * exact_distances + 1e-12).all()
    assert np.isclose(result["distance"], exact_distances).mean() > 0.98


@pytest.mark.parametrize("count", [1, 3])
def test_returns_all_other_rows_when_k_exceeds_row_count(spark, count):
    assert len(search(spark, np.eye(count), 5)) == count * (count - 1)


def test_cells_are_balanced_and_radius_search_visits_few_cells():
    points = np.random.default_rng(4).uniform(size=(20_000, 3))
    tree = fit_cell_tree(points[:8192], depth=8)
    _, cell_ids = find_cells_in_radius(tree, points, np.zeros(len(points)))
    point_indices, _ = find_cells_in_radius(tree, points, np.full(len(points), 0.04))
    assert (
        len(cell_ids) == len(points)
        and np.bincount(cell_ids).max() < 2 * len(points) / 256
    )
    assert len(point_indices) < 5 * len(points)
