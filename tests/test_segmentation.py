"""Tests for segmentation. K-means has no unique solution, so these check invariants of any converged fit."""

import numpy as np
import pytest
from payrisk.queries import customers
from tests.support import assert_same_rows

RFM_SCHEMA = "recency bigint, frequency bigint, monetary double"


def compute_squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return np.square(points[:, None] - np.array(centroids)).sum(axis=2)


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def clustered(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, customers.rfm_clusters(spark, data_dir).toArrow()


def test_rfm_clusters_are_deterministic(spark, clustered):
    assert_same_rows(customers.rfm_clusters(spark, clustered[0]), clustered[1])


def assert_valid_kmeans_sweep(sweep_df, points: np.ndarray, k_values: range) -> None:
    rows = sorted(sweep_df.collect())
    assert [row.k for row in rows] == list(k_values)
    assert [row.inertia for row in rows] == sorted(
        (row.inertia for row in rows), reverse=True
    )
    for k, centroids, sizes, inertia in rows:
        squared_distances = compute_squared_distances(points, centroids)
        assignments = squared_distances.argmin(axis=1)
        assert (
            sizes == np.bincount(assignments, minlength=k).tolist() and min(sizes) > 0
        )
        assert inertia == pytest.approx(squared_distances.min(axis=1).sum(), abs=1e-9)
        updated_inertia = sum(
            points[assignments == cluster].var(axis=0).sum() * sizes[cluster]
            for cluster in range(k)
        )
        assert updated_inertia >= 0.99 * inertia - 1e-9
