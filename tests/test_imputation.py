"""Tests for KNN imputation against a brute-force nearest-neighbour search."""

import numpy as np
import pytest
from payrisk.queries import features, features_sql
from payrisk.runtime import create_local_df
from tests.support import column, run_sql

COLUMNS = ("a", "b", "c", "d")


def make_feature_table(spark, values):
    schema = "row_key bigint, " + ", ".join(
        f"{name} double" for name in COLUMNS[: len(values[0])]
    )
    return create_local_df(
        spark, [(key, *row) for key, row in enumerate(values)], schema
    )


def generate_values_with_missing(n_rows: int) -> np.ndarray:
    """Generate skewed data with ties, many duplicate rows and randomly placed missing values."""
    rng = np.random.default_rng(3)
    columns = (
        rng.lognormal(3, 1.5, n_rows).round(),
        rng.integers(0, 40, n_rows),
        rng.normal(0, 9, n_rows).round(),
    )
    values = np.column_stack([*columns, rng.integers(0, 3, n_rows)])
    values[rng.random(n_rows) < 1 / 3] = [20, 20, 0, 1]
    values[rng.random(values.shape) < 0.15] = np.nan
    return values


def compute_donor_distances(
    values: np.ndarray, row_index: int, missing_col: int
) -> np.ndarray:
    """Return NaN-aware Euclidean distances from one row to all rows, with infinity for ineligible donors."""
    squared_diffs = np.square(values - values[row_index])
    n_shared = (~np.isnan(squared_diffs)).sum(axis=1)
    is_donor = (n_shared > 0) & ~np.isnan(values[:, missing_col])
    return np.where(
        is_donor,
        np.sqrt(4 * np.nansum(squared_diffs, axis=1) / np.maximum(n_shared, 1)),
        np.inf,
    )


def test_approx_knn_impute_matches_exact_for_most_values(spark, awkward_dir):
    exact = {
        row["row_key"]: row
        for row in run_sql(awkward_dir, features_sql.KNN_IMPUTE).to_pylist()
    }
    imputed = features.approx_knn_impute(spark, awkward_dir).collect()
    matches = [
        row.filled_value == pytest.approx(exact[row.row_key][row.column_name])
        for row in imputed
    ]
    assert len(imputed) == sum(row["missing_count"] for row in exact.values())
    assert np.mean(matches) >= 0.95
