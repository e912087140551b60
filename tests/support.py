"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payrisk.operators.examples import filter_valid_examples
from payrisk.runtime import create_local_df
from payrisk.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
# Disable AQE coalescing so that small shuffles span multiple partitions, as large ones do.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_table(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the table's schema. The first column defaults to a 1-based row number, others to null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    records_with_ids = (
        {columns[0]: row_number, **record}
        for row_number, record in enumerate(records, 1)
    )
    return create_local_df(
        spark,
        ([record.get(column) for column in columns] for record in records_with_ids),
        SCHEMAS[table_name],
    )


def make_payments(spark: SparkSession, **columns: list) -> DataFrame:
    records = (
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    )
    return make_table(spark, "payments", records)


def make_examples(
    spark: SparkSession, values: np.ndarray, labels: np.ndarray
) -> DataFrame:
    records = zip(range(len(values)), values.tolist(), labels.astype(int).tolist())
    examples_df = create_local_df(
        spark, records, "example_id bigint, features array<double>, is_high_risk int"
    )
    return filter_valid_examples(examples_df, [f"x{i}" for i in range(values.shape[1])])


def column(df: DataFrame, column_name: str, order: str = "row_key") -> list:
    return (
        df.select(order, column_name).toArrow().sort_by(order)[column_name].to_pylist()
    )


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a warehouse directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    return (0, 0) if value is None else (1, 0) if value != value else (2, value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return (
            actual == expected
            or len(actual) == len(expected)
            and all(map(_is_close, actual, expected))
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting timezone-aware timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(values.to_pylist() for values in result.columns))
    return sorted(map(_normalize_value, result), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _is_close(actual_row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first {mismatches[0][0]} instead of {mismatches[0][1]}"
    assert len(actual) == len(expected)


def make_synthetic_examples(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate examples where risk increases with x0 and decreases with x1; x2 and x3 are noise and x4 is constant."""
    rng = np.random.default_rng(1)
    features = np.column_stack(
        [
            rng.normal(size=(num_rows, 3)).round(1),
            rng.integers(0, 2, num_rows),
            np.ones(num_rows),
        ]
    )
    labels = 2 * features[:, 0] - 2 * features[:, 1] + rng.normal(size=num_rows) > 2
    return make_examples(spark, features, labels)


def compute_pairwise_auc(labels: Iterable, scores: Iterable) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
