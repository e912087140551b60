"""Convert between array columns and NumPy matrices within tasks, and sum matrices across a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from payrisk.runtime import ship_library

_FAN_IN = 64


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def to_array_column(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_batches(
    df: DataFrame, summarise: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply ``summarise`` to each record batch and return the flattened element-wise sum of the results.

    ``summarise`` must return a fixed-size array of doubles. Partial sums are merged by tree aggregation, so no step
    receives more than a few dozen of them.
    """

    def sum_and_pack(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(arrays)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"packed": [total.tobytes()]})

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_and_pack(
            np.frombuffer(packed)
            for batch in batches
            for packed in batch["packed"].to_pylist()
        )

    ship_library(df.sparkSession)
    n_partitions = df.rdd.getNumPartitions()
    partial_sums = df.mapInArrow(
        lambda batches: sum_and_pack(map(summarise, batches)), "packed binary"
    )
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            merge_partial_sums, "packed binary"
        )
    return sum(np.frombuffer(row.packed) for row in partial_sums.collect())
