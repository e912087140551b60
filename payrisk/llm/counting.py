"""Corpus-wide bucket counts in a fixed-size histogram."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrisk.llm.batches import frugal_task, text_slices
from payrisk.llm.rows import text_or_empty
from payrisk.runtime import ship_library

STRIPES = 64
_SCHEMA = "stripe bigint, counts binary"


def count_buckets(
    docs: DataFrame, bucket_func: Callable[[pa.Array], np.ndarray], n_buckets: int
) -> Iterator[np.ndarray]:
    """Count the bucket ids that ``bucket_func`` returns over all texts, yielding ``STRIPES`` consecutive arrays.

    Each task builds a partial histogram. These are summed by stripe on the executors, so only the compressed totals
    are collected to the driver. Bucket ids must be below ``n_buckets``, which must be a multiple of ``STRIPES``.
    """
    ship_library(docs.sparkSession)
    width = n_buckets // STRIPES

    def serialize(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for stripe, counts in stripes.items():
            if counts.any():
                yield pa.record_batch(
                    {
                        "stripe": [stripe],
                        "counts": [pa.compress(counts, "zstd", asbytes=True)],
                    }
                )

    def deserialize(
        batch: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            yield stripe, np.frombuffer(
                pa.decompress(counts.as_buffer(), 8 * width, "zstd"), np.int64
            )

    @frugal_task
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(STRIPES * width, np.int64)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                np.add.at(histogram, bucket_func(batch["text"][row_slice]), 1)
        yield from serialize(dict(enumerate(histogram.reshape(STRIPES, width))))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for stripe, counts in deserialize(batch):
                sums[stripe] = sums.get(stripe, 0) + counts
        yield from serialize(sums)

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, _SCHEMA
    )
    sums = (
        partial_counts.repartition("stripe").mapInArrow(merge_counts, _SCHEMA).toArrow()
    )
    for stripe in range(STRIPES):
        yield dict(deserialize(sums.filter(sums["stripe"].to_numpy() == stripe))).get(
            stripe, np.zeros(width, np.int64)
        )
