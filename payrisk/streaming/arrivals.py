"""Streaming deduplication of redelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, no matter how late duplicates arrive. Only the keys are stored in state.

    Streaming deduplication has no map-side combine, so a hot key would send all of its duplicates to one task.
    To avoid this skew, rows are first deduplicated by key and input partition.
    """
    partially_deduplicated = stream.withColumn(
        "_reader", F.spark_partition_id()
    ).dropDuplicates([key, "_reader"])
    return partially_deduplicated.drop("_reader").dropDuplicates([key])
