"""Ranks, running totals and top-N rows per group, without sorting a whole table or group in a single task.

Ranks and totals range-partition the data into roughly equal partitions (``_slice``), aggregate each partition, and
apply the resulting offsets within each one. A skewed group simply spans more partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payrisk.functions.literals import array_literal
from payrisk.runtime import materialize, get_shuffle_partitions


def window_over(*group_cols: Column | str) -> WindowSpec:
    """Build a per-group window. A hash goes first because ids often share the 8-byte key prefix Spark sorts on."""
    return Window.partitionBy(F.xxhash64(*group_cols), *group_cols)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Column | str, limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows of each group. Spark applies the group limit in each task before the shuffle."""
    row_number = F.row_number().over(window_over(*group_cols).orderBy(order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows. Bounds are sampled, so materialise the result before reading it more than once."""
    return df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` should end with a unique key."""
    sorted_df = _range_partition(df, order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    offsets = [0] * indexed_df.rdd.getNumPartitions()
    next_rank = 1
    for partition_id, first_id, size in sorted(
        indexed_df.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets[partition_id] = next_rank - first_id
        next_rank += size
    rank = F.col("_id") + F.get(array_literal(offsets, "bigint"), "_slice")
    return indexed_df.withColumn(output_col, rank).drop("_slice", "_id")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_running`` (the cumulative sum including the current row) and ``<measure>_total`` per group."""
    partitioned_df = materialize(_range_partition(df, [*group_cols, *order_by]))
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only groups that cross a partition boundary need offsets, so this has at most two rows per partition.
    offsets = (
        partitioned_df.groupBy("_slice", *group_cols)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .select(
            F.struct("_slice", *group_cols).alias("_part"),
            F.count("*").over(group_window).alias("_spans"),
            *(F.sum(m).over(preceding_window).alias(f"_before_{m}") for m in measures),
            *(
                (F.sum(m).over(group_window) - F.col(m)).alias(f"_elsewhere_{m}")
                for m in measures
            ),
        )
        .filter(F.col("_spans") > 1)
    )
    partition_window = Window.partitionBy("_slice", *group_cols)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    repartitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    joined_df = repartitioned_df.withColumn(
        "_part", F.struct("_slice", *group_cols)
    ).join(F.broadcast(offsets), "_part", "left")
    return joined_df.select(
        *df.columns,
        *(
            (F.sum(m).over(running_window) + F.zeroifnull(f"_before_{m}")).alias(
                f"{m}_running"
            )
            for m in measures
        ),
        *(
            (F.sum(m).over(partition_window) + F.zeroifnull(f"_elsewhere_{m}")).alias(
                f"{m}_total"
            )
            for m in measures
        ),
    )
