"""Exact quantiles and order statistics, computed without sorting or shuffling rows.

Each pass builds a histogram and keeps only the buckets that contain a target rank. The first pass uses logarithmic
buckets about 1% wide, and each later pass splits the remaining buckets 4,096 ways, so finding a value usually takes
two or three passes and at most six. Ties are broken by key in the same way. Only bucket counts are shuffled and
collected, and their number does not grow with ties or skew.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.literals import array_literal
from payrisk.functions.numeric import finite

RankChooser = Callable[[Mapping[int, int]], Mapping[int, Iterable[int]]]

_BUCKETS_PER_DOUBLING = 64
_BUCKETS_PER_RANGE = 4_096


class RankedRow(NamedTuple):
    value: float
    key: int


class Selection(NamedTuple):
    """The value count of a series and its rows at the requested ranks, in request order."""

    count: int
    rows: list[RankedRow]


class _Bucket(NamedTuple):
    """A contiguous range of ranks in a series, defined by inclusive value and key bounds."""

    series: int
    least: float
    least_key: int
    greatest: float
    greatest_key: int
    size: int
    rows_before: int


def select_ranks(
    df: DataFrame, series: Column, choose_ranks: RankChooser, key: str | None = None
) -> dict[int, Selection]:
    """Find the rows at a small number of ranks (1-based, ascending) in several series at once.

    ``series`` is an array of finite numbers with one element per series; nulls are ignored. ``choose_ranks`` maps
    the sizes of the non-empty series to the target ranks. An optional integer ``key`` column breaks ties.
    """
    values_df = df.select(
        F.posexplode(series).alias("series", "value"),
        (F.col(key) if key else F.lit(0)).alias("key"),
    )
    values_df = values_df.filter(F.isnotnull("value"))
    magnitude = F.expr(f"floor({_BUCKETS_PER_DOUBLING} * log2(abs(double(value))))")
    histograms = _count_buckets(
        values_df.withColumn("rows_before", F.lit(0)), F.signum("value"), magnitude
    )
    sizes = {
        series_id: sum(bucket.size for bucket in buckets)
        for (series_id, _), buckets in histograms.items()
    }
    ranks = {
        series_id: list(target_ranks)
        for series_id, target_ranks in choose_ranks(sizes).items()
    }
    bucket_by_rank = {
        (i, rank): _find_bucket_for_rank(histograms[i, 0], rank)
        for i in ranks
        for rank in ranks[i]
    }

    while unresolved := {
        b
        for b in bucket_by_rank.values()
        if (b.least, b.least_key) != (b.greatest, b.greatest_key)
    }:
        histograms = _split_buckets(values_df, unresolved)
        for (series_id, rank), bucket in bucket_by_rank.items():
            if bucket in unresolved:
                bucket_by_rank[series_id, rank] = _find_bucket_for_rank(
                    histograms[series_id, bucket.rows_before], rank
                )

    row_by_rank = {
        target: RankedRow(bucket.least, bucket.least_key)
        for target, bucket in bucket_by_rank.items()
    }
    return {
        i: Selection(size, [row_by_rank[i, rank] for rank in ranks.get(i, ())])
        for i, size in sizes.items()
    }


def _find_bucket_for_rank(buckets: Sequence[_Bucket], rank: int) -> _Bucket:
    return buckets[
        bisect_left(buckets, rank, key=lambda bucket: bucket.rows_before + bucket.size)
    ]


def _count_buckets(
    df: DataFrame, *bucket_cols: Column
) -> dict[tuple[int, int], list[_Bucket]]:
    """Count rows per bucket and return the sorted buckets of each range, keyed by ``(series, rows_before)``."""
    agg_exprs = map(
        F.expr, ("min(value)", "min(key)", "max(value)", "max(key)", "count(*)")
    )
    stats_table = (
        df.groupBy(*bucket_cols, "rows_before", "series").agg(*agg_exprs).toArrow()
    )
    stats_rows = sorted(
        zip(*(column.to_pylist() for column in stats_table.columns[len(bucket_cols) :]))
    )
    histograms = {}
    for (rows_before, series_id), group in groupby(stats_rows, lambda row: row[:2]):
        bucket_stats = [row[1:] for row in group]
        offsets = accumulate((row[-1] for row in bucket_stats), initial=rows_before)
        histograms[series_id, rows_before] = [
            _Bucket(*row, offset) for row, offset in zip(bucket_stats, offsets)
        ]
    return histograms


def _split_buckets(
    df: DataFrame, buckets: set[_Bucket]
) -> dict[tuple[int, int], list[_Bucket]]:
    """Split each bucket into equal-width sub-buckets by value, or by key if all of its values are equal."""
    by_series = [[] for _ in range(max(bucket.series for bucket in buckets) + 1)]
    for bucket in buckets:
        by_series[bucket.series].append(bucket._asdict())
    value_type = df.schema["value"].dataType.simpleString()
    bounds_schema = f"least {value_type}, greatest {value_type}, least_key bigint, greatest_key bigint, rows_before bigint"
    in_bounds_df = df.select(
        "*",
        F.inline(
            F.get(array_literal(by_series, f"array<struct<{bounds_schema}>>"), "series")
        ),
    ).filter(
        "value BETWEEN least AND greatest AND key BETWEEN least_key AND greatest_key"
    )
    # If the width of the key range overflows, split the keys by sign first.
    fraction_sql = """if(least < greatest, (value - least) / (greatest - least),
        coalesce(try_subtract(key, least_key) / try_subtract(greatest_key, least_key), signum(key)))"""
    return _count_buckets(
        in_bounds_df, F.expr(f"floor({_BUCKETS_PER_RANGE} * {fraction_sql})")
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column with finite values, interpolating at position ``fraction * (n - 1)``."""

    def get_bounding_ranks(count: int) -> list[int]:
        return [
            1 + round_fn(q * (count - 1))
            for q in fractions
            for round_fn in (math.floor, math.ceil)
        ]

    selections = select_ranks(
        df,
        F.array(*map(finite, columns)),
        lambda sizes: {i: get_bounding_ranks(size) for i, size in sizes.items()},
    )
    return {
        columns[series_id]: [
            lower.value + (upper.value - lower.value) * (q * (count - 1) % 1)
            for q, lower, upper in zip(fractions, rows[::2], rows[1::2])
        ]
        for series_id, (count, rows) in selections.items()
    }
