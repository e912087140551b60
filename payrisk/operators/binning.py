"""Equal-frequency binning by rank or by value.

Rank bins split rows by rank, breaking ties by row key, so bins are equally sized but equal values can land in
different bins. Value bins use the maximum of each rank bin as an edge, so they can be applied to new data. Both
only need the few boundary rows; bins are then assigned by comparison, with no sort or join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.literals import number_sql
from payrisk.functions.numeric import bin_number, finite, finite_sql, quoted
from payrisk.operators.ordering import with_rank
from payrisk.operators.selection import RankedRow, select_ranks

DEFAULT_BINS = 5


def bin_end_ranks(count: int, bins: int) -> list[int]:
    """Return the last rank of each bin, where rank r falls in bin ``max(1, ceil(bins * (r - 1) / (count - 1)))``."""
    return [1 + bin_no * (count - 1) // bins for bin_no in range(1, bins + 1)]


def with_rank_bins(
    df: DataFrame,
    columns: Mapping[str, str],
    key: str = "row_key",
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Add ``<prefix>_rank`` and ``<prefix>_bin`` for each column-to-prefix entry; null for missing values."""
    counts = df.agg(*(F.count(finite(name)) for name in columns)).first()
    for (name, prefix), count in zip(columns.items(), counts):
        rank_col = f"{prefix}_rank"
        df = (
            with_rank(df, [finite(name).asc_nulls_last(), key], rank_col)
            .withColumn(rank_col, F.when(F.col(rank_col) <= count, F.col(rank_col)))
            .withColumn(
                f"{prefix}_bin",
                bin_number(quoted(rank_col), bin_end_ranks(count, bins)),
            )
        )
    return df


def value_edges(
    df: DataFrame, series: Column, bins: int = DEFAULT_BINS
) -> dict[int, list[float]]:
    """Compute exact bin edges for each position of the ``series`` array that has values.

    The edges are the distinct maxima of the rank bins, excluding the overall maximum.
    """
    boundaries = select_ranks(
        df,
        series,
        lambda sizes: {i: bin_end_ranks(size, bins) for i, size in sizes.items()},
    )
    return {
        position: sorted({row.value for row in rows})[:-1]
        for position, (_, rows) in boundaries.items()
    }


def sketched_edges(
    df: DataFrame, series: Column, bins: int = DEFAULT_BINS, accuracy: int = 2_000
) -> dict[int, list[float]]:
    """Approximate ``value_edges`` in a single pass, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "col", [bin_no / bins for bin_no in range(1, bins)], accuracy
    )
    sketches = (
        df.select(F.posexplode(series))
        .dropna()
        .groupBy("pos")
        .agg(quantiles, F.max("col"))
    )
    return {
        position: sorted(set(edges) - {max_value})
        for position, edges, max_value in sketches.collect()
    }


def rank_bin_number(
    column: str, key: str, boundary_rows: Sequence[RankedRow]
) -> Column:
    """Return the first bin whose upper boundary is at or after the row in (value, key) order.

    The result is null if the value is missing or the row sorts after every boundary.
    """
    value = finite_sql(column)
    branches = " ".join(
        f"WHEN {value} <= {number_sql(boundary_value)} AND ({quoted(key)} <= {number_sql(boundary_key)} "
        f"OR {value} < {number_sql(boundary_value)}) THEN {bin_no}"
        for bin_no, (boundary_value, boundary_key) in enumerate(boundary_rows, 1)
    )
    return F.expr(f"CASE {branches} END" if branches else "int(NULL)")
