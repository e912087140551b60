"""Data profiling statistics, returned as DataFrames instead of plots.

NaN and infinite values are treated as missing throughout. All collected or broadcast data has a fixed number of
rows per column: one, or one per bin or grid point.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from payrisk.functions.numeric import finite
from payrisk.functions.timestamps import parse_start_time, utc_hour
from payrisk.operators.columns import stack_numbers
from payrisk.operators.selection import exact_quantiles
from payrisk.runtime import create_local_df, get_shuffle_partitions
from payrisk.schema import EXTRAS_COLUMN

Quartiles = Mapping[str, Sequence[float]]

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
# Beyond this many bandwidths a Gaussian kernel underflows to exactly zero in double precision.
_KERNEL_RADIUS = 39


def _aggregate_to_rows(df: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in a single pass and return each as a row."""
    return df.agg(F.array(*summaries).alias("rows")).select(F.inline("rows"))


def _moments(value: Column) -> list[Column]:
    return [
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def preview(df: DataFrame, key: str = "row_key", limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows ordered by key, regardless of partitioning."""
    return df.orderBy(key).limit(limit)


def quartiles(df: DataFrame, columns: Sequence[str]) -> Quartiles:
    """Compute the exact quartiles of each column that has finite values."""
    return exact_quantiles(df, columns, list(QUARTILES.values()))


def _quartile_table(
    df: DataFrame, columns: Sequence[str], known_quartiles: Quartiles | None
) -> DataFrame:
    known_quartiles = (
        quartiles(df, columns) if known_quartiles is None else known_quartiles
    )
    rows = [
        (name, *known_quartiles.get(name, [None] * len(QUARTILES))) for name in columns
    ]
    return create_local_df(
        df.sparkSession, rows, "column_name string, p25 double, p50 double, p75 double"
    )


def column_profile(
    df: DataFrame, known_quartiles: Quartiles | None = None
) -> DataFrame:
    """Profile each column's type and missing values, plus mean, stddev, min, max and exact quartiles if numeric.

    Each key of the ``extras`` map is profiled as a string column.
    """
    if EXTRAS_COLUMN in df.columns:
        base_profile = column_profile(df.drop(EXTRAS_COLUMN), known_quartiles)
        return base_profile.unionByName(_extras_profile(df), allowMissingColumns=True)
    numeric_cols = numeric_columns(df)
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("value_count"),
            *_moments(
                F.col(name) if name in numeric_cols else F.lit(None).cast("double")
            ),
        )
        for name, data_type in df.dtypes
    ]
    missing_count = F.col("row_count") - F.col("value_count")
    return (
        _aggregate_to_rows(
            df.withColumns({name: finite(name) for name in numeric_cols}), summaries
        )
        .join(
            F.broadcast(_quartile_table(df, numeric_cols, known_quartiles)),
            "column_name",
            "left",
        )
        .select(
            "column_name",
            "data_type",
            "row_count",
            missing_count.alias("missing_count"),
            "value_count",
            F.try_divide(100.0 * missing_count, F.col("row_count")).alias(
                "missing_pct"
            ),
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def _extras_profile(df: DataFrame) -> DataFrame:
    row_count = F.lit(df.count()).cast("long")
    entries = df.select(F.explode(EXTRAS_COLUMN).alias("column_name", "value"))
    missing_count = row_count - F.col("value_count")
    return (
        entries.groupBy("column_name")
        .agg(F.count("value").alias("value_count"))
        .withColumns(
            {
                "data_type": F.lit("string"),
                "row_count": row_count,
                "missing_count": missing_count,
                "missing_pct": 100 * missing_count / row_count,
            }
        )
    )


def approx_summary(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Summarise numeric columns in one pass. Quartiles have a relative rank error of at most ``1 / accuracy``."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            *_moments(F.col(name)),
        )
        for name in columns
    ]
    quartile_cols = [
        F.get("quartiles", i).alias(name) for i, name in enumerate(QUARTILES)
    ]
    summary = _aggregate_to_rows(
        df.select(*(finite(name).alias(name) for name in columns)), summaries
    )
    return summary.select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *quartile_cols,
        "max_value",
    )


def distinct_estimates(
    df: DataFrame, columns: Sequence[str], precision_bits: int = 15
) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog. 15 bits give a standard error of 0.6%."""
    # Hash the values first: the sketch ignores empty strings, which must count as a distinct value.
    hashes = df.select(
        *(F.when(F.isnotnull(name), F.xxhash64(name)).alias(name) for name in columns)
    )
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(name, precision_bits)).alias(
                "distinct_estimate"
            ),
        )
        for name in columns
    ]
    return _aggregate_to_rows(hashes, summaries)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value of each column, with their share of the column's non-null rows."""
    counts = (
        df.select(*(F.col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "category")
        .filter(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("row_count"))
    )
    column_totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    joined_df = counts.join(F.broadcast(column_totals), "column_name")
    return joined_df.withColumn("share", F.col("row_count") / F.col("total")).drop(
        "total"
    )


def counts_by_hour(payments: DataFrame) -> DataFrame:
    """Count payments per UTC hour of day, excluding those with a missing or unparseable start time."""
    hours = payments.select(utc_hour(parse_start_time()).alias("trans_hour"))
    # Filter on the count: a null filter on the hour would be pushed down and parse every timestamp twice.
    return (
        hours.groupBy("trans_hour")
        .agg(F.count("trans_hour").alias("row_count"))
        .filter("row_count > 0")
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns, over rows where both are present."""
    summaries = []
    for col_a, col_b in product(columns, repeat=2):
        x, y = (
            F.when(F.col(b).isNotNull(), F.col(a))
            for a, b in sorted([(col_a, col_b), (col_b, col_a)])
        )
        both_non_constant = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        summaries.append(
            F.struct(
                F.lit(col_a).alias("column_a"),
                F.lit(col_b).alias("column_b"),
                F.count(x).alias("pair_count"),
                F.when(
                    both_non_constant, F.lit(1.0) if col_a == col_b else pearson
                ).alias("correlation"),
            )
        )
    return _aggregate_to_rows(
        df.select(*(finite(name).alias(name) for name in columns)), summaries
    )


def log_scale_histogram(
    df: DataFrame, columns: Sequence[str], num_bins: int = 100
) -> DataFrame:
    """Compute a histogram with equal-width log10 bins, including empty bins. Bin 0 counts non-positive values."""
    values = stack_numbers(df, columns).withColumn("log", F.log10("value"))
    log_ranges = dict.fromkeys(columns, (None, None))
    for name, low, high in (
        values.groupBy("column_name").agg(F.min("log"), F.max("log")).dropna().collect()
    ):
        log_ranges[name] = (low, high) if low < high else (low - 0.5, high + 0.5)
    ranges_df = create_local_df(
        df.sparkSession,
        [(c, *bounds) for c, bounds in log_ranges.items()],
        "column_name string, low double, high double",
    )

    low, span = F.col("low"), F.col("high") - F.col("low")
    # Add an epsilon so that floating-point error does not push a value on a bin edge into the bin below.
    position = F.floor(num_bins * (F.col("log") - low) / span + 0.5e-9)
    bin_index = (
        F.when(F.col("value") > 0, F.least(position + 1, F.lit(num_bins)))
        .otherwise(0)
        .cast("int")
    )
    counts = (
        values.join(F.broadcast(ranges_df), "column_name")
        .groupBy("column_name", bin_index.alias("bin"))
        .count()
    )

    def get_bin_edge(edge_index: Column) -> Column:
        return F.when(F.col("bin") > 0, F.pow(10.0, low + edge_index * span / num_bins))

    all_bins = ranges_df.withColumn(
        "bin",
        F.explode(F.sequence(F.lit(0), F.when(low.isNull(), 0).otherwise(num_bins))),
    )
    return all_bins.join(F.broadcast(counts), ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        get_bin_edge(F.col("bin") - 1).alias("lower_edge"),
        get_bin_edge(F.col("bin")).alias("upper_edge"),
        F.zeroifnull("count").alias("row_count"),
    )


def log_scale_density(
    df: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Compute the exact Gaussian kernel density estimate of log10 of the positive values, with Scott's bandwidth.

    Duplicate values are pre-aggregated, and each kernel is evaluated only at the grid points where it is non-zero.
    """
    spark = df.sparkSession
    log_df = (
        stack_numbers(df, columns)
        .filter(F.col("value") > 0)
        .withColumn("log", F.log10("value"))
    )
    summaries = log_df.groupBy("column_name").agg(
        F.count("*"), F.min("log"), F.max("log"), F.stddev_samp("log")
    )
    grid_params = [
        (name, n, low, (high - low) / (num_points - 1), stddev * n**-0.2)
        for name, n, low, high, stddev in summaries.collect()
        if low < high
    ]
    schema = "column_name string, n bigint, low double, step double, bandwidth double"
    grid_df = F.broadcast(create_local_df(spark, grid_params, schema))

    log, low, step, bandwidth = (
        F.col(name) for name in ("log", "low", "step", "bandwidth")
    )
    log_value = low + (F.col("point_no") - 1) * step
    first_point = F.greatest(
        F.floor((log - _KERNEL_RADIUS * bandwidth - low) / step) + 1, F.lit(1)
    ).cast("int")
    last_point = F.least(
        F.ceil((log + _KERNEL_RADIUS * bandwidth - low) / step) + 1, F.lit(num_points)
    ).cast("int")
    scaled_distance = (log_value - log) / bandwidth
    kernel_sums = (
        log_df.groupBy("column_name", "log")
        .count()
        .repartition(get_shuffle_partitions(spark), "log")
        .join(grid_df, "column_name")
        .withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .groupBy("column_name", "point_no")
        .agg(
            F.sum(
                F.col("count") * F.exp(-0.5 * scaled_distance * scaled_distance)
            ).alias("kernel_sum")
        )
    )
    density = F.zeroifnull("kernel_sum") / (
        F.col("n") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        create_local_df(spark, grid_params, schema)
        .withColumn("point_no", F.explode(F.sequence(F.lit(1), F.lit(num_points))))
        .join(F.broadcast(kernel_sums), ["column_name", "point_no"], "left")
        .select(
            "column_name",
            "point_no",
            log_value.alias("log_value"),
            density.alias("density"),
        )
    )


def _tukey_fences(
    df: DataFrame, columns: Sequence[str], known_quartiles: Quartiles | None
) -> DataFrame:
    iqr_margin = WHISKER_IQR_MULTIPLIER * (F.col("p75") - F.col("p25"))
    fences = {
        "lower_fence": F.col("p25") - iqr_margin,
        "upper_fence": F.col("p75") + iqr_margin,
    }
    return _quartile_table(df, columns, known_quartiles).withColumns(fences)


def box_plot_statistics(
    df: DataFrame, columns: Sequence[str], known_quartiles: Quartiles | None = None
) -> DataFrame:
    """Compute the quartiles, Tukey's fences, whiskers (min and max within the fences) and outlier count per column."""
    fences = _tukey_fences(df, columns, known_quartiles)
    is_inlier = F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))
    whiskers = (
        stack_numbers(df, columns)
        .join(F.broadcast(fences), "column_name")
        .groupBy("column_name")
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(is_inlier, F.col("value"))).alias("upper_whisker"),
            F.count_if(~is_inlier).alias("outlier_count"),
        )
    )
    return fences.join(F.broadcast(whiskers), "column_name", "left").fillna(
        {"outlier_count": 0}
    )


def outliers(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value strictly outside its column's Tukey fences, with the source row's ``id_cols``."""
    is_low = F.col("value") < F.col("lower_fence")
    return (
        stack_numbers(df, columns, id_cols)
        .join(F.broadcast(_tukey_fences(df, columns, None)), "column_name")
        .filter(is_low | (F.col("value") > F.col("upper_fence")))
        .select(
            *id_cols,
            "column_name",
            F.col("value").alias("observed"),
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, F.col("lower_fence"))
            .otherwise(F.col("upper_fence"))
            .alias("fence"),
        )
    )
