"""Queries for profiling the payments and measuring drift in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import profiling
from payrisk.operators.drift import population_stability
from payrisk.plans.report import COUNTED_COLUMNS, write_profile_report
from payrisk.runtime import create_scratch_dir
from payrisk.schema import CATEGORY_COLUMNS, IDENTIFIER_COLUMNS, MONEY_COLUMNS
from payrisk.sources.tables import read_table, table_path


def payment_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report and return each column's type, missing count and summary statistics."""
    scratch_dir = create_scratch_dir(spark, "report")
    raw_path = table_path(data_dir, "payments")
    return write_profile_report(
        spark, raw_path, f"{scratch_dir}/report", f"{scratch_dir}/processed/payments"
    )["profile"]


def preview_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five payments."""
    return profiling.preview(read_table(spark, data_dir, "payments"))


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100-bin log-scale histograms of amount and value, since both are too skewed for a linear axis."""
    return profiling.log_scale_histogram(
        read_table(spark, data_dir, "payments"), MONEY_COLUMNS
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of amount and value at 200 points on a log scale."""
    return profiling.log_scale_density(
        read_table(spark, data_dir, "payments"), MONEY_COLUMNS
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and proportions for the categorical columns, code columns and fraud label."""
    return profiling.value_counts(
        read_table(spark, data_dir, "payments"), COUNTED_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of amount and value."""
    return profiling.pairwise_correlations(
        read_table(spark, data_dir, "payments"), MONEY_COLUMNS
    )


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for amount and value."""
    return profiling.box_plot_statistics(
        read_table(spark, data_dir, "payments"), MONEY_COLUMNS
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every amount and value outside its column's 1.5 * IQR fences."""
    outliers_df = profiling.outliers(
        read_table(spark, data_dir, "payments"),
        MONEY_COLUMNS,
        ["row_key", "customer_id"],
    )
    return outliers_df.select(
        "row_key", "column_name", "customer_id", "observed", "side", "fence"
    )


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by UTC hour of day."""
    return profiling.counts_by_hour(read_table(spark, data_dir, "payments"))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and approximate quartiles of the numeric columns in a single pass."""
    payments = read_table(spark, data_dir, "payments").drop("row_key")
    return profiling.approx_summary(payments, profiling.numeric_columns(payments))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of identifier and categorical columns, to size aggregates and one-hot vectors."""
    columns = [*IDENTIFIER_COLUMNS, "customer_id", *CATEGORY_COLUMNS]
    return profiling.distinct_estimates(
        read_table(spark, data_dir, "payments"), columns
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's population stability index (PSI) against the history, to show when to refit features."""
    history, feed = (
        read_table(spark, data_dir, name) for name in ("payments", "payment_feed")
    )
    return population_stability(history, feed, MONEY_COLUMNS, CATEGORY_COLUMNS)
