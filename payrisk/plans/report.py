"""Profile raw payments and write the results as a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import profiling
from payrisk.runtime import run_concurrently
from payrisk.schema import EXTRAS_COLUMN, MONEY_COLUMNS
from payrisk.sources.csv_files import write_csv
from payrisk.sources.payments import get_extra_column_names, read_raw_payments
from payrisk.sources.tables import write_tables

COUNTED_COLUMNS = (
    "product_category",
    "channel_id",
    "currency_code",
    "country_code",
    "provider_id",
    "pricing_strategy",
    "fraud_result",
)


def write_profile_report(
    spark: SparkSession, raw_path: str, report_dir: str, copy_path: str
) -> dict[str, DataFrame]:
    """Write each report table to its own subdirectory of ``report_dir`` and a CSV of the input to ``copy_path``."""
    payments = read_raw_payments(spark, raw_path)
    profile_input = payments.drop("row_key")
    extra_cols = get_extra_column_names(payments)
    base_cols = payments.drop(EXTRAS_COLUMN).columns
    flattened = payments.select(
        *base_cols, *(F.col(EXTRAS_COLUMN)[F.lit(name)] for name in extra_cols)
    ).toDF(*base_cols, *extra_cols)
    quartiles, histogram, density, _ = run_concurrently(
        spark,
        lambda: profiling.quartiles(
            profile_input, profiling.numeric_columns(profile_input)
        ),
        lambda: profiling.log_scale_histogram(payments, MONEY_COLUMNS),
        lambda: profiling.log_scale_density(payments, MONEY_COLUMNS),
        lambda: write_csv(flattened, copy_path, replace=True),
    )
    return write_tables(
        spark,
        report_dir,
        profile=profiling.column_profile(profile_input, quartiles),
        preview=profiling.preview(payments),
        histogram=histogram,
        density=density,
        box=profiling.box_plot_statistics(payments, MONEY_COLUMNS, quartiles),
        correlation=profiling.pairwise_correlations(payments, MONEY_COLUMNS),
        category_counts=profiling.value_counts(payments, COUNTED_COLUMNS),
        hourly_counts=profiling.counts_by_hour(payments),
    )
