"""Queries for individual preprocessing steps and the feature tables built from them."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import encoding
from payrisk.operators.columns import drop_identifiers
from payrisk.operators.encoding import CategoryFiller, IndicatorEncoder
from payrisk.operators.imputation import NeighbourImputer
from payrisk.operators.scaling import Standardizer
from payrisk.operators.stage import save_and_reload
from payrisk.operators.temporal import TimeParts, with_local_start_time
from payrisk.plans.features import (
    build_export_table,
    build_feed_table,
    build_fraud_table,
    build_risk_table,
    save_preparation,
)
from payrisk.runtime import create_scratch_dir
from payrisk.schema import EXTRAS_COLUMN, NUMERIC_COLUMNS, SCALED_NAMES
from payrisk.sources.tables import read_table, table_path


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's start timestamp with its UTC hour, day, month and year."""
    payments = read_table(spark, data_dir, "payments").select(
        "row_key", "transaction_start_time"
    )
    return TimeParts().transform(payments).drop("transaction_start_time")


def local_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's timestamp parse status, local start time and age in days as of the snapshot."""
    payments = with_local_start_time(read_table(spark, data_dir, "payments"))
    return payments.select("row_key", "status", "local_time", "age_days")


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values from each payment's five nearest neighbours."""
    payments = read_table(spark, data_dir, "payments").select(
        "row_key", *NUMERIC_COLUMNS
    )
    return NeighbourImputer().fit(payments).transform(payments)


def approx_knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imputed value and its five neighbours, using approximate KNN with a 9% distance tolerance."""
    payments = read_table(spark, data_dir, "payments")
    return (
        NeighbourImputer(tolerance=0.09)
        .fit(payments)
        .explain_fills(payments, "row_key")
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric columns and save the fitted means and standard deviations."""
    payments = read_table(spark, data_dir, "payments")
    model = save_and_reload(
        spark,
        Standardizer(SCALED_NAMES).fit(payments),
        f"{create_scratch_dir(spark, 'scaling')}/model",
    )
    return model.transform(payments).select("row_key", *SCALED_NAMES.values())


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot indicator columns for all categories, in order."""
    return encoding.vocabulary(read_table(spark, data_dir, "payments"))


def one_hot_encode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the feed's categories with the vocabulary fitted on historical payments."""
    encoder = IndicatorEncoder().fit(read_table(spark, data_dir, "payments"))
    encoded_df = encoder.transform(read_table(spark, data_dir, "payment_feed"))
    return encoded_df.select("delivery_id", "indicators", "unseen_count")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's unseen categories, which the fitted encoder would silently encode as all zeros."""
    return encoding.unseen_categories(
        *(read_table(spark, data_dir, name) for name in ("payments", "payment_feed"))
    )


def preprocess_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale the numeric payment columns, then fill and one-hot encode the categorical ones."""
    payments = drop_identifiers(read_table(spark, data_dir, "payments"))
    stages = [
        NeighbourImputer(),
        Standardizer(SCALED_NAMES),
        CategoryFiller(),
        IndicatorEncoder(),
    ]
    preprocessed_df = Pipeline(stages=stages).fit(payments).transform(payments)
    return preprocessed_df.select(
        "row_key", *SCALED_NAMES.values(), "indicators", "fraud_result"
    )


def fraud_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment feature table with fraud labels and write it as CSV."""
    output_path = f"{create_scratch_dir(spark, 'features')}/processed/fraud_features"
    return build_fraud_table(spark, table_path(data_dir, "payments"), output_path)


def risk_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment feature table with cluster-based proxy risk labels and publish a timestamped snapshot."""
    path_template = (
        f"{create_scratch_dir(spark, 'features')}/processed/risk_features_{{timestamp}}"
    )
    return build_risk_table(spark, table_path(data_dir, "payments"), path_template)


def feed_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preprocessing pipeline on historical payments, then use it to build the feed's features."""
    scratch_dir = create_scratch_dir(spark, "features")
    save_preparation(
        spark, table_path(data_dir, "payments"), f"{scratch_dir}/preparation"
    )
    return build_feed_table(
        spark,
        f"{scratch_dir}/preparation",
        table_path(data_dir, "payment_feed"),
        f"{scratch_dir}/feed",
    )


def export_passthrough_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fraud features for each valid export line, passing extra columns through unchanged."""
    scratch_dir = create_scratch_dir(spark, "features")
    features_df = build_export_table(
        spark,
        table_path(data_dir, "export_lines"),
        f"{scratch_dir}/features",
        f"{scratch_dir}/profile",
    )
    base_columns = features_df.drop(
        "row_key", "file_name", "line_no", EXTRAS_COLUMN
    ).columns
    extra_columns = F.map_keys(EXTRAS_COLUMN).alias("extra_names"), F.map_values(
        EXTRAS_COLUMN
    ).alias("extra_values")
    return features_df.select("file_name", "line_no", *base_columns, *extra_columns)
