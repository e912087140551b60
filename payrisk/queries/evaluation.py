"""Holdout evaluation metrics for models from past training sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import metrics
from payrisk.sources.tables import read_table

_MODEL_KEYS = ("session_no", "model_family")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1."""
    return metrics.confusion_metrics(
        read_table(spark, data_dir, "holdout_scores"), _MODEL_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return metrics.area_under_roc(
        read_table(spark, data_dir, "holdout_scores"), _MODEL_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.0014 in a single pass, for test sets too large to sort."""
    return metrics.approx_area_under_roc(
        read_table(spark, data_dir, "holdout_scores"), _MODEL_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's true and false positives at every threshold."""
    return metrics.roc_points(
        read_table(spark, data_dir, "holdout_scores"), _MODEL_KEYS
    )


def best_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that maximise each model's KS statistic and F1, as alternatives to the default of 0.5."""
    return metrics.best_cutoffs(
        read_table(spark, data_dir, "holdout_scores"), _MODEL_KEYS
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed rates. Class balancing tends to inflate scores."""
    return metrics.calibration(
        read_table(spark, data_dir, "holdout_scores"), _MODEL_KEYS
    )


def best_model_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model family with the highest test F1 in each session and its expected version number."""
    return metrics.session_winners(read_table(spark, data_dir, "holdout_scores"))
