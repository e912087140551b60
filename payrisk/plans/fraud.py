"""Train the fraud models on historical payments."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from payrisk.models.scorecard import fit_fraud_detector, fit_scorecard, scorecard_table
from payrisk.operators.stage import save_pipeline
from payrisk.sources.payments import read_raw_payments
from payrisk.sources.tables import write_table


def write_scorecard(
    spark: SparkSession, raw_path: str, scorecard_path: str
) -> PipelineModel:
    """Fit the auditable scorecard and write each bin with its weight of evidence and coefficient."""
    scorecard = fit_scorecard(read_raw_payments(spark, raw_path))
    write_table(scorecard_table(spark, scorecard), scorecard_path)
    return scorecard


def save_fraud_detector(spark: SparkSession, raw_path: str, detector_path: str) -> None:
    """Fit the real-time fraud detector and save its preprocessing stages and classifier as one pipeline."""
    save_pipeline(
        spark, fit_fraud_detector(read_raw_payments(spark, raw_path)), detector_path
    )
