"""Fraud models for raw payments, using logistic regression on weight-of-evidence (WoE) features.

Every stage is a projection and no feature is ever null, so the models can score any payment, in batch or streaming.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.numeric import is_binary
from payrisk.models.logistic import BalancedLogisticRegression
from payrisk.operators.examples import FeatureAssembler
from payrisk.operators.temporal import TimeParts
from payrisk.operators.woe import (
    FRAUD_LABEL,
    WOE_FEATURES,
    CategoryWoeEncoder,
    ValueWoeEncoder,
)
from payrisk.runtime import cached, create_local_df, materialize, run_concurrently
from payrisk.schema import CATEGORY_COLUMNS

# Features the detector adds to the scorecard. Fraud is concentrated in the tail of the amount distribution, which five
# bins cannot resolve, so the detector also uses the natural log of the payment size, floored to steps of 0.1.
_LOG_SIZE_SQL = (
    "CASE WHEN abs({0}) < double('inf') THEN floor(10 * ln(1 + abs({0}))) / 10 END"
)
DETECTOR_INPUTS = {
    "log_size": f"coalesce({_LOG_SIZE_SQL.format('amount')}, {_LOG_SIZE_SQL.format('txn_value')}, 0)",
    "is_credit": "coalesce(amount < 0, false)",
}


def fit_scorecard(
    payments: DataFrame, extra_inputs: Mapping[str, str] | None = None
) -> PipelineModel:
    """Fit a scorecard on WoE-encoded amount, hour and categories, plus any SQL expressions in ``extra_inputs``.

    The features have low cardinality, so the regression is fitted on their distinct combinations, weighted by count.
    """
    spark = payments.sparkSession
    time_parts = TimeParts()
    feature_exprs = {
        name: f"{name}_woe" for name in (*WOE_FEATURES, *CATEGORY_COLUMNS)
    } | dict(extra_inputs or {})
    labelled_df = time_parts.transform(payments.filter(is_binary(FRAUD_LABEL)))
    with cached(labelled_df.select(*WOE_FEATURES, FRAUD_LABEL)) as numeric_df:
        encoders = run_concurrently(
            spark,
            lambda: ValueWoeEncoder().fit(numeric_df),
            lambda: CategoryWoeEncoder().fit(labelled_df),
        )
    feature_columns = (
        F.expr(expression).alias(name) for name, expression in feature_exprs.items()
    )
    counts_df = materialize(
        PipelineModel(encoders)
        .transform(labelled_df)
        .groupBy(*feature_columns, FRAUD_LABEL)
        .count()
    )
    examples_df = FeatureAssembler({name: name for name in feature_exprs}).transform(
        counts_df
    )
    classifier = BalancedLogisticRegression(
        label=FRAUD_LABEL, count_column="count"
    ).fit(examples_df)
    return PipelineModel(
        [time_parts, *encoders, FeatureAssembler(feature_exprs), classifier]
    )


def fit_fraud_detector(payments: DataFrame) -> PipelineModel:
    """Fit the scorecard with ``DETECTOR_INPUTS`` added. It is more accurate, but no longer a simple points table."""
    return fit_scorecard(payments, extra_inputs=DETECTOR_INPUTS)


def scorecard_table(spark: SparkSession, scorecard: PipelineModel) -> DataFrame:
    """Return each bin's WoE, feature coefficient and ``points`` in log-odds, plus a row for the intercept."""
    _, numeric_encoder, category_encoder, _, classifier = scorecard.stages
    numeric_bins_df, category_bins_df = (
        create_local_df(spark, encoder.bins, encoder.BIN_SCHEMA)
        for encoder in (numeric_encoder, category_encoder)
    )
    coefficients_df = classifier.to_table(spark).select(
        "feature", F.col("weight").alias("coefficient")
    )
    return (
        numeric_bins_df.unionByName(category_bins_df, allowMissingColumns=True)
        .join(coefficients_df, "feature", "right")
        .withColumn("points", F.col("coefficient") * F.coalesce("woe", F.lit(1.0)))
    )
