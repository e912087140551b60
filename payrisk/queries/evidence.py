"""Binning, weight of evidence (WoE), information value (IV) and scorecard queries for the fraud label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.models.folds import MissingClassError
from payrisk.models.scorecard import fit_scorecard, scorecard_table
from payrisk.models.validation import backtest_scorecard
from payrisk.operators.binning import with_rank_bins
from payrisk.operators.stage import save_and_reload
from payrisk.operators.temporal import TimeParts
from payrisk.operators.woe import (
    FRAUD_LABEL,
    WOE_FEATURES,
    CategoryWoeEncoder,
    RankWoeEncoder,
    ValueWoeEncoder,
    ValueWoeModel,
)
from payrisk.plans.fraud import write_scorecard
from payrisk.runtime import create_local_df, create_scratch_dir, store_rows
from payrisk.sources.tables import read_table, table_path


def _load_woe_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the columns that binning scans repeatedly, so start times are parsed only once."""
    payments = TimeParts().transform(read_table(spark, data_dir, "payments"))
    return store_rows(payments.select("row_key", *WOE_FEATURES, FRAUD_LABEL))


def equal_frequency_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's rank and quintile by amount and by hour."""
    inputs_df = _load_woe_inputs(spark, data_dir).drop(FRAUD_LABEL)
    return with_rank_bins(inputs_df, {"amount": "amount", "trans_hour": "hour"}).drop(
        *WOE_FEATURES
    )


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and WoE for five rank bins each of amount and hour."""
    return RankWoeEncoder().bin_table(_load_woe_inputs(spark, data_dir))


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IV of amount and hour against the fraud label, and whether it could be computed."""
    return RankWoeEncoder().information_values(_load_woe_inputs(spark, data_dir))


def woe_encode_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE-encode each payment's amount and hour using rank bins."""
    inputs_df = _load_woe_inputs(spark, data_dir)
    return (
        RankWoeEncoder()
        .fit(inputs_df)
        .transform(inputs_df)
        .select("row_key", "amount_woe", "trans_hour_woe")
    )


def woe_value_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return bins with their WoE. Edges are value-based, so they also apply to new payments."""
    fitted_model = ValueWoeEncoder().fit(_load_woe_inputs(spark, data_dir))
    model = save_and_reload(
        spark, fitted_model, f"{create_scratch_dir(spark, 'woe')}/model"
    )
    return create_local_df(spark, model.bins, model.BIN_SCHEMA)


def approx_woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value bins from approximate quintiles in two passes, without shuffling rows."""
    model = ValueWoeEncoder(approximate=True).fit(
        TimeParts().transform(read_table(spark, data_dir, "payments"))
    )
    return create_local_df(spark, model.bins, model.BIN_SCHEMA)


def woe_encode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE-encode each feed row's amount and hour with an encoder fitted on historical payments."""
    model = ValueWoeEncoder().fit(_load_woe_inputs(spark, data_dir))
    feed = TimeParts().transform(read_table(spark, data_dir, "payment_feed"))
    return model.transform(feed).select("delivery_id", "amount_woe", "trans_hour_woe")


def woe_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the WoE of each category and the IV of each categorical column."""
    return CategoryWoeEncoder().bin_table(read_table(spark, data_dir, "payments"))


def fraud_scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard's intercept and per-bin log-odds for auditing, or no rows if a class is missing."""
    try:
        return scorecard_table(
            spark, fit_scorecard(read_table(spark, data_dir, "payments"))
        )
    except MissingClassError:
        return create_local_df(
            spark,
            [],
            f"{ValueWoeModel.BIN_SCHEMA}, category string, coefficient double, points double",
        )


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the scorecard on each month, training only on earlier payments."""
    return backtest_scorecard(read_table(spark, data_dir, "payments"))


def woe_fraud_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scorecard and return each payment's fraud probability, or null if a class is missing."""
    payments = read_table(spark, data_dir, "payments")
    scorecard_path = f"{create_scratch_dir(spark, 'scorecard')}/bins"
    try:
        scored_df = write_scorecard(
            spark, table_path(data_dir, "payments"), scorecard_path
        ).transform(payments)
    except MissingClassError:
        scored_df = payments.withColumn("risk_probability", F.lit(None).cast("double"))
    return scored_df.select(
        "row_key", FRAUD_LABEL, F.col("risk_probability").alias("fraud_probability")
    )
