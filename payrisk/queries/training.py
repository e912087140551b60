"""Queries that train, tune, compare and explain risk models on the latest feature snapshot."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.models.boosting import BalancedBoostedTrees
from payrisk.models.folds import MissingClassError
from payrisk.models.forest import (
    BalancedDecisionTree,
    BalancedRandomForest,
    ForestModel,
)
from payrisk.models.logistic import BalancedLogisticRegression, LogisticModel
from payrisk.models.tuning import FAMILIES, grid_search
from payrisk.models.validation import audit_by_segment
from payrisk.operators import splits
from payrisk.operators.examples import (
    rank_by_information_value,
    slot_correlations,
    repartition_examples,
    filter_valid_examples,
)
from payrisk.operators.splits import RISK_LABEL
from payrisk.operators.stage import save_and_reload
from payrisk.operators.woe import FRAUD_LABEL
from payrisk.plans.features import build_fraud_table
from payrisk.plans.training import (
    compare_splits,
    explain_tuned_models,
    train_feature_table,
    train_latest_snapshot,
    write_split,
)
from payrisk.runtime import create_local_df, materialize, create_scratch_dir
from payrisk.schema import INDICATOR_SLOTS, BASELINE_FEATURES
from payrisk.sources.snapshots import filter_latest_snapshot, store_snapshots
from payrisk.sources.tables import read_table, table_path

_COUNTS = ("tp", "fp", "fn", "tn")
_RATES = ("accuracy", "precision", "recall", "f1", "roc_auc")
_PREDICTION_SCHEMA = "example_id bigint, is_high_risk int, is_test boolean, risk_probability double, prediction int"


def _load_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_latest_snapshot(read_table(spark, data_dir, "feature_snapshots"))


def _select_usable_examples(snapshot: DataFrame) -> DataFrame:
    return filter_valid_examples(snapshot.select("example_id", "features", RISK_LABEL))


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest snapshot's valid examples, materialized because fitting scans them repeatedly."""
    return materialize(
        repartition_examples(
            _select_usable_examples(_load_latest_snapshot(spark, data_dir))
        )
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    return slot_correlations(
        _select_usable_examples(_load_latest_snapshot(spark, data_dir))
    )


def iv_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by information value against the risk label and flag the informative ones as selected."""
    return rank_by_information_value(_load_examples(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible 80/20 row-level split and write the features and labels of each set."""
    split_dfs = write_split(
        splits.with_test_rows(_load_latest_snapshot(spark, data_dir)),
        f"{create_scratch_dir(spark, 'split')}/sets",
    )
    train_df = split_dfs["train_labels"].withColumn("is_test", F.lit(False))
    return train_df.union(split_dfs["test_labels"].withColumn("is_test", F.lit(True)))


def customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible 80/20 split by customer to prevent label leakage between the training and test sets."""
    return splits.with_test_groups(
        _load_latest_snapshot(spark, data_dir).select("example_id", "customer_id")
    )


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage by comparing a decision tree's metrics under the row-level and customer-level splits.

    Returns an empty DataFrame if a class is missing.
    """
    try:
        return compare_splits(
            filter_valid_examples(_load_latest_snapshot(spark, data_dir)),
            BalancedDecisionTree(),
        )
    except MissingClassError:
        counts_ddl = ", ".join(f"{name} bigint" for name in ("test_rows", *_COUNTS))
        return create_local_df(
            spark,
            [],
            f"held_out string, {counts_ddl}, {', '.join(f'{name} double' for name in _RATES)}",
        )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give the minority high-risk class the same total weight as the majority class."""
    return splits.with_balanced_weights(
        _load_latest_snapshot(spark, data_dir).select("example_id", RISK_LABEL)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to ten stratified cross-validation folds without randomizing their order."""
    return splits.with_stratified_folds(
        _load_latest_snapshot(spark, data_dir).select("example_id", RISK_LABEL)
    )


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic regression model, then return its coefficients by slot, intercept first.

    Returns an empty DataFrame if a class is missing.
    """
    try:
        fitted_model = BalancedLogisticRegression().fit(
            _select_usable_examples(_load_latest_snapshot(spark, data_dir))
        )
    except MissingClassError:
        return create_local_df(spark, [], "slot int, coefficient double")
    weights = save_and_reload(
        spark, fitted_model, f"{create_scratch_dir(spark, 'logistic')}/model"
    ).to_table(spark)
    return weights.select(
        F.col("slot").cast("int"), F.col("weight").alias("coefficient")
    )


def _fit_and_predict(
    spark: SparkSession, data_dir: str, estimator: Estimator
) -> DataFrame:
    """Fit on the 80% training split, then score all rows with the saved model.

    Returns an empty DataFrame if the training set is missing a class.
    """
    examples = splits.with_test_rows(_load_examples(spark, data_dir))
    try:
        fitted_model = estimator.fit(examples.filter(~F.col("is_test")))
    except MissingClassError:
        return create_local_df(spark, [], _PREDICTION_SCHEMA)
    model = save_and_reload(
        spark, fitted_model, f"{create_scratch_dir(spark, 'classifier')}/model"
    )
    return model.transform(examples).drop("features")


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and test rows with a fully grown decision tree."""
    return _fit_and_predict(spark, data_dir, BalancedDecisionTree())


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and test rows with a random forest of 200 fully grown trees."""
    return _fit_and_predict(spark, data_dir, BalancedRandomForest())


def gradient_boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and test rows with gradient-boosted trees."""
    return _fit_and_predict(spark, data_dir, BalancedBoostedTrees())


def _run_grid_search(
    spark: SparkSession, data_dir: str, family: str, parameter_schema: str
) -> DataFrame:
    """Return each candidate's 10-fold cross-validation F1 scores, and refit and save the best model.

    Returns an empty DataFrame if a class has too few examples.
    """
    schema = (
        f"{parameter_schema}, fold_f1 array<double>, mean_f1 double, is_best boolean"
    )
    try:
        search = grid_search(
            splits.with_stratified_folds(_load_examples(spark, data_dir)),
            FAMILIES[family],
        )
    except MissingClassError:
        return create_local_df(spark, [], schema)
    search.model.write().session(spark).save(
        f"{create_scratch_dir(spark, 'search')}/model"
    )
    rows = [
        (*trial.params.values(), trial.fold_f1, trial.mean_f1, trial is search.best)
        for trial in search.trials
    ]
    return create_local_df(spark, rows, schema)


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated F1 score of each logistic regression candidate."""
    return _run_grid_search(
        spark, data_dir, "LogisticRegression", "c double, max_iter int"
    )


def decision_tree_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated F1 score of each decision tree candidate. A null ``max_depth`` means unlimited."""
    return _run_grid_search(
        spark, data_dir, "DecisionTree", "max_depth int, min_samples_split int"
    )


def random_forest_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated F1 score of each random forest candidate. A null ``max_depth`` means unlimited."""
    return _run_grid_search(
        spark,
        data_dir,
        "RandomForest",
        "max_depth int, min_samples_split int, n_estimators int",
    )


def train_and_register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full training on the latest processed snapshot and return each family's parameters and test metrics."""
    scratch_dir = create_scratch_dir(spark, "training")
    store_snapshots(
        read_table(spark, data_dir, "feature_snapshots"), f"{scratch_dir}/processed"
    )
    metrics = train_latest_snapshot(
        spark, f"{scratch_dir}/processed", f"{scratch_dir}/registry"
    )
    return metrics.select(
        "model_family", "best_params", "test_rows", *_COUNTS, *_RATES, "is_best"
    )


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fraud feature table and run full training on it, using a separate model registry."""
    scratch_dir = create_scratch_dir(spark, "training")
    build_fraud_table(
        spark, table_path(data_dir, "payments"), f"{scratch_dir}/fraud_features"
    )
    metrics = train_feature_table(
        spark,
        f"{scratch_dir}/fraud_features",
        f"{scratch_dir}/fraud_registry",
        FRAUD_LABEL,
    )
    size_columns = (
        "feature_count",
        "train_rows",
        "test_rows",
        F.col("positive_rows").alias("fraud_rows"),
    )
    return metrics.select(
        "model_family", "best_params", *size_columns, *_COUNTS, *_RATES, "is_best"
    )


def stored_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both stored models on the latest snapshot, overall and per category, to find wrongly penalised segments."""
    weights = read_table(spark, data_dir, "model_weights")
    slots = dict(
        weights.filter(F.col("slot").between(1, len(BASELINE_FEATURES)))
        .select("feature", "slot")
        .collect()
    )
    models = {
        "LogisticRegression": LogisticModel.from_table(weights),
        "RandomForest": ForestModel.from_table(
            read_table(spark, data_dir, "model_nodes")
        ),
    }
    segments = [name for name, slot in slots.items() if slot in INDICATOR_SLOTS]
    return audit_by_segment(_load_examples(spark, data_dir), slots, models, segments)


def model_interpretability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature importance and direction of effect for each family's tuned model, for use in audits."""
    return explain_tuned_models(
        _select_usable_examples(_load_latest_snapshot(spark, data_dir)),
        f"{create_scratch_dir(spark, 'explanation')}/report",
    )
