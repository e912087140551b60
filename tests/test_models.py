"""Tests for the classifiers: parity with brute-force references and MLlib, and holdout performance."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from payrisk.models.folds import MissingClassError
from payrisk.models.forest import (
    BalancedDecisionTree,
    BalancedRandomForest,
    ForestModel,
)
from payrisk.models.logistic import BalancedLogisticRegression, LogisticModel
from payrisk.operators import arrays
from payrisk.operators.joins import BROADCAST_LIMIT_SETTING
from payrisk.operators.splits import with_balanced_weights
from payrisk.queries import evidence, evidence_sql, training
from payrisk.queries.common_sql import clean_payments_sql
from payrisk.queries.loading_sql import LATEST_SNAPSHOT_LOAD
from payrisk.schema import BASELINE_FEATURES
from payrisk.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    column,
    make_examples,
    compute_pairwise_auc,
    make_synthetic_examples,
    run_sql,
    settings,
)


def compute_balanced_weights(labels: np.ndarray) -> np.ndarray:
    return (len(labels) / (2 * np.bincount(labels)))[labels]


def fit_reference_irls(
    features: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Fit the intercept and weights locally with damped iteratively reweighted least squares (IRLS)."""
    design = np.column_stack([np.ones(len(labels)), features])
    sample_weights = c * compute_balanced_weights(labels)
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefs = np.zeros(design.shape[1])
    for _ in range(80):
        p = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = (design.T * sample_weights * p * (1 - p)) @ design + penalty
        coefs -= 0.5 * np.linalg.solve(
            hessian, design.T @ (sample_weights * (p - labels)) + penalty @ coefs
        )
    return coefs


def compute_regularized_log_loss(
    coefs: np.ndarray, features: np.ndarray, labels: np.ndarray, c: float
) -> float:
    margin = coefs[0] + features @ coefs[1:]
    return coefs[1:] @ coefs[1:] / 2 + c * compute_balanced_weights(labels) @ (
        np.logaddexp(0, margin) - labels * margin
    )


def load_features_and_labels(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    valid_filter = "is_high_risk IN (0, 1) AND len(list_filter(features, lambda x: isfinite(x))) = 57"
    rows = run_sql(
        data_dir,
        f"FROM ({LATEST_SNAPSHOT_LOAD}) WHERE {valid_filter} ORDER BY example_id",
    )
    return np.array(rows["features"].to_pylist()), rows["is_high_risk"].to_numpy()


@pytest.fixture(scope="module")
def examples(spark):
    return make_synthetic_examples(spark, 600).withColumn(
        "fold", (F.col("example_id") % 3).cast("int")
    )


def test_sum_over_batches_with_multilevel_aggregation(spark, monkeypatch):
    monkeypatch.setattr(arrays, "_FAN_IN", 2)
    total = arrays.sum_over_batches(
        spark.range(0, 5, numPartitions=9), lambda batch: np.array([float(len(batch))])
    )
    assert total.tolist() == [5]


class TestLogistic:
    def test_stored_model_round_trips_with_baseline_features(self, spark, small_dir):
        weights_df = read_table(spark, small_dir, "model_weights")
        model = LogisticModel.from_table(weights_df)
        assert model.feature_names == list(BASELINE_FEATURES)
        assert_same_rows(model.to_table(spark), weights_df)

    def test_matches_mllib(self, examples):
        weighted_df = with_balanced_weights(examples).withColumn(
            "features", array_to_vector("features")
        )
        params = {"regParam": 1 / (0.1 * 600), "standardization": False, "tol": 1e-10}
        expected = LogisticRegression(
            labelCol="is_high_risk", weightCol="weight", **params
        ).fit(weighted_df)
        model = BalancedLogisticRegression(C=0.1).fit(examples)
        actual = [model.intercept, *model.weights.values()]
        assert actual == pytest.approx(
            [expected.intercept, *expected.coefficients], abs=1e-3
        )

    def test_converges_on_unscaled_features(self, spark, medium_dir):
        features, labels = load_features_and_labels(medium_dir)
        coefs = np.array(
            column(
                training.logistic_regression_fit(spark, medium_dir),
                "coefficient",
                "slot",
            )
        )
        min_loss = compute_regularized_log_loss(
            fit_reference_irls(features, labels, 0.1), features, labels, 0.1
        )
        assert (
            compute_regularized_log_loss(coefs, features, labels, 0.1)
            <= 1.000001 * min_loss
        )

    def test_grid_scores_match_reference_fits(self, spark, medium_dir):
        features, labels = load_features_and_labels(medium_dir)
        sorted_classes = np.sort(labels != labels[0])
        folds = np.zeros(len(labels), dtype=int)
        for class_id in (False, True):
            folds[(labels != labels[0]) == class_id] = np.sort(
                np.flatnonzero(sorted_classes == class_id) % 10
            )

        trials = sorted(training.grid_search_scores(spark, medium_dir).collect())

        assert len(trials) == 12
        assert [trial for trial in trials if trial.is_best] == [
            max(trials, key=lambda trial: trial.mean_f1)
        ]
        for trial in (trials[2], trials[-1]):
            for fold, f1 in enumerate(trial.fold_f1):
                coefs = fit_reference_irls(
                    features[folds != fold], labels[folds != fold], trial.c
                )
                y_pred = coefs[0] + features[folds == fold] @ coefs[1:] > 0
                y_true = labels[folds == fold]
                assert f1 == pytest.approx(
                    2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum())
                )

    def test_scorecard_matches_reference_fit_on_woe_features(self, spark, awkward_dir):
        payments_pdf = run_sql(
            awkward_dir, f"FROM {clean_payments_sql('payments')} ORDER BY row_key"
        ).to_pandas()
        value_bins = (
            run_sql(awkward_dir, evidence_sql.WOE_VALUE_BINS).sort_by("bin").to_pandas()
        )
        woe_columns = []
        for name, bins in value_bins.groupby("feature"):
            woe = bins.woe.to_numpy()[
                np.searchsorted(bins.upper_edge[:-1], payments_pdf[name])
            ]
            woe_columns.append(np.where(payments_pdf[name].isna(), 0, woe))
        for name, bins in (
            run_sql(awkward_dir, evidence_sql.WOE_CATEGORIES)
            .to_pandas()
            .groupby("column_name")
        ):
            woe_columns.append(
                payments_pdf[name]
                .fillna("missing")
                .map(dict(zip(bins.category, bins.woe)))
                .fillna(0)
            )
        features = np.column_stack(woe_columns)
        has_label = payments_pdf.fraud_result.isin([0, 1])
        coefs = fit_reference_irls(
            features[has_label], payments_pdf.fraud_result[has_label].to_numpy(int), 0.1
        )

        actual = column(
            evidence.woe_fraud_scorecard(spark, awkward_dir), "fraud_probability"
        )

        assert actual == pytest.approx(
            1 / (1 + np.exp(-coefs[0] - features @ coefs[1:])), abs=1e-6
        )

    def test_scorecard_points_sum_to_log_odds(self, spark, awkward_dir):
        points_pdf = evidence.fraud_scorecard_points(spark, awkward_dir).toPandas()
        scored_pdf = (
            evidence.woe_fraud_scorecard(spark, awkward_dir)
            .where("fraud_result IN (0, 1)")
            .toPandas()
        )
        log_odds = np.log(
            scored_pdf.fraud_probability / (1 - scored_pdf.fraud_probability)
        )
        assert points_pdf.points @ points_pdf.total_count.fillna(
            len(scored_pdf)
        ) == pytest.approx(log_odds.sum())


class TestTrees:
    def test_splits_minimize_gini_and_tree_is_fully_grown(self, spark):
        rng = np.random.default_rng(2)
        features = rng.integers(0, 6, (400, 4)).astype(float)
        labels = (features[:, 0] + features[:, 1] + rng.normal(0, 2, 400) > 7).astype(
            int
        )
        model = BalancedDecisionTree().fit(make_examples(spark, features, labels))
        weights = compute_balanced_weights(labels)
        nodes = {node.node_id: node for node in model.nodes.collect()}

        def compute_impurity(*child_masks: np.ndarray) -> float:
            weighted_counts = [
                np.bincount(labels[mask], weights[mask], 2) for mask in child_masks
            ]
            return sum(counts.prod() / counts.sum() for counts in weighted_counts)

        def check_subtree(node, in_node: np.ndarray) -> None:
            assert node.row_count == in_node.sum()
            assert node.risk_share == pytest.approx(
                np.average(labels[in_node], weights=weights[in_node])
            )
            splits = [
                feature <= threshold
                for feature in features.T
                for threshold in np.unique(feature[in_node])[:-1]
            ]
            if node.feature is None:
                # MLlib merges same-class leaves, so check that each group of identical rows favours the leaf's class.
                for row in np.unique(features[in_node], axis=0):
                    in_group = (features == row).all(axis=1)
                    assert (
                        np.average(labels[in_group], weights=weights[in_group]) > 0.5
                    ) == (node.risk_share > 0.5)
                return
            goes_left = (
                features[:, model.feature_names.index(node.feature)] <= node.threshold
            )
            min_impurity = min(
                compute_impurity(in_node & split, in_node & ~split) for split in splits
            )
            assert compute_impurity(
                in_node & goes_left, in_node & ~goes_left
            ) == pytest.approx(min_impurity)
            check_subtree(nodes[node.left_id], in_node & goes_left)
            check_subtree(nodes[node.right_id], in_node & ~goes_left)

        check_subtree(nodes[min(nodes)], np.ones(400, dtype=bool))

    def test_forest_is_independent_of_partitioning(self, examples):
        forest = BalancedRandomForest(n_estimators=6, trees_per_fit=4)
        assert_same_rows(
            forest.fit(examples.repartition(5)).nodes, forest.fit(examples).nodes
        )

    def test_tree_separates_rare_class_in_extreme_tail(self, spark):
        df = make_examples(spark, np.arange(9000.0)[:, None], np.arange(9000) >= 8991)
        assert (
            BalancedDecisionTree()
            .fit(df)
            .transform(df)
            .where("prediction = is_high_risk")
            .count()
            == 9000
        )

    def test_downsampled_fit_keeps_minority_class_and_scores_all_rows(self, spark):
        df = make_examples(
            spark, (np.arange(3000)[:, None] < 40).astype(float), np.arange(3000) < 40
        )
        model = BalancedDecisionTree(max_fit_rows=400).fit(df)
        counts_by_risk = {
            round(node.risk_share, 6): node.row_count for node in model.nodes.collect()
        }
        assert counts_by_risk[1] == 40 and counts_by_risk[0.5] == pytest.approx(
            400, abs=60
        )
        assert model.transform(df).where("prediction = is_high_risk").count() == 3000

    def test_scores_are_identical_at_any_broadcast_limit(self, spark, examples):
        model = BalancedRandomForest(n_estimators=7, max_depth=4).fit(examples)
        results = []
        for limit in (0, 3000, 10**9):
            with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
                results.append(
                    sorted(
                        ForestModel(model.nodes, model.feature_names)
                        .transform(examples)
                        .collect()
                    )
                )
        assert results[0] == results[1] == results[2]

    def test_scores_match_reference_tree_traversal(self, examples, join_mode):
        model = BalancedRandomForest(n_estimators=5).fit(examples)
        nodes = {node.node_id: node for node in model.nodes.collect()}

        def score_tree(node, features: list[float]) -> float:
            while node.feature:
                goes_left = (
                    features[model.feature_names.index(node.feature)] <= node.threshold
                )
                node = nodes[node.left_id if goes_left else node.right_id]
            return node.risk_share

        roots = [node for node in nodes.values() if node.node_depth == 0]
        scored_rows = model.transform(examples).collect()
        expected = [
            np.mean([score_tree(root, row.features) for root in roots])
            for row in scored_rows
        ]
        assert len(scored_rows) == 600
        assert [row.risk_probability for row in scored_rows] == pytest.approx(expected)

    def test_forest_fits_two_rows_and_empty_forest_scores_null(self, spark):
        df = make_examples(spark, np.array([[0.0], [1.0]]), np.array([0, 1]))
        model = BalancedRandomForest(n_estimators=60).fit(df)
        assert column(model.transform(df), "prediction", "example_id") == [0, 1]
        empty_model = ForestModel(model.nodes.limit(0), model.feature_names)
        assert column(empty_model.transform(df), "risk_probability", "example_id") == [
            None,
            None,
        ]


@pytest.mark.parametrize(
    ("estimator", "candidates"),
    [
        (BalancedLogisticRegression(), [{"C": 0.01, "max_iter": 2}, {"C": 0.01}]),
        (
            BalancedRandomForest(trees_per_fit=1),
            [
                {"n_estimators": 2, "min_samples_split": 9},
                {"n_estimators": 3, "max_depth": 1},
            ],
        ),
    ],
    ids=["logistic", "forest"],
)
def test_cross_validate_matches_independent_fits(examples, estimator, candidates):
    expected = []
    for candidate_index, params in enumerate(candidates):
        for fold in range(3):
            model = replace(estimator, **params).fit(
                examples.where(F.col("fold") != fold)
            )
            scored_rows = model.transform(
                examples.where(F.col("fold") == fold)
            ).collect()
            expected += [
                (fold, row.is_high_risk, candidate_index, row.risk_probability)
                for row in scored_rows
            ]

    held_out_df = estimator.cross_validate(examples, 3, candidates).held_out

    assert_same_rows(
        held_out_df.select("fold", "is_high_risk", F.posexplode("probabilities")),
        expected,
    )


@pytest.mark.parametrize(
    "estimator",
    [BalancedLogisticRegression(), BalancedDecisionTree()],
    ids=["logistic", "tree"],
)
def test_single_class_raises_missing_class_error(examples, estimator):
    with pytest.raises(MissingClassError, match="0 of class 1"):
        estimator.fit(examples.where("is_high_risk = 0"))


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [
        (training.decision_tree_predictions, 0.75),
        (training.random_forest_predictions, 0.9),
        (training.gradient_boosting_predictions, 0.85),
    ],
)
def test_holdout_auc_exceeds_minimum(spark, medium_dir, query, least_auc):
    predictions_pdf = query(spark, medium_dir).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    assert len(predictions_pdf) == len(load_features_and_labels(medium_dir)[1])
    assert len(test_pdf) == -(-len(predictions_pdf) // 5)
    assert predictions_pdf.risk_probability.between(0, 1).all()
    assert (
        predictions_pdf.prediction == (predictions_pdf.risk_probability > 0.5)
    ).all()
    assert (
        compute_pairwise_auc(test_pdf.is_high_risk, test_pdf.risk_probability)
        > least_auc
    )


def test_customer_level_split_reveals_data_leakage(spark, medium_dir):
    by_customer, by_row = sorted(
        training.split_leakage_check(spark, medium_dir).collect()
    )
    assert (by_customer.held_out, by_row.held_out) == ("customers", "rows")
    assert by_customer.roc_auc < by_row.roc_auc - 0.05


@pytest.mark.parametrize(
    ("query", "candidates"),
    [
        (training.decision_tree_grid_scores, 12),
        (training.random_forest_grid_scores, 18),
    ],
)
def test_tree_grid_search_scores_each_candidate_on_ten_folds(
    spark, awkward_dir, query, candidates
):
    trials = query(spark, awkward_dir).collect()
    assert min(trial.mean_f1 for trial in trials) > 0.5
    assert len({trial[:-3] for trial in trials}) == candidates
    assert all(
        len(trial.fold_f1) == 10
        and trial.mean_f1 == pytest.approx(np.mean(trial.fold_f1))
        for trial in trials
    )
    assert [trial.mean_f1 for trial in trials if trial.is_best] == [
        max(trial.mean_f1 for trial in trials)
    ]


def test_tuned_models_rank_label_generating_feature_most_important(spark, awkward_dir):
    top_features_df = training.model_interpretability_report(spark, awkward_dir).where(
        "importance_rank = 1"
    )
    assert_same_rows(
        top_features_df.select("slot", "direction"), [(4, "raises_risk")] * 3
    )
