import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from payrisk.operators import metrics, splits
from payrisk.queries import evaluation, evaluation_sql, training
from payrisk.runtime import create_local_df
from tests.support import assert_same_rows, column, collect_sorted_rows, run_sql


def make_labels_table(spark, labels):
    return create_local_df(
        spark, enumerate(labels), "example_id bigint, is_high_risk int"
    )


@pytest.mark.parametrize(
    ("rows", "held_out"), [(0, 0), (1, 1), (15, 3), (50, 10), (95_662, 19_133)]
)
def test_holdout_size_is_20_percent_rounded_up(spark, rows, held_out):
    assert (
        splits.with_test_rows(spark.range(rows), "id").filter("is_test").count()
        == held_out
    )


def test_sampling_is_uniform_and_independent_of_partitioning_and_pass_count(
    spark, monkeypatch
):
    df = spark.range(20_000)
    test_mask = column(splits.with_test_rows(df, "id"), "is_test", "id")
    assert all(
        0.18 < sum(test_mask[start : start + 5000]) / 5000 < 0.22
        for start in range(0, 20_000, 5000)
    )
    assert column(splits.with_test_rows(df, "id", seed=1), "is_test", "id") != test_mask
    monkeypatch.setattr(splits, "_MAX_COLLECTED_KEYS", 0)
    assert (
        column(splits.with_test_rows(df.repartition(5), "id"), "is_test", "id")
        == test_mask
    )


def test_row_split_preserves_all_rows_of_latest_snapshot(spark, awkward_dir):
    split_rows = training.train_test_split(spark, awkward_dir).collect()
    assert len({row.example_id for row in split_rows}) == len(split_rows) == 200
    assert sum(row.is_test for row in split_rows) == 40


def test_train_and_test_customers_are_disjoint(spark, awkward_dir):
    assignments = (
        training.customer_split(spark, awkward_dir)
        .select("customer_id", "is_test")
        .distinct()
        .collect()
    )
    assert len(dict(assignments)) == len(assignments)
    assert dict(assignments)[None] is False
    assert sum(is_test for _, is_test in assignments) == math.ceil(
        (len(assignments) - 1) / 5
    )


def test_stratified_folds_with_class_smaller_than_fold_count(spark):
    folds_df = splits.with_stratified_folds(
        make_labels_table(spark, [0, 1, 0, 0, 0, 1, 0, None]), folds=4
    )
    assert column(folds_df, "fold", "example_id") == [0, 1, 0, 1, 2, 2, 3]


@pytest.mark.parametrize(
    ("labels", "weights"),
    [([0] * 8 + [1] * 2, {0.625: 8, 2.5: 2}), ([1, 1, 7], {1.0: 2})],
)
def test_balanced_weights(spark, labels, weights):
    assert (
        Counter(
            column(
                splits.with_balanced_weights(make_labels_table(spark, labels)),
                "weight",
                "example_id",
            )
        )
        == weights
    )


def scores(spark, rows):
    return create_local_df(
        spark,
        [("m", *row) for row in rows],
        "model string, is_high_risk int, probability double",
    )


def test_metrics_of_a_known_confusion_matrix(spark):
    rows = [(1, 0.9)] * 6 + [(0, 0.6)] * 2 + [(1, 0.5)] * 4 + [(0, 0.1)] * 8
    expected = [("m", 6, 2, 4, 8, 0.7, 0.75, 0.6, 2 / 3)]
    assert_same_rows(
        metrics.confusion_metrics(scores(spark, rows), ["model"]), expected
    )


def test_auc_counts_tied_probabilities_as_half(spark):
    rows = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)]
    assert_same_rows(
        metrics.area_under_roc(scores(spark, rows), ["model"]), [("m", 2, 2, 0.875)]
    )


@pytest.mark.parametrize("warehouse", ["awkward_dir", "medium_dir"])
def test_approx_auc_is_within_error_bound(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    exact_rows = collect_sorted_rows(run_sql(data_dir, evaluation_sql.ROC_AUC))
    assert collect_sorted_rows(evaluation.approx_roc_auc(spark, data_dir)) == [
        pytest.approx(row, abs=0.0014) for row in exact_rows
    ]


def test_approx_auc_is_accurate_for_tightly_clustered_probabilities(spark):
    label = (F.col("id") % 10 == 0).cast("int")
    probability = 0.5 + 1e-9 * (F.rand(1) + 0.3 * label)
    df = spark.range(200_000).withColumns(
        {"model": F.lit("m"), "is_high_risk": label, "probability": probability}
    )
    exact_auc = metrics.area_under_roc(df, ["model"]).first().roc_auc
    assert metrics.approx_area_under_roc(
        df, ["model"]
    ).first().auc_estimate == pytest.approx(exact_auc, abs=0.0014)
