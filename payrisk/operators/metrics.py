"""Evaluation metrics for binary classifiers, computed for any number of models at once.

The input has one row per scored example: the ``group_cols`` that identify a model, a label and ``probability``.
Rows without a valid label or a finite probability are excluded. Class 1 is the positive class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.literals import array_literal
from payrisk.functions.numeric import is_binary, is_finite, ratio_or_zero
from payrisk.operators.ordering import with_rank, with_running_totals
from payrisk.operators.splits import RISK_LABEL
from payrisk.runtime import materialize

DECISION_THRESHOLD = 0.5
# Model families in tie-break order, highest priority first.
FAMILY_ORDER = ("LogisticRegression", "DecisionTree", "RandomForest")


def _is_valid_score(label: str) -> Column:
    return is_binary(label) & is_finite(F.col("probability"))


def _aggregate_confusion_metrics(
    scores: DataFrame, group_cols: Sequence[str], label: str
) -> DataFrame:
    predicted_positive = F.col("probability") > DECISION_THRESHOLD
    is_positive = F.col(label) == 1
    cells = {
        "tp": predicted_positive & is_positive,
        "fp": predicted_positive & ~is_positive,
        "fn": ~predicted_positive & is_positive,
        "tn": ~predicted_positive & ~is_positive,
    }
    counts = scores.groupBy(*group_cols).agg(
        *(F.count_if(_is_valid_score(label) & c).alias(n) for n, c in cells.items())
    )
    tp, fp, fn, tn = (F.col(name) for name in cells)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_metrics(
    scores: DataFrame, group_cols: Sequence[str], label: str = RISK_LABEL
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1. A metric is 0 if its denominator is 0."""
    return _aggregate_confusion_metrics(
        scores.filter(_is_valid_score(label)), group_cols, label
    )


def _running_class_counts(
    scores: DataFrame, group_cols: Sequence[str], label: str
) -> DataFrame:
    """Count positives and negatives per model and threshold, with running (highest first) and overall totals."""
    counts = (
        scores.filter(_is_valid_score(label))
        .groupBy(*group_cols, F.col("probability").alias("threshold"))
        .agg(
            F.count_if(F.col(label) == 1).alias("positives"),
            F.count_if(F.col(label) == 0).alias("negatives"),
        )
    )
    return with_running_totals(
        counts, group_cols, [F.desc("threshold")], ["positives", "negatives"]
    )


def roc_points(
    scores: DataFrame, group_cols: Sequence[str], label: str = RISK_LABEL
) -> DataFrame:
    """Compute each model's ROC curve, using every distinct probability as an inclusive threshold."""
    tp = F.col("positives_running")
    fp = F.col("negatives_running")
    return _running_class_counts(scores, group_cols, label).select(
        *group_cols,
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "positives_total").alias("true_positive_rate"),
        F.try_divide(fp, "negatives_total").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def best_cutoffs(
    scores: DataFrame, group_cols: Sequence[str], label: str = RISK_LABEL
) -> DataFrame:
    """Find the thresholds that maximise KS and F1 for each model with both classes, taking the highest on ties.

    KS is the Kolmogorov-Smirnov statistic: the true positive rate minus the false positive rate.
    """
    tp, fp, positives, negatives = (
        F.col(name)
        for name in (
            "positives_running",
            "negatives_running",
            "positives_total",
            "negatives_total",
        )
    )

    def max_with_threshold(name: str, metric: Column) -> Column:
        return F.max(
            F.struct(metric.alias(name), F.col("threshold").alias(f"{name}_threshold"))
        ).alias(name)

    return (
        _running_class_counts(scores, group_cols, label)
        .filter((positives > 0) & (negatives > 0))
        .groupBy(*group_cols)
        .agg(
            max_with_threshold("ks", tp / positives - fp / negatives),
            max_with_threshold("f1", 2 * tp / (tp + fp + positives)),
        )
        .select(*group_cols, "ks.*", "f1.*")
    )


def calibration(
    scores: DataFrame,
    group_cols: Sequence[str],
    label: str = RISK_LABEL,
    num_bins: int = 10,
) -> DataFrame:
    """Compute predicted risk, observed risk and the Brier score per model and equal-width probability bin (1-based)."""
    probability = F.col("probability")
    bin_index = F.least(F.floor(probability * num_bins) + 1, F.lit(num_bins)).cast(
        "int"
    )
    return (
        scores.filter(is_binary(label) & probability.between(0, 1))
        .groupBy(*group_cols, bin_index.alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(probability).alias("mean_probability"),
            F.avg(label).alias("observed_rate"),
            F.avg(F.pow(probability - F.col(label), 2)).alias("brier_score"),
        )
    )


def _roc_auc_agg() -> Column:
    """Aggregate running class counts into ROC AUC using the Mann-Whitney U statistic. Tied pairs count as half."""
    u_statistic = F.sum(
        F.col("negatives") * (F.col("positives_running") - F.col("positives") / 2)
    )
    return F.try_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    )


def area_under_roc(
    scores: DataFrame, group_cols: Sequence[str], label: str = RISK_LABEL
) -> DataFrame:
    """Compute each model's exact ROC AUC, which is null if either class is missing."""
    return (
        _running_class_counts(scores, group_cols, label)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positive_count"),
            F.sum("negatives").alias("negative_count"),
            _roc_auc_agg().alias("roc_auc"),
        )
    )


def all_metrics(
    scores: DataFrame, group_cols: Sequence[str], label: str = RISK_LABEL
) -> DataFrame:
    """Return ``test_rows``, the confusion metrics and ``roc_auc``. Scores are materialised to avoid recomputation."""
    scores = materialize(scores)
    confusion = confusion_metrics(scores, group_cols, label)
    auc = area_under_roc(scores, group_cols, label)
    test_rows = (F.col("positive_count") + F.col("negative_count")).alias("test_rows")
    return confusion.join(auc, list(group_cols)).select(
        *group_cols, test_rows, *confusion.drop(*group_cols).columns, "roc_auc"
    )


def approx_area_under_roc(
    scores: DataFrame,
    group_cols: Sequence[str],
    label: str = RISK_LABEL,
    num_quantiles: int = 1000,
) -> DataFrame:
    """Estimate ROC AUC from ``num_quantiles`` quantiles per class, in one pass and without shuffling the scores.

    The error in each class's distribution is at most 0.7 / num_quantiles, so the estimate is within
    1.4 / num_quantiles of the exact AUC regardless of how the probabilities are distributed.
    """
    fractions = array_literal(
        ((i + 0.5) / num_quantiles for i in range(num_quantiles)), "double"
    )
    sketches = (
        scores.filter(_is_valid_score(label))
        .groupBy(*group_cols, label)
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx("probability", fractions, 5 * num_quantiles).alias(
                "at"
            ),
        )
    )
    is_positive = F.col(label) == 1
    class_size = F.col("size")
    threshold_window = Window.partitionBy(*group_cols).orderBy(F.desc("threshold"))
    return (
        sketches.select(*group_cols, label, "size", F.explode("at").alias("threshold"))
        .groupBy(*group_cols, "threshold")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.max(F.when(is_positive, class_size).otherwise(0)).alias("positive_count"),
            F.max(F.when(~is_positive, class_size).otherwise(0)).alias(
                "negative_count"
            ),
        )
        .withColumn("positives_running", F.sum("positives").over(threshold_window))
        .groupBy(*group_cols)
        .agg(
            F.max("positive_count").alias("positive_count"),
            F.max("negative_count").alias("negative_count"),
            _roc_auc_agg().alias("auc_estimate"),
        )
    )


def best_model() -> Column:
    """Aggregate to the ``model_family`` and ``f1`` with the highest F1 above 0, breaking ties by ``FAMILY_ORDER``."""
    position = F.array_position(
        array_literal(FAMILY_ORDER, "string"), F.col("model_family")
    )
    precedence = F.when(position > 0, position).otherwise(len(FAMILY_ORDER) + 1)
    return F.min(
        F.when(
            F.col("f1") > 0, F.struct(-F.col("f1"), precedence, "model_family", "f1")
        )
    )


def session_winners(scores: DataFrame, label: str = RISK_LABEL) -> DataFrame:
    """Select the best model family per training session and assign sequential versions to sessions that have one."""
    best_models = (
        _aggregate_confusion_metrics(scores, ["session_no", "model_family"], label)
        .groupBy("session_no")
        .agg(best_model().alias("best"))
    )
    return with_rank(
        best_models, [F.col("best").isNull(), "session_no"], "rank"
    ).select(
        "session_no",
        F.col("best.model_family").alias("best_family"),
        F.col("best.f1").alias("best_f1"),
        F.when(F.col("best").isNotNull(), F.col("rank").cast("int")).alias(
            "model_version"
        ),
    )
