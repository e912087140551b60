"""Cross-validation helpers shared by the classifiers: the result type and per-fit class weights."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame

from payrisk.operators.splits import balanced_weights

# Sentinel for the held-out fold when a fit uses all rows.
NO_FOLD = -1


class CrossValidation(NamedTuple):
    """Cross-validation result. ``held_out`` has each row's ``fold``, label and out-of-fold ``probabilities``, one per
    candidate. ``refit`` takes a candidate index and returns that candidate fitted on all rows.
    """

    held_out: DataFrame
    refit: Callable[[int], Model]


class MissingClassError(ValueError):
    """Raised when the training data does not contain both classes."""


def class_weights_excluding_fold(
    held_out_fold: int, row_counts: Mapping[tuple[int, int], float]
) -> tuple[float, float]:
    """Return balanced weights for classes 0 and 1 from row counts by (fold, label), excluding ``held_out_fold``."""
    train_counts = Counter()
    for (fold, label), count in row_counts.items():
        if fold != held_out_fold:
            train_counts[label] += count
    if not (train_counts[0] and train_counts[1]):
        fold_suffix = (
            "" if held_out_fold == NO_FOLD else f" outside fold {held_out_fold}"
        )
        raise MissingClassError(
            f"Training needs both classes, but the rows{fold_suffix} have {train_counts[0]:g} of class 0 "
            f"and {train_counts[1]:g} of class 1"
        )
    weights = balanced_weights(train_counts)
    return weights[0], weights[1]
