"""Class-balanced, L2-regularised logistic regression on unscaled features.

Training minimises 0.5 * ||w||^2 + C * sum(row weight * logistic loss) using Newton's method. This takes about ten
passes over the data regardless of feature scaling, and all folds and candidates of a grid search share those passes.
Separate L-BFGS fits would take up to ``max_iter`` passes each.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.literals import array_literal
from payrisk.functions.numeric import sigmoid
from payrisk.models import newton
from payrisk.models.folds import NO_FOLD, CrossValidation, class_weights_excluding_fold
from payrisk.operators.arrays import to_array_column, to_matrix
from payrisk.operators.examples import feature_names, repartition_examples
from payrisk.operators.splits import RISK_LABEL
from payrisk.operators.stage import Stage
from payrisk.runtime import cached, collect_bounded, create_local_df
from payrisk.sources.tables import SCHEMAS

INTERCEPT = "(intercept)"
# The Hessian's size is quadratic in the number of features.
MAX_FEATURES = 1_000
_MAX_STORED_WEIGHTS = 100_000


@dataclass(eq=False)
class BalancedLogisticRegression(Estimator, Stage):
    """``C`` is the inverse regularisation strength. ``count_column`` holds each row's frequency weight."""

    C: float = 0.1
    max_iter: int = 300
    label: str = RISK_LABEL
    count_column: str | None = None

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        return _as_model(
            self._solve(dataset.withColumn("fold", F.lit(0)), [NO_FOLD], [self])[0, 0],
            dataset,
        )

    def cross_validate(
        self, df: DataFrame, num_folds: int, candidates: Sequence[Mapping]
    ) -> CrossValidation:
        """Cross-validate every candidate and fit it on all rows, sharing the same passes over the data."""
        estimators = [replace(self, **candidate) for candidate in candidates]
        *fold_solutions, refit_solutions = self._solve(
            df, [*range(num_folds), NO_FOLD], estimators
        )

        @F.arrow_udf("array<double>")
        def predict(features: pa.Array, fold_ids: pa.Array) -> pa.Array:
            feature_matrix = to_matrix(features)
            margins = np.empty((len(fold_ids), len(candidates)))
            for fold, coefficients in enumerate(fold_solutions):
                in_fold = np.asarray(fold_ids) == fold
                margins[in_fold] = (
                    coefficients[:, 0] + feature_matrix[in_fold] @ coefficients[:, 1:].T
                )
            return to_array_column(np.exp(-np.logaddexp(0, -margins)))

        held_out_df = df.select(
            "fold", self.label, predict("features", "fold").alias("probabilities")
        )
        return CrossValidation(
            held_out_df,
            lambda candidate_index: _as_model(refit_solutions[candidate_index], df),
        )

    def _solve(
        self,
        df: DataFrame,
        held_out_folds: Sequence[int],
        estimators: Sequence[BalancedLogisticRegression],
    ) -> np.ndarray:
        """Return the intercept and weights per held-out fold and estimator. Estimators with equal ``C`` share a fit."""
        count = F.col(self.count_column) if self.count_column else F.lit(1)
        columns = (
            "features",
            F.col(self.label).alias("label"),
            "fold",
            count.cast("double").alias("count"),
        )
        with cached(repartition_examples(df, columns)) as train_df:
            mean = Summarizer.mean(array_to_vector("features")).alias("mean")
            group_stats = sorted(
                train_df.groupBy("fold", "label")
                .agg(F.sum("count").alias("size"), mean)
                .collect()
            )
            row_counts = {
                (group.fold, group.label): group.size for group in group_stats
            }
            class_weights = {
                fold: np.array(class_weights_excluding_fold(fold, row_counts))
                for fold in held_out_folds
            }
            # Approximately mean-centre the features to keep the Hessian well conditioned.
            centre = np.mean([group.mean.toArray() for group in group_stats], axis=0)
            if len(centre) > MAX_FEATURES:
                raise ValueError(
                    f"A logistic fit can have {MAX_FEATURES} features, not {len(centre)}"
                )

            fits = {
                (fold, e.C): newton.Fit(len(centre), fold, e.C * class_weights[fold])
                for fold in held_out_folds
                for e in estimators
            }
            best_by_max_iter, iteration = {}, 0
            for max_iter in sorted({estimator.max_iter for estimator in estimators}):
                while iteration < max_iter and (
                    active_fits := [fit for fit in fits.values() if not fit.converged]
                ):
                    newton.advance(train_df, active_fits, centre)
                    iteration += 1
                best_by_max_iter[max_iter] = {
                    key: fit.best for key, fit in fits.items()
                }
        solutions = np.array(
            [
                [best_by_max_iter[e.max_iter][fold, e.C] for e in estimators]
                for fold in held_out_folds
            ]
        )
        solutions[..., 0] -= solutions[..., 1:] @ centre
        return solutions


def _as_model(solution: np.ndarray, examples_df: DataFrame) -> LogisticModel:
    intercept, *weights = solution.tolist()
    return LogisticModel(
        intercept, dict(zip(feature_names(examples_df), weights, strict=True))
    )


@dataclass(eq=False)
class LogisticModel(Model, Stage):
    """Adds ``risk_probability`` and ``prediction``. ``features`` must be in the same order as ``weights``."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> LogisticModel:
        """Load a model from ``feature``, ``slot`` and ``weight`` rows. Absent or non-finite weights default to 0."""
        rows = sorted(
            collect_bounded(
                weights_df.select("slot", "feature", "weight"),
                _MAX_STORED_WEIGHTS,
                "weights",
            )
        )
        weights = {
            name: weight if math.isfinite(weight) else 0.0 for _, name, weight in rows
        }
        return cls(weights.pop(INTERCEPT, 0.0), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights in the format read by ``from_table``, with the intercept in slot 0."""
        coefficients = {INTERCEPT: self.intercept, **self.weights}
        rows = [
            (name, slot, weight)
            for slot, (name, weight) in enumerate(coefficients.items())
        ]
        return create_local_df(spark, rows, SCHEMAS["model_weights"])

    @property
    def feature_names(self) -> list[str]:
        return list(self.weights)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Sum with F.aggregate, since codegen for one expression per feature would exceed the JVM's method size limit.
        products = F.zip_with(
            "features",
            array_literal(self.weights.values(), "double"),
            lambda x, w: x * w,
        )
        total = F.aggregate(products, F.lit(self.intercept), lambda acc, x: acc + x)
        margin = F.col("_margin")
        scores = {
            "risk_probability": sigmoid(margin),
            "prediction": (margin > 0).cast("int"),
        }
        return dataset.withColumn("_margin", total).withColumns(scores).drop("_margin")
