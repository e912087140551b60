"""Z-score standardisation of named columns using the population standard deviation. Nulls are preserved."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numeric import finite, finite_sql
from payrisk.operators.stage import Stage


@dataclass(eq=False)
class Standardizer(Estimator, Stage):
    """Fits ``(x - mean) / stddev_pop`` for all columns in one pass.

    ``columns`` maps input columns to output columns. A column that was constant during fitting scales to 0.
    With ``shift_constant`` it is centred on that constant instead, so later changes remain visible.
    """

    columns: Mapping[str, str]
    shift_constant: bool = False

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        finite_exprs = map(finite_sql, self.columns)
        stats = dataset.selectExpr(
            *(
                f"array(avg({x}), stddev_pop({x}), min({x}), max({x}))"
                for x in finite_exprs
            )
        )
        means, stddevs = {}, {}
        for name, (mean, stddev, min_value, max_value) in zip(
            self.columns, stats.first()
        ):
            # Floating-point error can give a constant column a tiny non-zero stddev, so compare min and max instead.
            means[name], stddevs[name] = (
                (min_value or 0.0, 0.0) if min_value == max_value else (mean, stddev)
            )
        return StandardizerModel(
            dict(self.columns), means, stddevs, self.shift_constant
        )


@dataclass(eq=False)
class StandardizerModel(Model, Stage):
    columns: Mapping[str, str]
    means: Mapping[str, float]
    deviations: Mapping[str, float]
    shift_constant: bool = False

    def scaled(self, name: str) -> Column:
        centred = finite(name) - self.means[name]
        if self.deviations[name]:
            return centred / self.deviations[name]
        return centred if self.shift_constant else F.when(centred.isNotNull(), 0.0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {output_col: self.scaled(name) for name, output_col in self.columns.items()}
        )
