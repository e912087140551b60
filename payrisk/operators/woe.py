"""Weight of evidence (WoE) and information value (IV) for a binary label, where 1 is the bad outcome.

The WoE of a bin is ln(share of all goods / share of all bads), so positive values indicate lower risk. No smoothing
is applied: a bin missing either class has a WoE of 0. The IV of a feature is the sum of
(good share - bad share) * WoE over its bins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.literals import array_literal
from payrisk.functions.numeric import (
    bin_number,
    finite,
    finite_sql,
    is_binary,
    sum_or_zero,
)
from payrisk.operators.binning import (
    DEFAULT_BINS,
    bin_end_ranks,
    rank_bin_number,
    sketched_edges,
    value_edges,
)
from payrisk.operators.columns import null_unless_trainable
from payrisk.operators.encoding import MAX_CATEGORIES, category, stack_categories
from payrisk.operators.selection import RankedRow, select_ranks
from payrisk.operators.stage import Stage
from payrisk.runtime import collect_bounded, create_local_df, materialize
from payrisk.schema import CATEGORY_COLUMNS

WOE_FEATURES = ("amount", "trans_hour")
FRAUD_LABEL = "fraud_result"
COUNT_COLUMNS = ("total_count", "good_count", "bad_count")


def class_counts(label: str) -> list[Column]:
    """Return aggregate expressions that count labelled, good and bad rows."""
    return [
        F.count_if(is_binary(label)).alias("total_count"),
        F.count_if(F.col(label) == 0).alias("good_count"),
        F.count_if(F.col(label) == 1).alias("bad_count"),
    ]


def with_woe(counts: DataFrame, feature: str, few_bins: bool = True) -> DataFrame:
    """Add ``good_rate``, ``bad_rate``, ``woe`` and ``iv_term`` to class counts grouped by feature and bin.

    A rate is null if the feature has no rows of that class. With ``few_bins``, class totals are computed over a
    window. Otherwise they are broadcast-joined, to avoid shuffling all of a feature's bins into one partition.
    """
    totals = {"goods": F.sum("good_count"), "bads": F.sum("bad_count")}
    if few_bins:
        counts = counts.withColumns(
            {
                name: total.over(Window.partitionBy(feature))
                for name, total in totals.items()
            }
        )
    else:
        counts = materialize(counts)
        feature_totals = counts.groupBy(feature).agg(
            *(total.alias(name) for name, total in totals.items())
        )
        counts = counts.join(F.broadcast(feature_totals), feature)
    good_rate = F.try_divide("good_count", "goods")
    bad_rate = F.try_divide("bad_count", "bads")
    woe = F.when(
        (good_rate > 0) & (bad_rate > 0), F.log(good_rate / bad_rate)
    ).otherwise(0.0)
    columns = {
        "good_rate": good_rate,
        "bad_rate": bad_rate,
        "woe": woe,
        "iv_term": F.abs((good_rate - bad_rate) * woe),
    }
    return counts.withColumns(columns).drop(*totals)


def _compute_woe_bins(
    counts: DataFrame, feature: str, few_bins: bool = True
) -> DataFrame:
    """Compute WoE for the non-empty bins of features that have both classes."""
    return with_woe(counts, feature, few_bins).filter(
        "total_count > 0 AND iv_term IS NOT NULL"
    )


def _count_classes_by_bin(
    df: DataFrame, bins: Mapping[str, Column], label: str
) -> DataFrame:
    """Return class counts and ``row_count`` by feature and bin. Rows with an invalid value or label get a null bin."""
    binned = df.select(
        label,
        *(
            F.when(is_binary(label), bin_no).alias(name)
            for name, bin_no in bins.items()
        ),
    )
    return (
        binned.unpivot([label], list(bins), "feature", "bin")
        .withColumn(label, F.when(F.col("bin").isNotNull(), F.col(label)))
        .groupBy("feature", "bin")
        .agg(F.count("*").alias("row_count"), *class_counts(label))
    )


def _lookup_woe(bin_no: Column, weights: Sequence[float]) -> Column:
    """Look up the WoE for a 1-based bin number, defaulting to 0 if it is null or out of range."""
    return F.coalesce(F.get(array_literal(weights, "double"), bin_no - 1), F.lit(0.0))


@dataclass(eq=False)
class RankWoeEncoder(Estimator, Stage):
    """WoE encoder with equal-frequency rank bins.

    Rank bins apply only to the table they were fitted on. Use ``ValueWoeEncoder`` to encode new data.
    """

    features: Sequence[str] = WOE_FEATURES
    label: str = FRAUD_LABEL
    key: str = "row_key"
    bins: int = DEFAULT_BINS

    def bin_table(self, df: DataFrame) -> DataFrame:
        """Return the counts, rates, WoE and IV term of each non-empty bin."""
        return _compute_woe_bins(
            self._counts(df, *self._last_rows(df)), "feature"
        ).drop("row_count")

    def information_values(self, df: DataFrame) -> DataFrame:
        """Return one row per feature with its fit status, used and dropped row counts, bin count and IV."""
        used_count, good_count, bad_count = (
            F.zeroifnull(F.sum(name)) for name in COUNT_COLUMNS
        )
        has_both_classes = (good_count > 0) & (bad_count > 0)
        bins = with_woe(self._counts(df, *self._last_rows(df)), "feature")
        return (
            create_local_df(
                df.sparkSession, [(name,) for name in self.features], "feature string"
            )
            .unionByName(bins, allowMissingColumns=True)
            .groupBy("feature")
            .agg(
                F.when(has_both_classes, "ok")
                .when(used_count > 0, "one_class")
                .otherwise("no_rows")
                .alias("status"),
                used_count.alias("used_rows"),
                (F.zeroifnull(F.sum("row_count")) - used_count).alias("dropped_rows"),
                F.when(has_both_classes, F.count("bin"))
                .otherwise(0)
                .cast("int")
                .alias("bin_count"),
                sum_or_zero("iv_term").alias("iv"),
            )
        )

    def _last_rows(
        self, df: DataFrame, *rankings: Sequence[Column]
    ) -> list[dict[str, list[RankedRow]]]:
        """Return the last labelled row of each bin, plus the rows at the same ranks in any additional rankings."""
        n_features = len(self.features)
        rankings = [
            null_unless_trainable(name, self.label) for name in self.features
        ], *rankings

        def get_boundary_ranks(sizes: Mapping[int, int]) -> dict[int, list[int]]:
            return {
                i: bin_end_ranks(sizes[i % n_features], self.bins)
                for i in sizes
                if i % n_features in sizes
            }

        boundary_rows = [{name: [] for name in self.features} for _ in rankings]
        for i, selection in select_ranks(
            df, F.array(*chain(*rankings)), get_boundary_ranks, self.key
        ).items():
            boundary_rows[i // n_features][
                self.features[i % n_features]
            ] = selection.rows
        return boundary_rows

    def _counts(
        self, df: DataFrame, boundary_rows: Mapping[str, Sequence[RankedRow]]
    ) -> DataFrame:
        bins = {
            name: rank_bin_number(name, self.key, rows)
            for name, rows in boundary_rows.items()
        }
        return _count_classes_by_bin(df, bins, self.label)

    def _fit(self, dataset: DataFrame) -> RankWoeModel:
        """Fit per-bin WoE on labelled rows. Encoding ranks all rows, labelled or not, and splits at the same ranks."""
        fit_boundaries, transform_boundaries = self._last_rows(
            dataset, [finite(name) for name in self.features]
        )
        weights = {name: [0.0] * self.bins for name in self.features}
        for row in _compute_woe_bins(
            self._counts(dataset, fit_boundaries), "feature"
        ).collect():
            weights[row.feature][row.bin - 1] = row.woe
        return RankWoeModel(transform_boundaries, weights, self.key)


@dataclass(eq=False)
class RankWoeModel(Model, Stage):
    """Adds ``<feature>_woe`` to the training table. Missing values and ranks above the labelled row count get 0."""

    last_rows: dict[str, list[RankedRow]]
    weights: dict[str, list[float]]
    key: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins = {
            name: rank_bin_number(name, self.key, rows)
            for name, rows in self.last_rows.items()
        }
        return dataset.withColumns(
            {
                f"{name}_woe": _lookup_woe(bins[name], self.weights[name])
                for name in bins
            }
        )


@dataclass(eq=False)
class ValueWoeEncoder(Estimator, Stage):
    """WoE encoder with value-based bin edges and unbounded outer bins.

    Set ``approximate`` to estimate the edges with a quantile sketch.
    """

    features: Sequence[str] = WOE_FEATURES
    label: str = FRAUD_LABEL
    bins: int = DEFAULT_BINS
    approximate: bool = False

    def _fit(self, dataset: DataFrame) -> ValueWoeModel:
        find_edges = sketched_edges if self.approximate else value_edges
        edges_by_index = find_edges(
            dataset,
            F.array(
                *(null_unless_trainable(name, self.label) for name in self.features)
            ),
            self.bins,
        )
        edges = {
            name: edges_by_index.get(i, []) for i, name in enumerate(self.features)
        }
        counts = _count_classes_by_bin(
            dataset,
            {name: bin_number(finite_sql(name), edges[name]) for name in edges},
            self.label,
        )
        woe_bins = _compute_woe_bins(counts, "feature").select(
            "feature", "bin", *COUNT_COLUMNS, "woe"
        )
        bins = []
        for name, bin_no, *stats in sorted(woe_bins.collect()):
            lower, upper = [None, *edges[name], None][bin_no - 1 : bin_no + 1]
            bins.append((name, bin_no, lower, upper, *stats))
        return ValueWoeModel(list(self.features), bins)


@dataclass(eq=False)
class ValueWoeModel(Model, Stage):
    """Adds ``<feature>_woe`` to a batch or streaming DataFrame. Missing values and features without bins get 0."""

    BIN_SCHEMA = (
        "feature string, bin int, lower_edge double, upper_edge double, "
        "total_count bigint, good_count bigint, bad_count bigint, woe double"
    )

    features: list[str]
    bins: list[tuple]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = {}
        for name in self.features:
            feature_bins = [
                (upper, woe)
                for feature, _, _, upper, *_, woe in self.bins
                if feature == name
            ]
            bin_no = bin_number(
                finite_sql(name), [upper for upper, _ in feature_bins[:-1]]
            )
            encoded[f"{name}_woe"] = _lookup_woe(
                bin_no, [woe for _, woe in feature_bins]
            )
        return dataset.withColumns(encoded)


@dataclass(eq=False)
class CategoryWoeEncoder(Estimator, Stage):
    """WoE encoder with one bin per category. Nulls are treated as the category ``missing``."""

    columns: Sequence[str] = CATEGORY_COLUMNS
    label: str = FRAUD_LABEL

    def bin_table(self, df: DataFrame) -> DataFrame:
        """Return the counts, WoE and IV term of each category, along with its column's total IV."""
        bins = self._bins(df)
        column_ivs = bins.groupBy("column_name").agg(
            F.sum("iv_term").alias("column_iv")
        )
        return bins.join(F.broadcast(column_ivs), "column_name")

    def _bins(self, df: DataFrame) -> DataFrame:
        stacked = stack_categories(
            df.filter(is_binary(self.label)), self.columns, [self.label]
        )
        counts = stacked.groupBy("column_name", "category").agg(
            *class_counts(self.label)
        )
        return _compute_woe_bins(counts, "column_name", few_bins=False).drop(
            "good_rate", "bad_rate"
        )

    def _fit(self, dataset: DataFrame) -> CategoryWoeModel:
        bins = collect_bounded(
            self._bins(dataset).drop("iv_term"), MAX_CATEGORIES, "categories to weigh"
        )
        return CategoryWoeModel(list(self.columns), sorted(map(tuple, bins)))


@dataclass(eq=False)
class CategoryWoeModel(Model, Stage):
    """Adds ``<column>_woe``. Unseen categories get 0."""

    BIN_SCHEMA = "feature string, category string, total_count bigint, good_count bigint, bad_count bigint, woe double"

    columns: list[str]
    bins: list[tuple]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = {}
        for name in self.columns:
            weights = {
                value: woe for column, value, *_, woe in self.bins if column == name
            }
            bin_no = F.array_position(
                array_literal(weights, "string"), category(name)
            ).cast("int")
            encoded[f"{name}_woe"] = _lookup_woe(bin_no, list(weights.values()))
        return dataset.withColumns(encoded)
