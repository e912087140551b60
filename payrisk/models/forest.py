"""Class-balanced Gini decision trees and random forests, trained with MLlib and stored as node tables."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.literals import array_literal
from payrisk.models.folds import NO_FOLD, CrossValidation, class_weights_excluding_fold
from payrisk.models.trees import Trees, broadcast_in_groups, sum_over_trees
from payrisk.operators.arrays import to_array_column, to_matrix
from payrisk.operators.examples import feature_names
from payrisk.operators.metrics import DECISION_THRESHOLD
from payrisk.operators.splits import DEFAULT_SEED, RISK_LABEL
from payrisk.operators.stage import Stage
from payrisk.runtime import (
    broadcast_value,
    collect_bounded,
    materialize,
    create_scratch_dir,
    run_concurrently,
    store_rows,
)

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
_MAX_FEATURES = 100_000
_ROWS_PER_PARTITION = 50_000
_FEW_PARTITIONS = 5
_MAX_ROWS_PER_PARTITION = 500_000
_TREE_ROWS_PER_FIT = 1_250_000
_CONCURRENT_FITS = 11
_CONCURRENT_TASKS = 15
# Declaring the number of classes saves MLlib a pass over the data to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# The subset of MLlib's saved forest schema read here, plus the partition columns that identify each fit.
_SAVED_NODE_SCHEMA = """
    treeID int,
    nodeData struct<id: int, impurityStats: array<double>, rawCount: bigint, leftChild: int, rightChild: int,
                    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>,
    held_out int,
    first_tree bigint
"""


@dataclass(eq=False)
class BalancedRandomForest(Estimator, Stage):
    """Random forest trained on bootstrap samples, considering about sqrt(n_features) features per split.

    A ``max_depth`` of None means 30. Each feature has up to ``max_bins`` - 1 split candidates: class-weighted quantiles
    that MLlib estimates from about max(``max_bins ** 2``, 10,000) rows. Rows with identical bins cannot be split.

    Deep trees grow with the row count, and MLlib holds them in a single JVM. Training data is therefore capped at about
    ``max_fit_rows`` rows, or ``max_tuning_rows`` per cross-validation fit; None disables a cap. Rows are sampled by a
    hash of ``key``, keeping all minority-class rows up to half the cap. Predictions still cover every row.
    Each MLlib fit trains ``trees_per_fit`` trees, or fewer on large inputs, and several fits run concurrently.
    """

    n_estimators: int = 200
    max_depth: int | None = None
    min_samples_split: int = 2
    max_bins: int = 64
    max_fit_rows: int | None = 100_000
    max_tuning_rows: int | None = 4_000
    trees_per_fit: int = 50
    randomised: bool = True
    seed: int = DEFAULT_SEED
    label: str = RISK_LABEL
    key: str = "example_id"

    @property
    def _depth(self) -> int:
        return MAX_DEPTH if self.max_depth is None else min(self.max_depth, MAX_DEPTH)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        return self._model(
            self._grow(
                dataset.withColumn("fold", F.lit(0)), [NO_FOLD], self.max_fit_rows
            ),
            dataset,
        )

    def cross_validate(
        self, df: DataFrame, num_folds: int, candidates: Sequence[Mapping]
    ) -> CrossValidation:
        """Cross-validate candidates, which may differ only in tree count, maximum depth and minimum split size.

        A forest with fewer trees or stricter split limits is a pruned version of the largest forest, so only one
        forest is trained per fold and every candidate is evaluated from its nodes.
        """
        if unsupported := set().union(*candidates) - {
            "n_estimators",
            "max_depth",
            "min_samples_split",
        }:
            raise ValueError(
                f"Candidates that share their trees cannot differ in {', '.join(sorted(unsupported))}"
            )
        spark, names = df.sparkSession, feature_names(df)
        estimators = [replace(self, **candidate) for candidate in candidates]
        tree_counts = [e.n_estimators for e in estimators]
        pruning_limits = [(e._depth, e.min_samples_split) for e in estimators]
        largest_estimator = replace(
            self, n_estimators=max(tree_counts), max_depth=max(pruning_limits)[0]
        )
        same_row_cap = self.max_tuning_rows == self.max_fit_rows
        nodes_df = largest_estimator._grow(
            df, [*range(num_folds), *[NO_FOLD] * same_row_cap], self.max_tuning_rows
        )
        distinct_limits = sorted(set(pruning_limits))

        def broadcast_forest(fold: int) -> Broadcast:
            trees = Trees(nodes_df.filter(F.col("held_out") == fold), names)
            return broadcast_value(
                spark,
                (
                    trees,
                    np.column_stack(
                        [trees.pruned_shares(*limits) for limits in distinct_limits]
                    ),
                ),
            )

        forests = run_concurrently(
            spark, *(partial(broadcast_forest, fold) for fold in range(num_folds))
        )

        @F.arrow_udf("array<double>")
        def predict(features: pa.Array, fold_ids: pa.Array) -> pa.Array:
            feature_matrix, fold_ids, probabilities = (
                to_matrix(features),
                np.asarray(fold_ids),
                np.zeros((len(fold_ids), len(tree_counts))),
            )
            for fold in np.unique(fold_ids):
                (trees, risk_shares), row_indices = forests[fold].value, np.flatnonzero(
                    fold_ids == fold
                )
                totals = np.zeros((len(row_indices), len(distinct_limits)))
                for num_trees, leaves in enumerate(
                    trees.leaves(feature_matrix[row_indices]), 1
                ):
                    totals += risk_shares.take(leaves, axis=0)
                    for candidate_index in np.flatnonzero(
                        np.equal(tree_counts, num_trees)
                    ):
                        probabilities[row_indices, candidate_index] = (
                            totals[
                                :,
                                distinct_limits.index(pruning_limits[candidate_index]),
                            ]
                            / num_trees
                        )
            return to_array_column(probabilities)

        def refit(candidate_index: int) -> ForestModel:
            return (
                estimators[candidate_index]._model(nodes_df, df)
                if same_row_cap
                else estimators[candidate_index].fit(df)
            )

        held_out_df = df.select(
            "fold", self.label, predict("features", "fold").alias("probabilities")
        )
        return CrossValidation(held_out_df, refit)

    def _grow(
        self, df: DataFrame, held_out_folds: Sequence[int], max_rows: int | None
    ) -> DataFrame:
        """Train one forest per held-out fold and return their combined node table."""
        spark = df.sparkSession
        train_df = self._fit_rows(df, held_out_folds, max_rows)
        scratch_dir = create_scratch_dir(spark, "trees")
        row_counts = {
            (fold, label): count
            for fold, label, count in train_df.groupBy("fold", "label")
            .count()
            .collect()
        }
        class_weights = {
            fold: class_weights_excluding_fold(fold, row_counts)
            for fold in held_out_folds
        }
        # A fit holds all its nodes in one JVM until it finishes, and the node count scales with trees * rows.
        tree_batch_size = min(
            self.trees_per_fit, max(_TREE_ROWS_PER_FIT // sum(row_counts.values()), 1)
        )

        def fit_tree_batch(fold: int, first_tree: int) -> None:
            classifier = RandomForestClassifier(
                numTrees=min(tree_batch_size, self.n_estimators - first_tree),
                maxDepth=self._depth,
                maxBins=self.max_bins,
                bootstrap=self.randomised,
                featureSubsetStrategy="sqrt" if self.randomised else "all",
                weightCol="weight",
                seed=self.seed + 7919 * first_tree,
                # Avoid resending the partially built trees to the tasks at every level.
                cacheNodeIds=True,
            )
            weight = F.get(array_literal(class_weights[fold], "double"), "label")
            model = classifier.fit(
                train_df.filter(F.col("fold") != fold).withColumn("weight", weight)
            )
            model.write().save(f"{scratch_dir}/held_out={fold}/first_tree={first_tree}")

        batches = [
            (fold, first_tree)
            for fold in held_out_folds
            for first_tree in range(0, self.n_estimators, tree_batch_size)
        ]
        # Limit concurrency because each running fit caches a binned copy of its training data.
        parallelism = min(
            _CONCURRENT_FITS,
            math.ceil(_CONCURRENT_TASKS / max(train_df.rdd.getNumPartitions(), 1)),
        )
        run_concurrently(
            spark,
            *(partial(fit_tree_batch, *batch) for batch in batches),
            at_once=parallelism,
        )
        saved_df = (
            spark.read.schema(_SAVED_NODE_SCHEMA)
            .option("basePath", scratch_dir)
            .parquet(f"{scratch_dir}/*/*/data")
        )
        return _node_table(saved_df, feature_names(df))

    def _fit_rows(
        self, df: DataFrame, held_out_folds: Sequence[int], max_rows: int | None
    ) -> DataFrame:
        """Sample the training rows, then partition and sort by key hash so a given seed reproduces the same trees."""
        hashed_df = df.select(
            F.xxhash64(self.key, F.lit(self.seed)).alias("draw"),
            F.col(self.label).cast("int").alias("label"),
            F.col("fold").cast("int"),
            "features",
        )
        class_counts = Counter(dict(hashed_df.groupBy("label").count().collect()))
        num_folds = len(set(held_out_folds) - {NO_FOLD})
        # Scale up the sample size because each cross-validation fit excludes one fold.
        target_rows = (
            class_counts.total()
            if max_rows is None
            else max_rows * max(num_folds, 1) / max(num_folds - 1, 1)
        )
        fractions = [
            max(target_rows / 2, target_rows - class_counts[1 - label])
            / max(class_counts[label], 1)
            for label in (0, 1)
        ]
        sampled_df = hashed_df.filter(
            F.shiftrightunsigned("draw", 11) / 2**53
            < F.get(array_literal(fractions, "double"), "label")
        )
        num_partitions = _fit_partitions(int(min(target_rows, class_counts.total())))
        sorted_df = sampled_df.repartition(num_partitions, "draw").sortWithinPartitions(
            "draw"
        )
        label = F.col("label").alias("label", metadata=_BINARY_LABEL_METADATA)
        num_features = len(feature_names(df))
        dense = array_to_vector("features").alias(
            "dense", metadata={"ml_attr": {"num_attrs": num_features}}
        )
        # Every fit reads and validates each stored value three times. The assembler's sparse vectors omit one-hot zeros.
        assembler = VectorAssembler(inputCols=["dense"], outputCol="features")
        return materialize(
            assembler.transform(sorted_df.select("fold", label, dense)).drop("dense")
        )

    def _model(self, unpruned_df: DataFrame, examples_df: DataFrame) -> ForestModel:
        """Build a model from the forest with no held-out fold, pruned to this estimator's limits."""
        can_split = (F.col("node_depth") < self._depth) & (
            F.col("row_count") >= self.min_samples_split
        )
        nodes_df = unpruned_df.filter(
            (F.col("held_out") == NO_FOLD) & (F.col("tree_no") < self.n_estimators)
        ).drop("held_out")
        split_columns = "feature", "threshold", "left_id", "right_id"
        nodes_df = nodes_df.withColumns(
            {name: F.when(can_split, F.col(name)) for name in split_columns}
        )
        root_id = F.when(F.col("node_depth") == 0, F.col("node_id"))
        reachable_df = nodes_df.select(
            F.explode(F.array_compact(F.array(root_id, "left_id", "right_id"))).alias(
                "node_id"
            )
        )
        return ForestModel(
            store_rows(nodes_df.join(reachable_df, "node_id", "left_semi")),
            feature_names(examples_df),
        )


def _fit_partitions(num_rows: int) -> int:
    """Return the training partition count, kept low because each partition builds and shuffles a histogram per node."""
    return max(
        min(num_rows // _ROWS_PER_PARTITION + 1, _FEW_PARTITIONS),
        math.ceil(num_rows / _MAX_ROWS_PER_PARTITION),
    )


def _node_table(saved_df: DataFrame, names: Sequence[str]) -> DataFrame:
    nodes_df = saved_df.selectExpr(
        "held_out", "first_tree + treeID AS tree_no", "nodeData.*"
    )
    node_id_offset = F.shiftleft("tree_no", 32)
    is_split = F.col("leftChild") >= 0
    weighted_counts = F.col("impurityStats")

    def with_depths(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("id")
        children = np.column_stack([tree["leftChild"], tree["rightChild"]])
        depths = np.zeros(len(tree), np.int32)
        frontier = np.zeros(1, int)
        while (frontier := frontier[children[frontier, 0] >= 0]).size:
            depths[children[frontier]] = depths[frontier, None] + 1
            frontier = children[frontier].ravel()
        return tree.append_column("node_depth", pa.array(depths))

    nodes_df = nodes_df.select(
        *("held_out", "tree_no", "id", "leftChild", "rightChild"),
        F.when(
            is_split, F.get(array_literal(names, "string"), "split.featureIndex")
        ).alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.try_divide(weighted_counts[1], weighted_counts[0] + weighted_counts[1]).alias(
            "risk_share"
        ),
        (weighted_counts[0] + weighted_counts[1]).alias("weight"),
        F.col("rawCount").alias("row_count"),
    )
    schema = nodes_df.withColumn("node_depth", F.lit(0)).schema
    return store_rows(
        nodes_df.groupBy("held_out", "tree_no")
        .applyInArrow(with_depths, schema)
        .select(
            (node_id_offset + F.col("id")).alias("node_id"),
            *("tree_no", "node_depth", "feature", "threshold"),
            F.when(is_split, node_id_offset + F.col("leftChild")).alias("left_id"),
            F.when(is_split, node_id_offset + F.col("rightChild")).alias("right_id"),
            *("risk_share", "weight", "row_count", "held_out"),
        )
    )


@dataclass(eq=False)
class BalancedDecisionTree(BalancedRandomForest):
    """A single decision tree trained without bootstrapping, considering all features at each split."""

    n_estimators: int = 1
    max_fit_rows: int | None = 2_000_000
    max_tuning_rows: int | None = 2_000_000
    randomised: bool = False


@dataclass(eq=False)
class ForestModel(Model, Stage):
    """Adds ``risk_probability``, the mean of the leaves' finite ``risk_share`` values, and ``prediction``."""

    nodes: DataFrame
    feature_names: list[str]

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> ForestModel:
        """Build a model from any node table, inferring the feature names from its splits."""
        feature_rows = collect_bounded(
            nodes_df.select("feature").dropna().distinct(), _MAX_FEATURES, "features"
        )
        return cls(nodes_df, sorted(row.feature for row in feature_rows))

    @cached_property
    def _groups(self) -> list:
        return broadcast_in_groups(self.nodes, self.feature_names)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sums_df = sum_over_trees(dataset, self._groups, 2, Trees.add_shares)
        scored_df = sums_df.withColumn(
            "risk_probability", F.try_divide(F.col("_sums")[0], F.col("_sums")[1])
        ).drop("_sums")
        return scored_df.withColumn(
            "prediction", (F.col("risk_probability") > DECISION_THRESHOLD).cast("int")
        )
