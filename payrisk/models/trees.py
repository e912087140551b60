"""Score rows using a table of tree nodes, regardless of which learner produced it."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.literals import array_literal
from payrisk.operators.arrays import to_array_column, to_matrix
from payrisk.operators.joins import broadcast_limit
from payrisk.runtime import broadcast_value, collect_bounded, materialize

_NO_NODE = -1
_STEPS_PER_SWEEP = 4
_BYTES_PER_NODE = 48
_MAX_TREES = 100_000
_MAX_NODES_PER_TREE = 10_000_000


class Trees:
    """A group of decision trees stored as NumPy arrays.

    Traversal goes left when the feature value is at most ``threshold``. It stops at a node that has an unknown feature
    or no threshold, or whose selected child is missing or no deeper than the node itself.
    """

    def __init__(self, nodes: DataFrame, feature_names: Sequence[str]):
        position = (
            F.array_position(
                array_literal(feature_names, "string"), F.col("feature")
            ).cast("int")
            - 1
        )
        # Replace null child IDs with the node's own ID, which stops traversal and keeps the ID columns non-null.
        table = nodes.select(
            *("node_id", "tree_no", "node_depth", "risk_share"),
            F.zeroifnull(position).alias("position"),
            F.when(position >= 0, F.col("threshold")).alias("threshold"),
            *(
                F.coalesce(side, "node_id").alias(side)
                for side in ("left_id", "right_id")
            ),
            (F.col("row_count") if "row_count" in nodes.columns else F.lit(0))
            .cast("int")
            .alias("row_count"),
        )
        table = table.toArrow().sort_by("node_id")
        (
            ids,
            tree_no,
            self.depth,
            self.share,
            self.position,
            self.threshold,
            left,
            right,
            self.row_count,
        ) = map(np.asarray, table.columns)
        roots = np.flatnonzero(self.depth == 0)
        self.roots = roots[np.argsort(tree_no[roots], kind="stable")]
        child_ids = np.column_stack([left, right])
        children = np.minimum(np.searchsorted(ids, child_ids), len(ids) - 1)
        is_valid_child = (ids[children] == child_ids) & (
            self.depth[children] > self.depth[:, None]
        )
        self.children = np.where(
            is_valid_child & ~np.isnan(self.threshold)[:, None], children, _NO_NODE
        )

    def leaves(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one tree at a time."""
        flat_values = values.ravel()
        transitions = self._steps
        for root in self.roots:
            leaf_indices = np.full(len(values), root)
            active_rows = np.arange(len(values) if values.size else 0)
            nodes = leaf_indices
            while active_rows.size:
                row_offsets = active_rows * values.shape[1]
                # Filtering out finished rows costs more than a traversal step, so only do it every few steps.
                for _ in range(_STEPS_PER_SWEEP):
                    goes_right = flat_values.take(
                        row_offsets + self.position.take(nodes)
                    ) > self.threshold.take(nodes)
                    previous_nodes = nodes
                    nodes = transitions.take(2 * nodes + goes_right)
                leaf_indices[active_rows] = nodes
                still_active = np.flatnonzero(nodes != previous_nodes)
                active_rows = active_rows.take(still_active)
                nodes = nodes.take(still_active)
            yield leaf_indices

    @cached_property
    def _steps(self) -> np.ndarray:
        """Flattened (left, right) child indices per node. A node points to itself where traversal stops."""
        return np.where(
            self.children == _NO_NODE,
            np.arange(len(self.children))[:, None],
            self.children,
        ).ravel()

    def pruned_shares(self, max_depth: int, min_samples_split: int) -> np.ndarray:
        """Return the risk share predicted for rows reaching each node if the trees were pruned to these limits."""
        shares = self.share.copy()
        should_stop = (self.depth >= max_depth) | (self.row_count < min_samples_split)
        pruned_nodes = np.flatnonzero(
            should_stop & (self.children != _NO_NODE).all(axis=1)
        )
        for depth in np.unique(self.depth[pruned_nodes]):
            parents = pruned_nodes[self.depth[pruned_nodes] == depth]
            shares[self.children[parents]] = shares[parents, None]
        return shares

    def add_shares(self, values: np.ndarray, totals: np.ndarray) -> None:
        """Accumulate the sum and count of each row's finite leaf risk shares into ``totals``."""
        for leaves in self.leaves(values):
            share = self.share[leaves]
            totals[:, 0] += np.where(np.isfinite(share), share, 0.0)
            totals[:, 1] += np.isfinite(share)

    def add_shapley_values(self, values: np.ndarray, totals: np.ndarray) -> None:
        """Accumulate each tree's exact Shapley values per row and feature into ``totals``, using an all-zero baseline.

        Where the row and the baseline diverge, traversal follows both branches and uses bitmasks to track which
        features must be present or absent. Only those features receive attribution for the leaf's risk share.
        """
        width = values.shape[1]
        if width > 62:
            raise ValueError(
                f"Shapley values can be computed for up to 62 features, not {width}"
            )
        # Shapley weights: the probability that a feature follows `a` given features and precedes `b` others
        # in a random permutation.
        weight = np.array(
            [
                [1 / (a + b + 1) / math.comb(a + b, a) for b in range(width + 1)]
                for a in range(width + 1)
            ]
        )
        for root in self.roots:
            paths = np.zeros((4, len(values)), np.int64)
            paths[0], paths[1] = np.arange(len(values)), root
            completed_paths = []
            while paths.size:
                row, node, present, absent = paths
                bit = np.int64(1) << self.position[node]
                row_side = values[row, self.position[node]] > self.threshold[node]
                base_side = self.threshold[node] < 0
                diverges = (row_side != base_side) & ((present | absent) & bit == 0)
                with_feature = np.stack([row, node, present | bit * diverges, absent])
                paths = np.hstack(
                    [
                        with_feature,
                        np.stack([row, node, present, absent | bit])[:, diverges],
                    ]
                )
                sides = np.concatenate(
                    [np.where(absent & bit, base_side, row_side), base_side[diverges]]
                )
                child = self.children[paths[1], sides.astype(int)]
                completed_paths.append(paths[:, child == _NO_NODE])
                paths[1] = child
                paths = paths[:, child != _NO_NODE]
            row, node, present, absent = np.hstack(completed_paths)
            n_present = np.bitwise_count(present).astype(int)
            n_absent = np.bitwise_count(absent).astype(int)
            gain = self.share[node] * weight[n_present - 1, n_absent]
            loss = self.share[node] * weight[n_present, n_absent - 1]
            for feature in range(width):
                contribution = gain * (present >> feature & 1) - loss * (
                    absent >> feature & 1
                )
                totals[:, feature] += np.bincount(row, contribution, len(values))


def broadcast_in_groups(
    nodes: DataFrame, feature_names: Sequence[str]
) -> list[Broadcast]:
    """Broadcast a forest in groups of consecutive trees. Each group fits the broadcast limit or is a single tree."""
    tree_sizes = sorted(
        collect_bounded(nodes.groupBy("tree_no").count(), _MAX_TREES, "trees")
    )
    if any(size > _MAX_NODES_PER_TREE for _, size in tree_sizes):
        raise ValueError(f"A tree has more than {_MAX_NODES_PER_TREE:,} nodes")
    groups = []
    remaining_capacity = 0
    max_nodes = broadcast_limit(nodes) // _BYTES_PER_NODE
    for tree_no, size in tree_sizes:
        if size > remaining_capacity:
            groups.append([])
            remaining_capacity = max_nodes
        groups[-1].append(tree_no)
        remaining_capacity -= size
    group_dfs = (
        nodes.filter(F.col("tree_no").between(group[0], group[-1])) for group in groups
    )
    return [
        broadcast_value(nodes.sparkSession, Trees(group_df, feature_names))
        for group_df in group_dfs
    ]


def sum_over_trees(
    df: DataFrame,
    groups: Sequence[Broadcast],
    width: int,
    accumulate: Callable[[Trees, np.ndarray, np.ndarray], None],
) -> DataFrame:
    """Add ``_sums``, an array of ``width`` totals that ``accumulate`` computes from ``features`` over all trees.

    Each group takes one pass over the data, with no shuffle. Trees are accumulated sequentially, so the result is
    bitwise identical regardless of how they are grouped.
    """

    def update_sums(group: Broadcast) -> Column:
        @F.arrow_udf("array<double>")
        def add_group(features: pa.Array, running_sums: pa.Array) -> pa.Array:
            totals = to_matrix(running_sums).copy()
            accumulate(group.value, to_matrix(features), totals)
            return to_array_column(totals)

        return add_group("features", "_sums")

    df = df.withColumn("_sums", F.array_repeat(F.lit(0.0), width))
    for index, group in enumerate(groups):
        # Materialize between groups so that a task holds only one group in memory.
        df = (materialize(df) if index else df).withColumn("_sums", update_sums(group))
    return df
