"""Near-duplicate detection for embeddings using an exact epsilon grid order join.

Unit vectors with cosine similarity >= t are within epsilon = sqrt(2 - 2t) of each other, and orthogonal projection
never increases that distance. Vectors are sorted by their cell in an epsilon grid over the leading principal axes. The
sorted sequence is then self-joined recursively, pruning interval pairs whose bounding boxes are more than epsilon
apart. Spark joins run the recursion down to block level, and tasks continue it within each candidate block pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numeric import sum_columns, is_finite
from payrisk.llm.batches import positions_in_runs
from payrisk.llm.components import connected_components, with_component
from payrisk.llm.rows import deduplicate_by_id
from payrisk.operators.joins import lookup
from payrisk.operators.ordering import with_rank
from payrisk.runtime import Materializer, scratch_tables, ship_library, store_rows

_FANOUT = 16
_LEAF_ROWS = 256
# PCA uses at most this many leading dimensions to bound the covariance matrix size. Cosine similarity uses them all.
_MAX_AXIS_WIDTH = 1024
_ROUNDING_TOLERANCE = 1e-9


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    grid_axes: int = 8,
    block_rows: int = 4096,
) -> DataFrame:
    """Match rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of direct matches, including exact duplicates), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``). A row has no
    matches if its label is null, or its vector is null, empty, all zeros, or contains a null or non-finite element.
    Vectors of different lengths never match. Rows with a null ``vec_id`` are dropped, and duplicate ids are resolved
    by keeping the greatest vector. Other columns are ignored, and empty input produces empty output.

    Similarity is computed in double precision, and exact duplicates are collapsed before the join. Each task holds two
    blocks of ``block_rows`` vectors and returns match counts and a spanning forest instead of the pairs. Neither
    ``block_rows`` nor ``grid_axes`` affects the result.
    """
    ship_library(embeddings.sparkSession)
    df = deduplicate_by_id(
        embeddings.select("vec_id", "label", "embedding"),
        "vec_id",
        "embedding",
        "label",
    )
    is_valid = (
        F.isnotnull("label")
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda x: x != 0)
    )
    space = F.xxhash64("label", F.size("embedding"))
    digest = F.when(
        is_valid,
        F.struct(F.xxhash64(space, "embedding"), F.xxhash64("embedding", space)),
    )
    df = df.select("vec_id", "embedding", space.alias("space"), digest.alias("digest"))
    with scratch_tables(embeddings.sparkSession) as materialize:
        points = df.filter(F.isnotnull("digest")).groupBy(
            "digest", "space", "embedding"
        )
        points = materialize(
            points.agg(
                F.min("vec_id").cast("long").alias("node"), F.count("*").alias("count")
            )
        )
        matches = materialize(
            _grid_order_join(points, threshold, grid_axes, block_rows, materialize)
        )
        components = connected_components(
            matches.select("root", "node").toDF("left", "right"), materialize
        )
        match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        unique_vectors = points.select("digest", "node", "count").join(
            match_counts, "node", "left"
        )
        unique_vectors = materialize(with_component(unique_vectors, components, "node"))
        component = F.coalesce("component", "vec_id")
        return store_rows(
            lookup(
                df.select("vec_id", "digest"),
                unique_vectors,
                "digest",
                key_counts=unique_vectors,
            ).select(
                "vec_id",
                (F.zeroifnull("links") + F.zeroifnull(F.col("count") - 1)).alias(
                    "n_links"
                ),
                component.alias("component_id"),
                (F.col("vec_id") == component).alias("kept"),
            )
        )


def _grid_order_join(
    points: DataFrame,
    threshold: float,
    grid_axes: int,
    block_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Return each matched ``node`` per block pair, with its match count (``links``) and local component ``root``."""
    radius = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
    axes = _principal_axes(points, grid_axes)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(list(_unit_vectors(vectors, len(axes)) @ axes))

    def join_blocks(table: pa.Table) -> pa.Table:
        return _BlockJoin(table.sort_by("rank"), threshold, radius).result()

    projected = points.select(
        "space", "node", "count", "embedding", project("embedding").alias("place")
    )
    cells = [F.floor(F.col("place")[axis] / radius) for axis in range(axes.shape[1])]
    ranked = with_rank(projected, ["space", *cells, "node"], "rank")
    ranked = ranked.withColumn("block", F.expr(f"(rank - 1) DIV {block_rows}"))
    pairs = _candidate_block_pairs(ranked, axes.shape[1], radius, materialize)
    exploded_pairs = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    grouped_by_pair = ranked.join(exploded_pairs, "block").groupBy("left", "right")
    return grouped_by_pair.applyInArrow(
        join_blocks, "node bigint, links bigint, root bigint"
    )


def _unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalise each vector, then truncate or zero-pad it to ``width`` dimensions."""
    sizes = pc.list_value_length(vectors).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets))[1][row_idx]
    )
    values /= np.sqrt(np.add.reduceat(values**2, offsets))[row_idx]
    col_idx = positions_in_runs(sizes)
    matrix = np.zeros((len(sizes), width))
    matrix[row_idx[col_idx < width], col_idx[col_idx < width]] = values[col_idx < width]
    return matrix


def _principal_axes(points: DataFrame, num_axes: int) -> np.ndarray:
    """Return the top ``num_axes`` principal axes of the normalised vectors as matrix columns."""
    width = min(points.agg(F.max(F.size("embedding"))).first()[0] or 1, _MAX_AXIS_WIDTH)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_unit_vectors(batch["embedding"], width), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        nonzero_idx = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": nonzero_idx, "total": moments.ravel()[nonzero_idx]}
        )

    partial_sums = points.select("embedding").mapInArrow(
        compute_moments, "cell bigint, total double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.ravel()[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    totals = moments[-1, :-1]
    num_rows = max(moments[-1, -1], 1)
    return np.linalg.eigh(moments[:-1, :-1] - np.outer(totals, totals) / num_rows)[1][
        :, ::-1
    ][:, :num_axes]


def _candidate_block_pairs(
    ranked: DataFrame, num_axes: int, radius: float, materialize: Materializer
) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) that remain after top-down bounding box pruning."""
    coordinates = {
        "space": F.col("space"),
        **{f"axis{axis}": F.col("place")[axis] for axis in range(num_axes)},
    }
    boxes = materialize(
        ranked.groupBy("block").agg(
            *(F.min(value).alias(f"low_{name}") for name, value in coordinates.items()),
            *(
                F.max(value).alias(f"high_{name}")
                for name, value in coordinates.items()
            ),
        )
    )
    bounds = [
        (F.min if name.startswith("low") else F.max)(name).alias(name)
        for name in boxes.columns[1:]
    ]
    left = F.col("left_box")
    right = F.col("right_box")
    gaps = [
        F.greatest(
            left[f"low_{name}"] - right[f"high_{name}"],
            right[f"low_{name}"] - left[f"high_{name}"],
            F.lit(0),
        )
        for name in list(coordinates)[1:]
    ]
    within_radius = (right["low_space"] <= left["high_space"]) & (
        sum_columns(gap**2 for gap in gaps) <= radius**2
    )

    pairs = ranked.sparkSession.range(1).selectExpr("id AS left", "id AS right")
    num_blocks, spans = boxes.count(), [1]
    while spans[-1] * _FANOUT < num_blocks:
        spans.append(spans[-1] * _FANOUT)
    for span in reversed(spans):
        intervals = boxes.groupBy(F.expr(f"block DIV {span}")).agg(F.struct(*bounds))
        for side in ("left", "right"):
            children = F.explode(
                F.sequence(F.col(side) * _FANOUT, (F.col(side) + 1) * _FANOUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                intervals.toDF(side, f"{side}_box"), side
            )
        pairs = pairs.filter((F.col("left") <= F.col("right")) & within_radius).select(
            "left", "right"
        )
    return pairs


class _BlockJoin:
    """Recursive in-memory similarity join within one block or between two blocks. Rows must be in grid order."""

    def __init__(self, table: pa.Table, threshold: float, radius: float):
        self.threshold, self.radius = threshold, radius
        self.nodes, self.spaces, self.counts = (
            table[name].to_numpy() for name in ("node", "space", "count")
        )
        self.places = pc.list_flatten(table["place"]).to_numpy().reshape(len(table), -1)
        self.vectors = _unit_vectors(
            table["embedding"], pc.max(pc.list_value_length(table["embedding"])).as_py()
        )
        self.links = np.zeros(len(table), np.int64)
        self.roots = np.arange(len(table))
        left = slice(0, pc.sum(pc.equal(table["block"], table["left"])).as_py())
        self._join(
            left, left if left.stop == len(table) else slice(left.stop, len(table))
        )

    def result(self) -> pa.Table:
        table = pa.table(
            {"node": self.nodes, "links": self.links, "root": self.nodes[self.roots]}
        )
        return table.filter(self.links > 0)

    def _join(self, left: slice, right: slice) -> None:
        """Join two row intervals recursively. ``left`` must equal ``right`` or precede it without overlapping."""
        if self.spaces[left.stop - 1] < self.spaces[right.start]:
            return
        left_proj = self.places[left]
        right_proj = self.places[right]
        gaps = np.maximum(
            left_proj.min(axis=0) - right_proj.max(axis=0),
            right_proj.min(axis=0) - left_proj.max(axis=0),
        )
        if np.linalg.norm(gaps.clip(min=0)) > self.radius:
            return
        if max(len(left_proj), len(right_proj)) <= _LEAF_ROWS:
            return self._compare(left, right)
        for left_child in _split_interval(left):
            for right_child in _split_interval(right):
                if left_child.start <= right_child.start:
                    self._join(left_child, right_child)

    def _compare(self, left: slice, right: slice) -> None:
        is_match = self.vectors[left] @ self.vectors[right].T >= self.threshold
        is_match &= self.spaces[left, None] == self.spaces[right]
        left_idx, right_idx = np.nonzero(
            np.triu(is_match, 1) if left == right else is_match
        )
        edges = np.stack([left_idx + left.start, right_idx + right.start])
        np.add.at(self.links, edges.ravel(), self.counts[edges[::-1]].ravel())
        while edges.size:
            edges = self.roots[edges]
            edges = edges[:, edges[0] != edges[1]]
            np.minimum.at(self.roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
