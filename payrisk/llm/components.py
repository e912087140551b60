"""Union-find over an edge list, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.joins import lookup
from payrisk.runtime import Materializer


def connected_components(
    edges: DataFrame, materialize: Materializer, initial: DataFrame | None = None
) -> DataFrame:
    """Compute connected components of ``edges`` (``left``, ``right``), optionally extending an ``initial`` result.

    Returns ``node`` and ``component``, the smallest node reachable from it. Root nodes are omitted. Each iteration
    attaches every root to its smallest neighbour and compresses paths by pointer jumping, so the number of iterations
    is logarithmic in the component size, regardless of its diameter.
    """
    roots = initial
    active_edges = materialize(_contract_edges(edges, initial))
    while not active_edges.isEmpty():
        parents = active_edges.groupBy(F.col("right").alias("node")).agg(
            F.min("left").alias("component")
        )
        parents = _compress_paths(materialize(parents), materialize)
        roots = (
            parents
            if roots is None
            else materialize(
                with_component(roots, parents, "component").unionByName(parents)
            )
        )
        active_edges = materialize(_contract_edges(active_edges, parents))
    return active_edges.toDF("node", "component") if roots is None else roots


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str = "component"
) -> DataFrame:
    """Set ``output_col`` to the component id of ``node_col``, defaulting to the node itself."""
    joined = lookup(
        df,
        components.select(
            F.col("node").alias(node_col), F.col("component").alias("_root")
        ),
        node_col,
    )
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def _contract_edges(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Return the distinct edges between different components, with the smaller root in ``left``."""
    if roots is not None:
        edges = with_component(
            with_component(edges, roots, "left", "left"), roots, "right", "right"
        )
    ordered = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return ordered.filter(F.col("left") != F.col("right")).distinct()


def _compress_paths(parents: DataFrame, materialize: Materializer) -> DataFrame:
    """Apply pointer jumping until every node in the forest points directly to its root."""
    while True:
        grandparents = with_component(parents, parents, "component", "above")
        if grandparents.filter(F.col("above") != F.col("component")).isEmpty():
            return parents
        parents = materialize(
            grandparents.select("node", F.col("above").alias("component"))
        )
