"""Generate candidate pairs from buckets of potentially similar nodes without a full self-join per bucket.

Only edges between different components affect the result. Members are first paired with their bucket's leader, which
connects a near-duplicate cluster in linear time. Members outside the bucket's largest component are then paired with
those of its other components. This matches an all-pairs comparison, and no task has to hold a whole bucket.

Entries have the columns ``bucket``, ``node`` and ``rank``; extra columns are passed through for the caller's filters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.components import with_component
from payrisk.operators.joins import lookup
from payrisk.runtime import Materializer

TILE_MEMBERS = 1024

# Strategy for joining a per-bucket table to the entries: ``lookup``, or ``salted_lookup`` if it is always large.
Join = Callable[..., DataFrame]


def drop_singleton_buckets(
    entries: DataFrame,
    materialize: Materializer,
    join: Join = lookup,
    keep: Column | None = None,
    **aggs: Column,
) -> DataFrame:
    """Drop entries in single-entry buckets. ``keep`` is an optional extra filter that can reference ``aggs``."""
    agg_exprs = (expr.alias(name) for name, expr in aggs.items())
    stats = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("count"), *agg_exprs)
        .filter(F.col("count") > 1)
    )
    matched = join(entries, stats, "bucket", key_counts=stats).filter(
        F.isnotnull("count")
    )
    return materialize(
        (matched if keep is None else matched.filter(keep)).select(*entries.columns)
    )


def leader_pairs(
    members: DataFrame, materialize: Materializer, join: Join = lookup
) -> DataFrame:
    """Pair each bucket's highest-ranked member (struct ``left``) with every other member (struct ``right``)."""
    member = _member_struct(members)
    leaders = materialize(
        members.groupBy("bucket").agg(
            F.max(member).alias("left"), F.count("*").alias("count")
        )
    )
    pairs = join(
        members.select("bucket", "node", member.alias("right")),
        leaders,
        "bucket",
        key_counts=leaders,
    )
    return pairs.filter(F.col("left.node") != F.col("right.node")).select(
        "left", "right"
    )


def multi_component_members(
    members: DataFrame,
    components: DataFrame,
    materialize: Materializer,
    join: Join = lookup,
) -> DataFrame:
    """Return the members of buckets that span multiple components, as input for ``cross_component_pairs``."""
    labelled = with_component(members, components, "node")
    stats = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("main"),
            (F.sum("count") - F.max("count")).alias("strays"),
            F.sum("count").alias("count"),
        )
    )
    stats = materialize(stats.filter(F.col("strays") > 0))
    return materialize(
        join(labelled, stats, "bucket", key_counts=stats).filter(F.isnotnull("count"))
    )


def cross_component_pairs(members: DataFrame) -> DataFrame:
    """Pair members of the same bucket that are in different components, as structs ``left`` and ``right``.

    Large buckets are split into tiles of about ``TILE_MEMBERS`` members per side. A filter on the result is pushed
    down into the join, so rejected pairs are never emitted.
    """
    member = _member_struct(members.drop("strays", "count"))

    def assign_tiles(
        df: DataFrame, side: str, size_col: str, other_size_col: str
    ) -> DataFrame:
        tile = F.pmod(F.xxhash64("node"), F.ceil(F.col(size_col) / TILE_MEMBERS))
        other_tiles = F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(other_size_col) / TILE_MEMBERS) - 1)
        )
        return df.select(
            "bucket",
            tile.alias(size_col),
            other_tiles.alias(other_size_col),
            member.alias(side),
        )

    non_main_members = assign_tiles(
        members.filter(F.col("component") != F.col("main")), "left", "strays", "count"
    )
    pairs = non_main_members.join(
        assign_tiles(members, "right", "count", "strays"), ["bucket", "strays", "count"]
    )
    left = F.col("left.component")
    right = F.col("right.component")
    return pairs.filter((right == F.col("right.main")) | (left < right)).select(
        "left", "right"
    )


def _member_struct(members: DataFrame) -> Column:
    return F.struct(
        "rank",
        "node",
        *(name for name in members.columns if name not in ("bucket", "rank", "node")),
    )
