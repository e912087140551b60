"""Training examples: rows with a ``features`` array, with feature names stored in the column metadata."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.literals import array_literal
from payrisk.functions.numeric import sum_columns, is_binary, sum_or_zero
from payrisk.operators.binning import DEFAULT_BINS, value_edges
from payrisk.operators.splits import RISK_LABEL
from payrisk.operators.stage import Stage
from payrisk.operators.woe import class_counts, with_woe
from payrisk.runtime import create_local_df, repartition_small_input
from payrisk.schema import BASELINE_FEATURES

MIN_USEFUL_IV = 0.02
_VALUES_PER_PARTITION = 8_000_000


def named_features(values: Column, names: Sequence[str]) -> Column:
    """Alias an array of doubles as ``features`` and store the feature names in its metadata."""
    return values.alias("features", metadata={"names": list(names)})


def assemble_features(available: Mapping[str, Column], names: Sequence[str]) -> Column:
    """Build the ``features`` column in the order of ``names``, using 0 for features missing from ``available``."""
    values = (
        available[name].cast("double") if name in available else F.lit(0.0)
        for name in names
    )
    return named_features(
        F.array(*values) if names else array_literal([], "double"), names
    )


def feature_names(
    examples: DataFrame, default: Sequence[str] = BASELINE_FEATURES
) -> list[str]:
    """Return the feature names from the ``features`` column metadata, falling back to ``default``."""
    return list(examples.schema["features"].metadata.get("names", default))


def all_finite(values: Column) -> Column:
    # array_contains returns null rather than false when there is no match and the array has a null element.
    checks = [
        ~F.array_contains(values, F.lit(float(non_finite)))
        for non_finite in ("nan", "inf", "-inf")
    ]
    return F.coalesce(checks[0] & checks[1] & checks[2], F.lit(False))


def filter_valid_examples(
    examples: DataFrame,
    default_names: Sequence[str] = BASELINE_FEATURES,
    label: str = RISK_LABEL,
) -> DataFrame:
    """Keep rows that are valid for training: one finite value per feature name and a label of 0 or 1."""
    names = feature_names(examples, default_names)
    features = F.col("features")
    valid_df = examples.filter(
        is_binary(label) & (F.array_size(features) == len(names)) & all_finite(features)
    )
    return valid_df.withMetadata("features", {"names": names})


def repartition_examples(
    examples: DataFrame,
    columns: Sequence[Column | str] = ("*",),
    key: str = "example_id",
) -> DataFrame:
    """Select ``columns`` and repartition like ``repartition_small_input``, limiting partition size for caching or storage.

    Spark splits files by on-disk size, and Parquet compresses indicator features about 20x, so this counts the
    feature values and repartitions if needed. CSV skips the check because its on-disk and in-memory sizes are similar.
    """
    files = examples._jdf.inputFiles()
    if len(files) and not files[0].endswith(".csv"):
        partition_sizes = examples.groupBy(F.spark_partition_id()).agg(
            F.sum(F.array_size("features")).alias("size")
        )
        max_size, total_size = partition_sizes.agg(F.max("size"), F.sum("size")).first()
        if max_size and max_size > _VALUES_PER_PARTITION:
            parallelism = examples.sparkSession.sparkContext.defaultParallelism
            n_partitions = parallelism * math.ceil(
                total_size / _VALUES_PER_PARTITION / parallelism
            )
            # Without a key, Spark uses round-robin partitioning, which sorts the rows before shuffling.
            return examples.repartition(
                n_partitions, *([key] if key in examples.columns else [])
            ).select(*columns)
    return repartition_small_input(examples.select(*columns))


@dataclass(eq=False)
class FeatureAssembler(Transformer, Stage):
    """Adds ``features`` from a mapping of feature names to SQL expressions."""

    expressions: Mapping[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = {
            name: F.expr(expression) for name, expression in self.expressions.items()
        }
        return dataset.select("*", assemble_features(values, list(values)))


def slot_correlations(examples: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations without shuffling rows; null if either feature is constant."""
    width = len(feature_names(examples))
    matrix = np.full((width, width), np.nan)
    summary = Summarizer.metrics("mean", "min", "max").summary(
        array_to_vector("features")
    )
    # Grouping by a constant returns no rows for empty input, whereas a global summary would fail.
    stats = (
        examples.groupBy(F.lit(True))
        .agg(summary.alias("summary"))
        .select("summary.*")
        .first()
    )
    if stats and (ranges := stats["max"].toArray() - stats["min"].toArray()).any():
        # MLlib does not centre sparse rows, which would lose precision for a feature such as the year.
        mean = array_literal(stats["mean"].toArray().tolist(), "double")
        scale = array_literal(
            (
                1 / value_range if value_range else 0.0
                for value_range in ranges.tolist()
            ),
            "double",
        )
        centred = array_to_vector(
            F.transform(
                "features", lambda value, slot: (value - mean[slot]) * scale[slot]
            )
        )
        matrix = (
            Correlation.corr(examples.select(centred.alias("centred")), "centred")
            .first()[0]
            .toArray()
            .clip(-1, 1)
        )
    rows = [
        (a + 1, b + 1, None if np.isnan(matrix[a, b]) else matrix[a, b])
        for a, b in combinations(range(width), 2)
    ]
    return create_local_df(
        examples.sparkSession, rows, "slot_a int, slot_b int, correlation double"
    )


def rank_by_information_value(
    examples: DataFrame,
    label: str = RISK_LABEL,
    min_iv: float = MIN_USEFUL_IV,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Rank features by information value (IV) over value bins and flag those with an IV of at least ``min_iv``."""
    width = len(feature_names(examples))
    exploded_df = examples.select(
        label, F.posexplode("features").alias("position", "value")
    )
    edges_by_position = value_edges(examples, F.col("features"), bins)
    padded_edges = [
        edges_by_position.get(position, []) + [float("inf")] * bins
        for position in range(width)
    ]
    edges = [
        F.get(array_literal((row[i] for row in padded_edges), "double"), "position")
        for i in range(bins - 1)
    ]
    bin_no = sum_columns((F.col("value") > edge).cast("int") for edge in edges)
    counts = exploded_df.groupBy("position", bin_no.alias("bin")).agg(
        *class_counts(label)
    )
    iv_df = (
        create_local_df(
            examples.sparkSession,
            [(position,) for position in range(width)],
            "position int",
        )
        .unionByName(with_woe(counts, "position"), allowMissingColumns=True)
        .groupBy((F.col("position") + 1).alias("slot"))
        .agg(sum_or_zero("iv_term").alias("iv"))
    )
    ranking = F.sort_array(F.collect_list(F.struct(-F.round("iv", 9), "slot", "iv")))
    return (
        iv_df.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("place", "feature"))
        .select("feature.slot", "feature.iv", (F.col("place") + 1).alias("iv_rank"))
        .withColumn("is_selected", F.col("iv") >= min_iv)
    )
