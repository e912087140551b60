"""Train/test splits, cross-validation folds and class weights that are independent of partitioning and row order."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numeric import bin_number, is_binary, quoted
from payrisk.operators.selection import select_ranks
from payrisk.runtime import cached

RISK_LABEL = "is_high_risk"
DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.2
DEFAULT_FOLDS = 10
_HASH_BITS_PER_PASS = 12
_MAX_COLLECTED_KEYS = 100_000


def _build_sample_predicate(
    keys: DataFrame, key: str, test_share: float, seed: int
) -> Column:
    """Build a predicate that selects the ``ceil(test_share * n)`` of n distinct keys with the lowest seeded hashes.

    Hashes are uniformly distributed, so counting by hash prefix narrows the search for the cutoff about 4,000-fold
    per pass, with no distributed sort and minimal shuffle.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    key_hash = F.xxhash64(F.lit(seed), key)
    remaining = None
    for shift in range(64 - _HASH_BITS_PER_PASS, 0, -_HASH_BITS_PER_PASS):
        buckets = sorted(keys.groupBy(F.shiftright(key_hash, shift)).count().collect())
        if not buckets:
            return F.lit(False)
        if remaining is None:
            remaining = math.ceil(
                Fraction(str(test_share)) * sum(size for _, size in buckets)
            )
        for hash_prefix, size in buckets:
            if remaining <= size:
                break
            remaining -= size
        keys = keys.filter(F.shiftright(key_hash, shift) == hash_prefix)
        if size <= _MAX_COLLECTED_KEYS:
            break
    cutoff_hash, cutoff_key = sorted(keys.select(key_hash, key).collect())[
        remaining - 1
    ]
    return F.col(key).isNotNull() & (
        (key_hash < cutoff_hash)
        | ((key_hash == cutoff_hash) & (F.col(key) <= cutoff_key))
    )


def with_test_rows(
    df: DataFrame,
    key: str = "example_id",
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test``, true for a random sample of exactly ``ceil(test_share * n)`` rows. ``key`` must be unique."""
    return df.withColumn(
        "is_test", _build_sample_predicate(df.select(key), key, test_share, seed)
    )


def with_test_groups(
    df: DataFrame,
    group_col: str = "customer_id",
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test``, true for all rows of ``ceil(test_share * n_groups)`` groups and false if the group is null."""
    with cached(
        df.select(group_col).filter(F.col(group_col).isNotNull()).distinct()
    ) as group_keys:
        return df.withColumn(
            "is_test", _build_sample_predicate(group_keys, group_col, test_share, seed)
        )


def with_stratified_folds(
    df: DataFrame,
    key: str = "example_id",
    label: str = RISK_LABEL,
    folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Return the labelled rows with a 0-based ``fold``, using stratified k-fold in key order without shuffling.

    Labels are ordered by class, starting with the first row's class, and allocated to the folds round-robin.
    This sets each fold's row count per class. Each class's rows are then assigned in contiguous blocks by key.
    """
    labelled_df = df.filter(is_binary(label))

    def get_fold_end_ranks(class_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        """Return each class's last rank in every fold except the final one, skipping leading folds without it."""
        end_ranks = {}
        for class_label, size in class_sizes.items():
            offset = 0 if class_label == first_class else class_sizes[first_class]
            fold_sizes = (
                len(range((fold - offset) % folds, size, folds))
                for fold in range(folds - 1)
            )
            end_ranks[class_label] = [end for end in accumulate(fold_sizes) if end]
        return end_ranks

    keys_by_class = F.array(
        *(F.when(F.col(label) == class_label, F.col(key)) for class_label in (0, 1))
    )
    # Cache only the key and label so that finding the fold boundaries does not re-read the features on every pass.
    with cached(labelled_df.select(key, label)) as keys:
        first_class = keys.agg(F.min_by(label, key)).first()[0]
        boundaries = select_ranks(keys, keys_by_class, get_fold_end_ranks)
    fold = F.lit(None).cast("int")
    for class_label, (_, boundary_rows) in boundaries.items():
        first_fold = folds - 1 - len(boundary_rows)
        fold_offset = bin_number(quoted(key), [row.value for row in boundary_rows]) - 1
        fold = F.when(F.col(label) == class_label, first_fold + fold_offset).otherwise(
            fold
        )
    return labelled_df.withColumn("fold", fold)


def balanced_weights(class_sizes: Mapping[int, float]) -> dict[int, float]:
    """Compute the per-row weight of each non-empty class so that all classes have the same total weight."""
    nonzero_sizes = {label: size for label, size in class_sizes.items() if size}
    return {
        label: sum(nonzero_sizes.values()) / (len(nonzero_sizes) * size)
        for label, size in nonzero_sizes.items()
    }


def with_balanced_weights(df: DataFrame, label: str = RISK_LABEL) -> DataFrame:
    """Return the labelled rows with a balanced class ``weight``: ``n_rows / (n_classes * class_size)``."""
    labelled_df = df.filter(is_binary(label))
    weights = balanced_weights(dict(labelled_df.groupBy(label).count().collect()))
    weight = F.when(F.col(label) == 1, weights.get(1, 0.0)).otherwise(
        weights.get(0, 0.0)
    )
    return labelled_df.withColumn("weight", weight)
