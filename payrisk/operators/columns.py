"""Helpers for selecting, cleaning and reshaping columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numeric import finite, is_binary
from payrisk.schema import IDENTIFIER_COLUMNS, REQUIRED_COLUMNS, require_columns


def drop_identifiers(payments: DataFrame) -> DataFrame:
    """Validate that the required columns are present, then drop the identifier columns not used as features."""
    require_columns(payments.columns, REQUIRED_COLUMNS, "the payments")
    return payments.drop(*IDENTIFIER_COLUMNS)


def null_unless_trainable(feature: str, label: str) -> Column:
    """Return the feature value if it is finite and the label is 0 or 1, otherwise null."""
    return F.when(is_binary(label), finite(feature))


def stack_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns to one row per finite ``value``, so that a single job can process them all."""
    cleaned_df = df.select(*keep, *(finite(column).alias(column) for column in columns))
    return cleaned_df.unpivot(list(keep), list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute an expensive column.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot push a filter
    below a generator, so the value is wrapped in a single-element array and exploded.
    """
    return F.explode_outer(F.array(value))
