"""Input handling helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.numeric import is_binary
from payrisk.operators.columns import with_pushdown_barrier
from payrisk.operators.joins import unique_column_name

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def deduplicate_by_id(df: DataFrame, key: str = "doc_id", *order_by: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_by`` values (default ``text``) per id.

    The duplicate check reads only the id column, so full rows are not shuffled when ids are already unique.
    """
    valid_df = df.filter(F.isnotnull(key))
    if valid_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return valid_df
    rank_col = unique_column_name(df, "place")
    window = Window.partitionBy(key).orderBy(*map(F.desc, order_by or ["text"]))
    return (
        valid_df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def binary_labels(labels: DataFrame, name: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labelled 0 or 1 in column ``name``, excluding conflicts."""
    means = (
        labels.filter(is_binary(name) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.avg(name).alias("label"))
    )
    return means.filter(is_binary("label")).withColumn(
        "label", F.col("label").cast("int")
    )


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing any with the same name. The struct is evaluated once."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, with_pushdown_barrier(struct))
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or modifies text, and return exactly the columns of ``docs``.

    Columns other than ``doc_id`` and ``text`` are temporarily renamed so the transform cannot overwrite them.
    """
    aliases = [
        name if name in ("doc_id", "text") else f"_column{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
