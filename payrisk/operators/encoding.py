"""One-hot encoding of categorical columns, using a vocabulary fixed at fit time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.literals import array_literal
from payrisk.functions.numeric import sum_columns
from payrisk.operators.joins import lookup
from payrisk.operators.ordering import with_rank
from payrisk.operators.stage import Stage
from payrisk.runtime import collect_bounded, materialize
from payrisk.schema import CATEGORY_COLUMNS, HEADER_NAMES

MISSING_CATEGORY = "missing"
MAX_CATEGORIES = 100_000


def category(column: str) -> Column:
    """Return a categorical column with nulls replaced by ``missing``."""
    return F.coalesce(F.col(column), F.lit(MISSING_CATEGORY))


@dataclass(eq=False)
class CategoryFiller(Transformer, Stage):
    """Replaces null categories with ``missing``."""

    columns: Sequence[str] = CATEGORY_COLUMNS

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({name: category(name) for name in self.columns})


def stack_categories(
    df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Fill null categories and unpivot the given columns into ``column_name`` and ``category``."""
    return (
        CategoryFiller(columns)
        .transform(df)
        .unpivot(list(keep), list(columns), "column_name", "category")
    )


def vocabulary(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Return each category with its row count, indicator number and indicator name."""
    position = F.array_position(
        array_literal(columns, "string"), F.col("column_name")
    ).cast("int")
    prefix = F.element_at(
        array_literal((HEADER_NAMES.get(c, c) for c in columns), "string"), position
    )
    counts = stack_categories(df, columns).groupBy("column_name", "category").count()
    return with_rank(counts, [position, "category"], "indicator_no").select(
        "column_name",
        "category",
        F.col("indicator_no").cast("int"),
        F.concat_ws("_", prefix, "category").alias("indicator_name"),
        F.col("count").alias("row_count"),
    )


def unseen_categories(
    history: DataFrame, feed: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return categories in ``feed`` but not ``history``, with row and customer counts and the first received time."""
    pair = F.struct("column_name", "category").alias("pair")
    unseen = stack_categories(feed, columns).select(pair).distinct()
    unseen = materialize(
        unseen.join(
            stack_categories(history, columns).select(pair).distinct(),
            "pair",
            "left_anti",
        )
    )
    feed_categories = stack_categories(
        feed, columns, keep=["customer_id", "received_at"]
    ).select("*", pair)
    return (
        lookup(feed_categories, unseen.withColumn("is_unseen", F.lit(True)), "pair")
        .filter("is_unseen")
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.min("received_at").alias("first_received_at"),
        )
    )


@dataclass(eq=False)
class IndicatorEncoder(Estimator, Stage):
    """Fits a one-hot encoding with categories in code point order within each column. No category is dropped.

    Every row stores the full dense array, so fitting fails above ``max_indicators``. A column with such high
    cardinality is an identifier rather than a category.
    """

    columns: Sequence[str] = CATEGORY_COLUMNS
    max_indicators: int = MAX_CATEGORIES

    def _fit(self, dataset: DataFrame) -> IndicatorModel:
        distinct_df = stack_categories(dataset, self.columns).distinct()
        categories = {name: [] for name in self.columns}
        for name, value in sorted(
            collect_bounded(distinct_df, self.max_indicators, "categories to encode")
        ):
            categories[name].append(value)
        return IndicatorModel(categories)


@dataclass(eq=False)
class IndicatorModel(Model, Stage):
    """Adds the one-hot ``indicators`` array and ``unseen_count``, the number of columns with an unseen category."""

    categories: dict[str, list[str]]

    @property
    def indicator_names(self) -> list[str]:
        return [
            f"{HEADER_NAMES.get(c, c)}_{value}"
            for c, values in self.categories.items()
            for value in values
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = [
            (array_literal(values, "string"), category(name))
            for name, values in self.categories.items()
        ]
        indicators = F.concat(*(_one_hot(vocab, value) for vocab, value in inputs))
        unseen_count = sum_columns(
            (~F.array_contains(vocab, value)).cast("int") for vocab, value in inputs
        )
        return dataset.withColumns(
            {"indicators": indicators, "unseen_count": unseen_count}
        )


def _one_hot(vocab: Column, value: Column) -> Column:
    return F.transform(vocab, lambda candidate: (candidate == value).cast("double"))
