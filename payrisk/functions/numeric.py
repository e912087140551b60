"""Numeric expressions that treat NaN and infinite values as missing and guard against division by zero.

Frequently used expressions are built from SQL strings, which takes one JVM call instead of one per operator.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions.literals import number_sql


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < float("inf")


def finite_sql(name: str) -> str:
    # x - x is 0 for finite x and NaN otherwise. Adding it also normalizes -0.0 to 0.0.
    value = f"double({quoted(name)})"
    return f"nanvl({value} + ({value} - {value}), NULL)"


def finite(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return F.expr(finite_sql(name))


def is_binary(label_col: str) -> Column:
    """Check that a label is 0 or 1."""
    return F.expr(f"{quoted(label_col)} IN (0, 1)")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Return the aggregate sum of a double column, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def sum_columns(columns: Iterable[Column], start: float = 0) -> Column:
    return reduce(operator.add, columns, F.lit(start))


def bin_number(value_sql: str, upper_edges: Iterable[float]) -> Column:
    """Return a value's right-closed bin number: 1 plus the number of edges below it. Nulls are preserved."""
    edge_terms = "".join(
        f" + int({value_sql} > {number_sql(edge)})" for edge in upper_edges
    )
    return F.expr(f"CASE WHEN {value_sql} IS NOT NULL THEN 1{edge_terms} END")


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))
