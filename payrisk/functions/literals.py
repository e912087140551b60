"""Helpers for embedding fitted parameters as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build a typed array literal from a JSON string that Spark constant-folds, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def number_sql(number: float) -> str:
    """Format a number as a SQL bigint or double without losing precision."""
    return (
        f"({number}L)" if isinstance(number, int) else f"double('{json.dumps(number)}')"
    )
