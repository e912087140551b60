"""Parse and validate raw CSV exports, given as rows of ``file_name``, ``line_no`` and ``line_text``.

Each file has its own header on line 1, so columns are resolved by name per file. Headers are joined to the lines
instead of reading whole files, so one large file is parallelized across tasks just like many small ones.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.csv_fields import (
    is_short_integer,
    null_if_marker,
    parse_field,
    split_fields,
)
from payrisk.functions.literals import array_literal
from payrisk.operators.columns import with_pushdown_barrier
from payrisk.operators.joins import lookup
from payrisk.runtime import materialize, repartition_small_input
from payrisk.schema import (
    EXTRAS_COLUMN,
    HEADER_NAMES,
    PAYMENT_COLUMNS,
    REQUIRED_COLUMNS,
)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``header_text`` and the parsed column ``names`` for each file that has a first line.

    ``names`` is null if the header is empty or has an unclosed quote.
    """
    headers = (
        lines.filter(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.min("line_text").alias("header_text"))
    )
    header_text = F.col("header_text")
    return materialize(
        headers.withColumn(
            "names", F.when(header_text != "", split_fields(header_text))
        )
    )


def _is_data_line() -> Column:
    return (F.col("line_text") != "") & ~F.col("line_text").eqNullSafe(
        F.col("header_text")
    )


def _has_required_columns(names: Column) -> Column:
    required = array_literal(
        (HEADER_NAMES[name] for name in REQUIRED_COLUMNS), "string"
    )
    return F.array_size(F.array_except(required, names)).eqNullSafe(0)


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each data line to its file's row in ``headers`` and split it into ``fields``."""
    data_lines = lookup(repartition_small_input(lines), headers, "file_name").filter(
        _is_data_line()
    )
    return data_lines.withColumn(
        "fields", with_pushdown_barrier(split_fields(F.col("line_text")))
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Report each file's missing and unknown columns, whether it can be loaded, and its data line count."""
    headers = _parse_headers(lines)
    expected = array_literal(HEADER_NAMES.values(), "string")
    names = F.coalesce("names", array_literal([], "string"))
    return (
        lookup(lines, headers.drop("names"), "file_name")
        .groupBy("file_name")
        .agg(F.count_if(_is_data_line()).alias("data_lines"))
        .join(headers, "file_name", "left")
        .select(
            "file_name",
            F.size(names).alias("column_count"),
            F.sort_array(F.array_except(expected, names)).alias("missing_columns"),
            F.sort_array(F.array_except(names, expected)).alias("unknown_columns"),
            _has_required_columns(names).alias("is_usable"),
            "data_lines",
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count the null, integer, decimal and text values for each header name and infer its data type."""
    headers = _parse_headers(lines)
    field = F.col("field")
    field_type = (
        F.when(null_if_marker(field).isNull(), "null")
        .when(is_short_integer(field), "integer")
        .when(parse_field(field, "double").isNotNull(), "decimal")
        .otherwise("text")
    )
    deduplicated_names = F.transform(
        "names", lambda name, i: F.when(F.array_position("names", name) == i + 1, name)
    )
    fields = (
        _parse_records(
            lines, materialize(headers.withColumn("names", deduplicated_names))
        )
        .filter(F.array_size("fields") <= F.array_size("names"))
        .select(F.inline(F.arrays_zip("names", "fields")).alias("header_name", "field"))
        .filter(F.isnotnull("header_name"))
        .select("header_name", field_type.alias("kind"))
    )
    counts = [
        F.count_if(F.col("kind") == k).alias(f"{k}_count")
        for k in ("null", "integer", "decimal", "text")
    ]
    only_integers = (F.col("integer_count") > 0) & (F.col("decimal_count") == 0)
    inferred_type = (
        F.when(F.col("text_count") > 0, "string")
        .when(only_integers, "bigint")
        .otherwise("double")
    )
    return (
        fields.unionByName(
            headers.select(F.explode("names").alias("header_name")),
            allowMissingColumns=True,
        )
        .groupBy("header_name")
        .agg(*counts)
        .withColumn("inferred_type", inferred_type)
    )


def parse_payments(lines: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and, if that is ``ok``, the typed payment columns and ``extras``.

    The other statuses are, in order of precedence, ``missing_column`` (the header lacks a required column),
    ``malformed`` (an unclosed quote or too many fields) and ``bad_number``.
    """
    extra_names = F.sort_array(
        F.array_except("names", array_literal([*HEADER_NAMES.values(), ""], "string"))
    )
    layouts = _parse_headers(lines).select(
        "file_name",
        "header_text",
        extra_names.alias("extra_names"),
        F.transform(
            extra_names, lambda name: F.array_position("names", name).cast("int") - 1
        ).alias("extra_places"),
        F.when(_has_required_columns(F.col("names")), F.array_size("names")).alias(
            "width"
        ),
        *(
            (F.array_position("names", c.header).cast("int") - 1).alias(c.name)
            for c in PAYMENT_COLUMNS
        ),
    )
    raw_cols = {
        column.name: null_if_marker(F.get("fields", column.name))
        for column in PAYMENT_COLUMNS
    }
    typed_cols = {
        f"typed_{c.name}": parse_field(F.col(c.name), c.data_type)
        for c in PAYMENT_COLUMNS
    }
    numeric_cols = [
        column.name for column in PAYMENT_COLUMNS if column.data_type != "string"
    ]
    status = (
        F.when(F.isnull("width"), "missing_column")
        .when(
            F.isnull("fields") | (F.array_size("fields") > F.col("width")), "malformed"
        )
        .when(
            reduce(
                operator.or_,
                (F.isnotnull(n) & F.isnull(f"typed_{n}") for n in numeric_cols),
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    parsed_df = (
        _parse_records(lines, layouts).withColumns(raw_cols).withColumns(typed_cols)
    )
    values = (
        F.when(F.col("status") == "ok", F.col(f"typed_{name}")).alias(name)
        for name in raw_cols
    )
    extra_values = F.transform(
        "extra_places", lambda index: null_if_marker(F.get("fields", index))
    )
    extras = F.when(
        F.col("status") == "ok", F.map_from_arrays("extra_names", extra_values)
    ).alias(EXTRAS_COLUMN)
    return parsed_df.withColumn("status", with_pushdown_barrier(status)).select(
        "file_name", "line_no", "status", *values, extras, "line_text"
    )
