"""Read raw payments from any supported source format into a common schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.csv_fields import null_if_marker
from payrisk.functions.literals import array_literal
from payrisk.functions.numeric import quoted
from payrisk.operators.ordering import with_rank
from payrisk.runtime import collect_bounded, store_rows
from payrisk.schema import (
    EXTRAS_COLUMN,
    HEADER_NAMES,
    PAYMENT_COLUMNS,
    REQUIRED_COLUMNS,
    PaymentColumn,
    require_columns,
)
from payrisk.sources.batch_table import BatchTable
from payrisk.sources.csv_files import (
    is_parquet,
    read_csv_as_strings,
    read_header,
    with_source_position,
)
from payrisk.sources.files import FilePath

MAX_EXTRA_COLUMNS = 1_000
_KNOWN_COLUMN_NAMES = {"row_key", *HEADER_NAMES, *HEADER_NAMES.values()}
_INGEST_LINEAGE_COLUMNS = ["delivery", "file_name", "line_no"]
_REQUIRED_HEADERS = [HEADER_NAMES[name] for name in REQUIRED_COLUMNS]


def read_raw_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read ``row_key`` and the payment columns from CSV with a header, Parquet, or an ingested or merged table.

    Columns are matched by schema name or header name, in any order. A missing time, customer or amount column
    raises an error; other missing columns are filled with nulls. Extra columns are kept as strings in the
    ``extras`` map. If the source has no ``row_key``, rows are numbered in source order.
    """
    FilePath(spark, path).require("raw payment data")
    if BatchTable.exists(spark, path):
        raw = BatchTable(spark, path).read()
        order_by = (
            _INGEST_LINEAGE_COLUMNS
            if "line_no" in raw.columns
            else [F.desc("source_table"), "source_key"]
        )
        raw = store_rows(with_rank(raw, order_by, "row_key")).drop(
            *_INGEST_LINEAGE_COLUMNS, "source_table", "source_key"
        )
        names = raw.columns
    elif is_parquet(spark, path):
        raw = spark.read.parquet(path)
        raw = raw if "row_key" in raw.columns else with_source_position(raw, "row_key")
        names = raw.columns
    else:
        names = read_header(spark, path)
        _require_payment_columns(names, path)
        # Jobs scan a few columns repeatedly, so parse the CSV once and materialize it. Row numbering also does this.
        if "row_key" in names:
            raw = store_rows(read_csv_as_strings(spark, path, names))
        else:
            raw, names = read_csv_as_strings(spark, path, names, numbered=True), [
                "row_key",
                *names,
            ]
    _require_payment_columns(names, path)

    # For duplicate column names, use the first occurrence.
    source_fields = dict(reversed(list(zip(names, raw.dtypes))))
    columns = [F.col(source_fields["row_key"][0]).cast("bigint").alias("row_key")]
    columns += [
        _cast_payment_column(
            column, source_fields.get(column.name) or source_fields.get(column.header)
        )
        for column in PAYMENT_COLUMNS
    ]
    extra_columns = {
        name: F.col(quoted(source_fields[name][0]))
        for name in sorted(set(names) - _KNOWN_COLUMN_NAMES)
        if name
    }
    if dict(raw.dtypes).get(EXTRAS_COLUMN) == "map<string,string>":
        columns.append(EXTRAS_COLUMN)
    elif extra_columns:
        extra_values = F.array(
            *(value.cast("string") for value in extra_columns.values())
        )
        columns.append(
            F.map_from_arrays(
                array_literal(extra_columns, "string"), extra_values
            ).alias(EXTRAS_COLUMN)
        )
    return raw.select(*columns)


def get_extra_column_names(payments: DataFrame) -> list[str]:
    """Return the distinct extra column names across all payments, sorted by code point."""
    if EXTRAS_COLUMN not in payments.columns:
        return []
    names = payments.select(F.explode(F.map_keys(EXTRAS_COLUMN))).distinct()
    return sorted(
        name for name, in collect_bounded(names, MAX_EXTRA_COLUMNS, "extra columns")
    )


def _require_payment_columns(names: list[str], path: str) -> None:
    require_columns(
        (HEADER_NAMES.get(name, name) for name in names), _REQUIRED_HEADERS, path
    )


def _cast_payment_column(
    column: PaymentColumn, source_field: tuple[str, str] | None
) -> Column:
    """Cast a ``(name, type)`` source field to its declared type, or null if absent. Invalid numeric strings raise."""
    value = F.col(source_field[0]) if source_field else F.lit(None)
    if source_field and source_field[1] == "string" and column.data_type != "string":
        text = null_if_marker(value)
        number = text.try_cast("double")
        cast_error = F.raise_error(
            F.concat(
                F.lit(f"{column.header} is not a valid {column.data_type}: "), text
            )
        )
        value = F.when(number == number.try_cast(column.data_type), number).when(
            text.isNotNull(), cast_error
        )
    return value.cast(column.data_type).alias(column.name)
