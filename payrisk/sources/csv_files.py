"""CSV readers and writers: lossless round trips, source row numbering and line-level reads of export files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.csv_fields import has_unclosed_quote, split_fields
from payrisk.functions.literals import array_literal
from payrisk.operators.columns import with_pushdown_barrier
from payrisk.operators.joins import lookup
from payrisk.operators.ordering import with_rank, with_running_totals
from payrisk.runtime import materialize, store_rows
from payrisk.sources.files import FilePath
from payrisk.sources.tables import SCHEMAS

# RFC 4180 quoting with no whitespace trimming. The parser uses NUL for charToEscapeQuoteEscaping unless it is set.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit the file size, since files read in multiLine mode cannot be split across tasks.
_RECORDS_PER_FILE = 200_000


def is_parquet(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or FilePath(
        spark, path
    ).first_file_name().endswith(".parquet")


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a directory of CSV files with headers. Empty strings and nulls are written identically.

    If ``replace`` is set, overwrite the CSV output of a previous run. A path containing anything else is rejected.
    """
    target = FilePath(df.sparkSession, path)
    if target.exists() and not (
        target.is_folder() and target.count("[!_.]*") == target.count("part-*.csv")
    ):
        raise FileExistsError(
            f"{path} holds something other than the output of an earlier run"
        )
    writer = df.write.mode("overwrite" if replace else "errorifexists").option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    )
    writer.csv(path, header=True, lineSep="\n", emptyValue="", **_DIALECT)


def copy_as_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and read it back. Empty strings and NaN become null; all other values are preserved."""
    nan_to_null = {
        name: F.nanvl(name, F.lit(None))
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    write_csv(df.withColumns(nan_to_null), path, replace=True)
    options = {
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "mode": "FAILFAST",
        **_DIALECT,
    }
    return df.sparkSession.read.csv(path, df.schema, **options)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the first file's header names verbatim, including names that differ only in case."""
    return [
        name or ""
        for name in spark.read.csv(path, multiLine=True, **_DIALECT).first() or ()
    ]


def read_csv_as_strings(
    spark: SparkSession, path: str, header: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Read CSV files that share a ``header`` into string columns ``c0``, ``c1``, ... in header order.

    Columns are named by position because header names may differ only in case, while Spark column names cannot. Files
    are always split across tasks. If ``numbered`` is set, add a 1-based ``position`` column in source order.
    """
    names = [f"c{index}" for index in range(len(header))]
    if spark.read.text(path).filter(has_unclosed_quote(F.col("value"))).isEmpty():
        # Read headers as records to validate them exactly; the CSV reader's own check is case-insensitive.
        records = spark.read.csv(
            path,
            ", ".join(f"{name} string" for name in names),
            mode="FAILFAST",
            **_DIALECT,
        )
        fields = F.array(*(F.coalesce(name, F.lit("")) for name in names))
        header_names = list(filter(None, header))
        is_header = 2 * F.size(
            F.array_intersect(fields, array_literal(header_names, "string"))
        ) > len(header)
        starts_like_header = F.coalesce(names[0], F.lit("")).isin(header)
        is_data = F.when(
            starts_like_header, _is_data_record(fields, is_header, header)
        ).otherwise(True)
        if numbered:
            return with_source_position(records.filter(is_data), "position")
        return records.filter(_with_pushdown_barrier(is_data))
    records = _read_multiline_records(spark, path).withColumn(
        "fields", with_pushdown_barrier(split_fields(F.col("text")))
    )
    columns = (
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(names)
    )
    records = records.filter(
        _is_data_record(F.col("fields"), F.col("line_no") == 1, header)
    )
    records = records.select("file", "line_no", *columns)
    if numbered:
        return with_rank(store_rows(records), ["file", "line_no"], "position").select(
            "position", *names
        )
    # The generator blocks predicate pushdown, so downstream casts are never evaluated on a header row.
    return records.select(F.inline_outer(F.array(F.struct(*names))))


def _with_pushdown_barrier(condition: Column) -> Column:
    """Wrap ``condition`` to block predicate pushdown, so downstream casts are never evaluated on a header row.

    Spark does not push filters past a nondeterministic one, such as a shuffled single-element array. The lambda
    excludes the check from whole-stage codegen, where wide records would make the loop too large for the JVM to compile.
    """
    return F.exists(F.shuffle(F.array(condition)), lambda x: x)


def _is_data_record(fields: Column, is_header: Column, header: Sequence[str]) -> Column:
    """Build a predicate that is false for the header row and raises on a mismatched header or field count."""
    error = F.raise_error(
        F.concat_ws(",", F.lit("A CSV record does not fit the header"), fields)
    )
    is_valid = ~is_header & (F.array_size(fields) == len(header))
    return (
        F.when(fields == array_literal(header, "string"), False)
        .when(is_valid, True)
        .otherwise(error)
    )


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file``, first ``line_no`` and ``text`` of each record, allowing line breaks in quoted values.

    Spark's multiLine reader uses one task per file, so this reads lines in parallel instead. Each line preserves,
    toggles or resets the open-quote state, and running totals of those flags identify the record boundaries. Only
    lines that belong to multiline records are then grouped and concatenated.
    """
    scan_df = spark.read.schema("text string").text(path, lineSep="\n")
    scan_df = scan_df.select(F.col("_metadata.file_path").alias("file"), "text")
    lines = with_source_position(scan_df, "line_no", per_file=True)
    text = F.regexp_replace("text", r"\r\z", "")
    opens_quote = has_unclosed_quote(text)
    stays_open = has_unclosed_quote(F.concat(F.lit('"'), text))
    states = lines.select(
        "file",
        "line_no",
        opens_quote.cast("int").alias("opens"),
        stays_open.cast("int").alias("stays"),
    )
    states = states.withColumn(
        "settles", (F.col("opens") == F.col("stays")).cast("int")
    )
    states = with_running_totals(
        materialize(states), ["file"], ["line_no"], ["settles"]
    )
    states = with_running_totals(
        states, ["file", "settles_running"], ["line_no"], ["opens"]
    )
    states = states.select(
        "file", "line_no", (1 - F.col("opens_running") % 2).alias("ends")
    )
    record_bounds = (
        with_running_totals(states, ["file"], ["line_no"], ["ends"])
        .groupBy("file", F.col("ends_running") - F.col("ends"))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    )
    line_numbers = F.explode(F.sequence("first", "last")).alias("line_no")
    multiline_index = record_bounds.filter("first < last").select(
        "file", "first", line_numbers
    )
    tagged_lines = lookup(lines, materialize(multiline_index), "line_no", "file")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
    )
    multiline_records = (
        tagged_lines.filter(F.isnotnull("first"))
        .groupBy("file", "first")
        .agg(record_text)
    )
    single_line_records = tagged_lines.filter(F.isnull("first")).select(
        "file", "line_no", "text"
    )
    return (
        single_line_records.union(multiline_records)
        .withColumn("text", text)
        .filter(F.col("text") != "")
    )


def with_source_position(
    scan_df: DataFrame, output_column: str, per_file: bool = False
) -> DataFrame:
    """Add a 1-based row number in source order to a file scan, either globally or per file.

    Rows are tagged with their file split and materialized once, so only the per-split row counts need sorting.
    """
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_split"
    )
    tagged_df = scan_df.select("*", split, F.monotonically_increasing_id().alias("_id"))
    materialized_df = store_rows(tagged_df)
    splits = materialized_df.groupBy("_split").agg(
        F.max("_id").alias("_last_id"), F.count("*").alias("_size")
    )
    file_splits = splits.withColumn(
        "_file", F.col("_split.file_path") if per_file else F.lit("")
    )
    running_counts = with_running_totals(file_splits, ["_file"], ["_split"], ["_size"])
    offsets = materialize(
        running_counts.select(
            "_split", (F.col("_size_running") - F.col("_last_id")).alias("_shift")
        )
    )
    return lookup(materialized_df, offsets, "_split").select(
        (F.col("_id") + F.col("_shift")).alias(output_column), *scan_df.columns
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_at`` of the files in a directory without opening them."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        "path", "length", F.col("modificationTime").alias("modified_at")
    )


def read_export_lines(
    spark: SparkSession, path: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from a directory of CSV files or its Parquet archive.

    If ``files`` is given, read only those files, specified as full paths.
    """
    FilePath(spark, path).require("export folder")
    # Escape glob characters so that Spark treats the paths literally.
    paths = (
        [path]
        if files is None
        else [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
    )
    if is_parquet(spark, path):
        return spark.read.schema(SCHEMAS["export_lines"]).parquet(*paths)
    scan_df = (
        spark.read.schema("line_text string")
        .text(paths)
        .select("_metadata.file_name", "line_text")
    )
    lines = with_source_position(scan_df, "line_no", per_file=True)
    # Spark reports URI-encoded file names. Escape literal plus signs so they are not decoded as spaces.
    file_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    return lines.select(file_name.alias("file_name"), "line_no", "line_text")
