"""Read and write the warehouse's Parquet tables using explicit schemas."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payrisk.runtime import run_concurrently
from payrisk.schema import PAYMENT_DDL
from payrisk.sources.files import FilePath

SCHEMAS = {
    "payments": f"row_key bigint, {PAYMENT_DDL}",
    "payment_feed": f"delivery_id bigint, received_at timestamp_ltz, {PAYMENT_DDL}",
    "export_lines": "file_name string, line_no bigint, line_text string",
    "score_requests": "request_id bigint, received_at timestamp_ltz, request_body string",
    "feature_snapshots": (
        "example_id bigint, snapshot_name string, modified_at timestamp_ltz, customer_id string, "
        "features array<double>, is_high_risk int"
    ),
    "holdout_scores": (
        "score_id bigint, session_no bigint, model_family string, is_high_risk int, probability double"
    ),
    "model_weights": "feature string, slot bigint, weight double",
    "model_nodes": (
        "node_id bigint, tree_no bigint, node_depth int, feature string, threshold double, "
        "left_id bigint, right_id bigint, risk_share double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` using the schema declared for table ``name``."""
    FilePath(spark, path).require(f"{name} table")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a warehouse folder."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_stream(
    spark: SparkSession, path: str, name: str, max_batch_bytes: int = 64 * 1024**3
) -> DataFrame:
    """Read a Parquet folder as a file stream. A single file produces one micro-batch."""
    if not FilePath(spark, path).require(f"{name} source").is_folder():
        # The file source requires a folder or a glob, so convert the path to a glob that matches only this file.
        path = re.sub(r"(.)$", r"[\1]", path)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as a new Parquet folder and return a DataFrame that reads from it."""
    with FilePath(df.sparkSession, path).publishing() as staging_dir:
        df.write.parquet(str(staging_dir))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Atomically publish tables to a new folder, one subfolder per name, and return DataFrames that read from them."""
    with FilePath(spark, folder).publishing() as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{staging_dir}/{name}")
                for name, df in tables.items()
            ),
        )
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }
