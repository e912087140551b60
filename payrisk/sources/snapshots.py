"""Read and write the processed snapshots used for training. Each snapshot is one entry in the processed folder."""

from __future__ import annotations

import hashlib
import time
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.timestamps import LOCAL_ZONE
from payrisk.operators.columns import with_pushdown_barrier
from payrisk.operators.examples import named_features
from payrisk.operators.splits import RISK_LABEL
from payrisk.operators.stage import load_pipeline, save_pipeline
from payrisk.runtime import collect_bounded
from payrisk.schema import HEADER_NAMES, require_columns
from payrisk.sources.csv_files import (
    is_parquet,
    read_csv_as_strings,
    read_header,
    write_csv,
)
from payrisk.sources.files import FilePath

PATH_TIMESTAMP_FORMAT = "%Y%m%d_%H%M"
MAX_SNAPSHOTS = 100_000
# Sidecar with a snapshot's name, extra column count and modification time. Object stores have no folder mtime.
_METADATA_FILE = "_snapshot.json"
_PREPROCESSOR_DIR = "_preparation"


def format_timestamped_path(
    template: str, started_at: datetime, zone: str = LOCAL_ZONE
) -> str:
    """Replace ``{timestamp}`` in a path template with ``started_at`` in local time, to the minute."""
    if "{timestamp}" not in template:
        raise ValueError(f"The path template lacks {{timestamp}}: {template}")
    return template.replace(
        "{timestamp}",
        started_at.astimezone(ZoneInfo(zone)).strftime(PATH_TIMESTAMP_FORMAT),
    )


def write_feature_csv(
    df: DataFrame, path: str, num_extra_columns: int = 0, overwrite: bool = False
) -> None:
    """Write a feature table as CSV, with metadata marking the last ``num_extra_columns`` columns as non-features."""
    write_csv(df, path, overwrite)
    metadata = {"modified_micros": time.time_ns() // 1000, "extras": num_extra_columns}
    (FilePath(df.sparkSession, path) / _METADATA_FILE).write_json(metadata)


def publish_snapshot(
    df: DataFrame,
    path: str,
    num_extra_columns: int = 0,
    preprocessor: PipelineModel | None = None,
) -> None:
    """Atomically write a new CSV snapshot and its preprocessor, if given. Existing snapshots are never modified."""
    with FilePath(df.sparkSession, path).publishing() as staging_dir:
        write_feature_csv(df, str(staging_dir), num_extra_columns)
        if preprocessor:
            save_pipeline(
                df.sparkSession, preprocessor, str(staging_dir / _PREPROCESSOR_DIR)
            )


def load_snapshot_preprocessor(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load the fitted preprocessor published with a snapshot, if any."""
    entry = FilePath(spark, path)
    has_preprocessor = entry.is_folder() and (entry / _PREPROCESSOR_DIR).exists()
    return (
        load_pipeline(spark, str(entry / _PREPROCESSOR_DIR))
        if has_preprocessor
        else None
    )


def _read_metadata(entry: FilePath) -> dict:
    return (
        (entry / _METADATA_FILE).read_json()
        if entry.is_folder() and (entry / _METADATA_FILE).exists()
        else {}
    )


def store_snapshots(snapshots: DataFrame, folder: str) -> None:
    """Save a multi-snapshot table to a new folder in a single write, with one Parquet partition per snapshot."""
    modified_times = snapshots.groupBy("snapshot_name").agg(
        F.unix_micros(F.max("modified_at"))
    )
    # Snapshot names are arbitrary strings, so partition by their hash and store the original name in the metadata.
    hashed_df = snapshots.drop("modified_at").withColumn(
        "entry", F.sha2("snapshot_name", 224)
    )
    with FilePath(snapshots.sparkSession, folder).publishing() as staging_dir:
        hashed_df.write.partitionBy("entry").parquet(str(staging_dir))
        for name, modified_micros in collect_bounded(
            modified_times, MAX_SNAPSHOTS, "snapshots"
        ):
            entry = staging_dir / f"entry={hashlib.sha224(name.encode()).hexdigest()}"
            (entry / _METADATA_FILE).write_json(
                {"name": name, "modified_micros": modified_micros}
            )


def find_latest_snapshot_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the most recently modified snapshot, breaking ties by greatest name."""
    root = FilePath(spark, folder).require("processed folder")
    entries = root.entries()
    if not entries:
        raise FileNotFoundError(f"The processed folder {folder} holds no snapshot")

    def sort_key(entry: str) -> tuple[int, str]:
        metadata = _read_metadata(root / entry)
        return metadata.get("modified_micros", entries[entry] * 1000), metadata.get(
            "name", entry
        )

    return str(root / max(entries, key=sort_key))


def read_snapshot(spark: SparkSession, path: str, label: str = RISK_LABEL) -> DataFrame:
    """Read a snapshot as ``example_id``, ``customer_id``, ``features`` and the label.

    In a CSV snapshot, every column except ``row_key``, ``customer_id``, the label and the passthrough extras is a
    feature. The label column may also use its CSV header name.
    """
    entry = FilePath(spark, path).require("feature table")
    if is_parquet(spark, path):
        df = spark.read.parquet(path)
        require_columns(df.columns, [label], path)
        return df
    header = read_header(spark, path)
    base_names = header[: len(header) - _read_metadata(entry).get("extras", 0)]
    label_name = label if label in base_names else HEADER_NAMES.get(label, label)
    require_columns(base_names, [label_name], path)
    columns_by_name = {
        name: F.col(f"c{position}") for position, name in enumerate(base_names)
    }
    feature_names = [
        name
        for name in base_names
        if name not in ("row_key", "customer_id", label_name)
    ]
    values = with_pushdown_barrier(
        F.array(*(columns_by_name[name] for name in feature_names)).cast(
            "array<double>"
        )
    )
    return (
        read_csv_as_strings(spark, path, header, numbered="row_key" not in base_names)
        .withColumn("values", values)
        .select(
            columns_by_name.get("row_key", F.col("position"))
            .cast("bigint")
            .alias("example_id"),
            columns_by_name.get("customer_id", F.lit(None))
            .cast("string")
            .alias("customer_id"),
            named_features(F.col("values"), feature_names),
            columns_by_name[label_name].cast("double").try_cast("int").alias(label),
        )
    )


def read_latest_snapshot(
    spark: SparkSession, folder: str, label: str = RISK_LABEL
) -> DataFrame:
    """Read the most recently modified snapshot, regardless of its name, without scanning the others."""
    return read_snapshot(spark, find_latest_snapshot_path(spark, folder), label)


def filter_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Filter a multi-snapshot table to its latest snapshot, using a predicate that is pushed down to the scan."""
    modified_times = snapshots.groupBy("snapshot_name").agg(
        F.max("modified_at").alias("modified_at")
    )
    latest = modified_times.orderBy(
        F.desc("modified_at"), F.desc("snapshot_name")
    ).take(1)
    return snapshots.filter(
        F.col("snapshot_name").isin([row.snapshot_name for row in latest])
    )
