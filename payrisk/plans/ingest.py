"""Ingest a directory of raw CSV exports into a typed table."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.exports import parse_payments
from payrisk.runtime import cached, collect_bounded, materialize, run_concurrently
from payrisk.schema import EXTRAS_COLUMN, PAYMENT_COLUMN_NAMES
from payrisk.sources.batch_table import BatchTable
from payrisk.sources.csv_files import list_files, read_export_lines
from payrisk.sources.files import FilePath

MAX_FILES_PER_DELIVERY = 1_000_000


class IngestResult(NamedTuple):
    payments: DataFrame
    quarantine: DataFrame


def ingest_exports(
    spark: SparkSession, exports_path: str, output_dir: str
) -> IngestResult:
    """Write parsed rows to ``payments`` and rejected lines, with their raw text and status, to ``quarantine``.

    Each file's header is checked for the required columns. The ``manifest`` table tracks files by full path, size
    and modification time. Each run loads the new files as one numbered ``delivery``. Previously ingested files are
    skipped, and raise an error if they have changed. The job is therefore safe to rerun after an interruption or
    whenever new files arrive.
    """
    FilePath(spark, exports_path).require("export folder")
    files = list_files(spark, exports_path).withColumn("folder", F.lit(exports_path))
    manifest = BatchTable.open_or_create(
        files.withColumn("delivery", F.lit(0)), f"{output_dir}/manifest"
    )
    if manifest.last_batch >= 0:
        # A delivery is recorded before it is loaded, so finish any load left incomplete by an interrupted run.
        _load_last_delivery(manifest, output_dir)
        files = _find_new_files(files, manifest.read())
    if not files.isEmpty():
        manifest.write(files.withColumn("delivery", F.lit(manifest.last_batch + 1)))
        _load_last_delivery(manifest, output_dir)
    elif manifest.last_batch < 0:
        raise FileNotFoundError(f"The export folder {exports_path} holds no lines")
    return IngestResult(
        *(
            BatchTable(spark, f"{output_dir}/{name}").read()
            for name in IngestResult._fields
        )
    )


def _find_new_files(files: DataFrame, ingested_files: DataFrame) -> DataFrame:
    new_files = materialize(
        files.join(ingested_files, ["path", "length", "modified_at"], "left_anti")
    )
    if modified_file := new_files.join(ingested_files, "path", "left_semi").first():
        raise ValueError(
            f"{modified_file.path} has changed since it was ingested; deliver it under a new path"
        )
    return new_files


def _load_last_delivery(manifest: BatchTable, output_dir: str) -> None:
    delivery = manifest.last_batch
    files = manifest.changes(after=delivery - 1) if delivery else manifest.read()
    spark = files.sparkSession
    paths = [f"{output_dir}/{name}" for name in IngestResult._fields]
    if all(
        BatchTable.exists(spark, path)
        and BatchTable(spark, path).last_batch == delivery
        for path in paths
    ):
        return
    files = collect_bounded(
        files.select("folder", "path"), MAX_FILES_PER_DELIVERY, "new files"
    )
    lines = parse_payments(
        read_export_lines(spark, files[0].folder, [file.path for file in files])
    )

    def write_batch(df: DataFrame, path: str) -> None:
        BatchTable.open_or_create(df, path).write(df, delivery)

    with cached(lines.select(F.lit(delivery).alias("delivery"), "*")) as parsed:
        valid = parsed.filter(F.col("status") == "ok").drop("status", "line_text")
        rejected = parsed.filter(F.col("status") != "ok").drop(
            *PAYMENT_COLUMN_NAMES, EXTRAS_COLUMN
        )
        run_concurrently(
            spark,
            *(
                partial(write_batch, df, path)
                for df, path in zip((valid, rejected), paths)
            ),
        )
