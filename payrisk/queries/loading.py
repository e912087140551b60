"""Payment ingestion and storage queries: export files, CSV copies, snapshots and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.exports import check_headers, infer_column_types
from payrisk.plans.ingest import ingest_exports
from payrisk.plans.maintenance import merge_payments
from payrisk.runtime import create_scratch_dir, repartition_small_input
from payrisk.schema import PAYMENT_COLUMN_NAMES
from payrisk.sources.csv_files import copy_as_csv
from payrisk.sources.snapshots import read_latest_snapshot, store_snapshots
from payrisk.sources.tables import read_table, table_path


def ingest_payment_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports and return each stored data line with its typed values or its quarantine reason."""
    ingest_result = ingest_exports(
        spark, table_path(data_dir, "export_lines"), create_scratch_dir(spark, "ingest")
    )
    lines = ingest_result.payments.withColumn("status", F.lit("ok")).unionByName(
        ingest_result.quarantine, allowMissingColumns=True
    )
    return lines.select("file_name", "line_no", "status", *PAYMENT_COLUMN_NAMES)


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's missing and unknown columns, to show in advance which files a load would reject."""
    return check_headers(read_table(spark, data_dir, "export_lines"))


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type and count its non-numeric values."""
    return infer_column_types(read_table(spark, data_dir, "export_lines"))


def payments_csv_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments as CSV and read them back."""
    payments = repartition_small_input(read_table(spark, data_dir, "payments"))
    return copy_as_csv(
        payments, f"{create_scratch_dir(spark, 'copy')}/processed/payments"
    )


def latest_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one directory entry per snapshot, then load the most recently modified one."""
    snapshot_dir = f"{create_scratch_dir(spark, 'snapshots')}/processed"
    store_snapshots(read_table(spark, data_dir, "feature_snapshots"), snapshot_dir)
    return read_latest_snapshot(spark, snapshot_dir)


def payments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored history and return the latest version of each transaction."""
    table_dir = create_scratch_dir(spark, "payments")
    merge_payments(read_table(spark, data_dir, "payments"), "payments", table_dir)
    return merge_payments(
        read_table(spark, data_dir, "payment_feed"), "payment_feed", table_dir
    ).read()
