"""Incremental updates to the payment, customer aggregate and monthly RFM snapshot tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.aggregates import aggregate_customers
from payrisk.operators.joins import lookup, filter_by_batch_keys
from payrisk.operators.ordering import first_per_group
from payrisk.operators.rfm import monthly_rfm
from payrisk.runtime import materialize, run_concurrently
from payrisk.schema import PAYMENT_COLUMN_NAMES
from payrisk.sources.batch_table import BatchTable
from payrisk.sources.payments import read_raw_payments
from payrisk.sources.tables import read_with_schema

# Payment sources and their sequence columns, from lowest to highest precedence.
SOURCE_KEYS = {"payments": "row_key", "payment_feed": "delivery_id"}


def _record_version(df: DataFrame) -> Column:
    precedence = F.array_position(F.lit(list(SOURCE_KEYS)), df["source_table"])
    return F.struct(precedence.alias("source"), df["source_key"].alias("position"))


def merge_payments(df: DataFrame, source_table: str, store_dir: str) -> BatchTable:
    """Upsert rows from a source in ``SOURCE_KEYS`` into the ``current`` table, which has one row per transaction.

    A row is written only if it is newer than the stored version, so merges are idempotent and order-independent.
    Rows with a null transaction ID are written to the ``quarantine`` table.
    """
    incoming = df.select(
        *(name for name in PAYMENT_COLUMN_NAMES if name in df.columns),
        F.lit(source_table).alias("source_table"),
        F.col(SOURCE_KEYS[source_table]).alias("source_key"),
    )
    table = BatchTable.open_or_create(
        incoming, f"{store_dir}/current", ["transaction_id"]
    )
    quarantine = BatchTable.open_or_create(
        incoming, f"{store_dir}/quarantine", ["source_table", "source_key"]
    )

    changes = first_per_group(
        incoming.filter(F.isnotnull("transaction_id")),
        ["transaction_id"],
        F.desc("source_key"),
    )
    if table.last_batch >= 0:
        stored = filter_by_batch_keys(
            table.read(near=incoming), incoming, "transaction_id"
        )
        keys_match = changes["transaction_id"] == stored["transaction_id"]
        changes = changes.join(
            stored,
            keys_match & (_record_version(stored) >= _record_version(changes)),
            "left_anti",
        )
    run_concurrently(
        df.sparkSession,
        lambda: table.write(changes),
        lambda: quarantine.write(incoming.filter(F.isnull("transaction_id"))),
    )
    return table


def refresh_customer_aggregates(spark: SparkSession, store_dir: str) -> DataFrame:
    """Incrementally refresh the ``aggregates`` table from the ``current`` table and return it.

    Min and max do not support retraction, so aggregates are recomputed for every customer referenced by the old or
    new version of a changed payment. Only those customers are written. The refresh reuses the batch number of the
    payments it reflects, so it is idempotent and catches up after an interruption.
    """
    payments = BatchTable(spark, f"{store_dir}/current")
    latest_batch = payments.last_batch
    current = payments.read(latest_batch)
    changes = aggregate_customers(current)
    table = BatchTable.open_or_create(
        changes, f"{store_dir}/aggregates", ["customer_id"]
    )
    if 0 <= (synced_batch := table.last_batch) < latest_batch:
        new_versions = payments.changes(after=synced_batch)
        old_versions = filter_by_batch_keys(
            payments.read(synced_batch, near=new_versions),
            new_versions,
            "transaction_id",
        )
        customer_ids = (
            new_versions.unionByName(old_versions)
            .select("customer_id")
            .dropna()
            .distinct()
        )
        affected = materialize(customer_ids.withColumn("is_affected", F.lit(True)))
        recomputed = aggregate_customers(
            lookup(current, affected, "customer_id").filter("is_affected")
        )
        # A customer with no remaining payments gets a tombstone (null aggregates) that supersedes the previous row.
        changes = affected.join(recomputed, "customer_id", "left")
    table.write(changes, latest_batch)
    return table.read().filter(F.isnotnull("trans_count"))


def merge_and_refresh(
    spark: SparkSession,
    source_path: str,
    store_dir: str,
    source_table: str = "payment_feed",
) -> DataFrame:
    """Upsert a Parquet batch of history or feed rows into the stored payments and refresh the customer aggregates."""
    merge_payments(
        read_with_schema(spark, source_path, source_table), source_table, store_dir
    )
    return refresh_customer_aggregates(spark, store_dir)


def backfill_rfm(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    snapshot_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Write one RFM partition per monthly snapshot. Rerunning a subset of dates overwrites only those partitions."""
    snapshots = monthly_rfm(read_raw_payments(spark, raw_path), snapshot_dates)
    writer = snapshots.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("snapshot_date").parquet(output_path)
    return (
        spark.read.schema(snapshots.schema)
        .parquet(output_path)
        .select(*snapshots.columns)
    )
