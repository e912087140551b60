"""Streaming aggregation and scoring of the payment feed. Late and early rows are never dropped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.numeric import finite, sum_or_zero
from payrisk.functions.timestamps import (
    DEFAULT_SNAPSHOT,
    parse_start_time,
    utc_hour_start,
)
from payrisk.operators.aggregates import amount_aggregates
from payrisk.operators.encoding import category
from payrisk.operators.joins import filter_by_batch_keys
from payrisk.operators.metrics import DECISION_THRESHOLD
from payrisk.operators.rfm import (
    RFM_COLUMNS,
    add_activity,
    customer_activity,
    with_recency,
)
from payrisk.operators.segmentation import FixedSegmenter, with_start_time
from payrisk.operators.stage import load_pipeline, load_stage
from payrisk.runtime import cached, materialize
from payrisk.schema import MONEY_COLUMNS, PAYMENT_COLUMN_NAMES
from payrisk.sources.batch_table import BatchTable
from payrisk.sources.files import FilePath
from payrisk.sources.payments import read_raw_payments
from payrisk.sources.tables import read_stream
from payrisk.streaming.arrivals import deduplicate_stream
from payrisk.streaming.sinks import (
    start_append_sink,
    start_update_sink,
    start_upsert_sink,
)


def start_customer_aggregates(
    spark: SparkSession, feed_path: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert per-customer amount aggregates over all deliveries into ``table``."""
    customers = (
        read_stream(spark, feed_path, "payment_feed")
        .filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(*amount_aggregates(), F.max("received_at").alias("last_received_at"))
    )
    return start_upsert_sink(customers, ["customer_id"], output_dir, interval)


def start_risk_segments(
    spark: SparkSession,
    history_path: str,
    feed_path: str,
    output_dir: str,
    interval: str | None = None,
    snapshot: datetime = DEFAULT_SNAPSHOT,
) -> StreamingQuery:
    """Upsert each customer's RFM metrics and segment, computed over the history and the feed, into ``table``.

    The first run writes the historical customers as batch 0 and saves the scaling fitted on them. Streaming state
    holds only activity from the feed, so customers with no new payments add no overhead.
    """
    model_path = FilePath(spark, output_dir) / "segmentation"
    if not model_path.exists():
        history = materialize(
            with_recency(
                customer_activity(read_raw_payments(spark, history_path)), snapshot
            )
        )
        fitted_model = FixedSegmenter().fit(history)
        segmented = fitted_model.transform(history)
        BatchTable.open_or_create(
            segmented, f"{output_dir}/table", ["customer_id"]
        ).write(segmented, 0)
        with model_path.publishing() as staging_dir:
            fitted_model.write().session(spark).save(str(staging_dir))
    table = BatchTable(spark, f"{output_dir}/table")
    segmentation_model = load_stage(spark, str(model_path))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> bool:
        with cached(batch_df):
            totals = add_activity(
                batch_df,
                filter_by_batch_keys(
                    table.read(as_of=0, near=batch_df), batch_df, "customer_id"
                ),
                "left",
            )
            return table.write(
                segmentation_model.transform(with_recency(totals, snapshot)),
                batch_id + 1,
            )

    activity = customer_activity(read_stream(spark, feed_path, "payment_feed"))
    return start_update_sink(activity, upsert_batch, output_dir, interval)


def read_risk_segments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the customers that ``start_risk_segments`` has assigned to a segment so far."""
    customers = with_start_time(BatchTable(spark, f"{output_dir}/table").read())
    return customers.select("customer_id", *RFM_COLUMNS, "segment", "is_high_risk")


def start_hourly_activity(
    spark: SparkSession, feed_path: str, output_dir: str, interval: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Upsert deduplicated payment and fraud totals per UTC hour and product category into ``table``.

    A second stream appends rows without a parseable start time to ``quarantine``. Redeliveries are
    deduplicated on a hash of all payment columns, so the state per payment is small regardless of row size.
    """
    feed = read_stream(spark, feed_path, "payment_feed")
    started_at = parse_start_time()
    valid_payments = (
        feed.filter(started_at.isNotNull())
        .withColumns({name: finite(name) for name in MONEY_COLUMNS})
        .select(
            F.unhex(F.sha2(F.to_json(F.struct(*PAYMENT_COLUMN_NAMES)), 256)).alias(
                "digest"
            ),
            utc_hour_start(started_at).alias("hour_start"),
            category("product_category").alias("product_category"),
            "amount",
            "fraud_result",
        )
    )
    hourly_totals = (
        deduplicate_stream(valid_payments, "digest")
        .groupBy("hour_start", "product_category")
        .agg(
            F.count("*").alias("payment_count"),
            sum_or_zero("amount").alias("total_amount"),
            F.count_if(F.col("fraud_result") == 1).alias("fraud_count"),
        )
    )
    return (
        start_upsert_sink(
            hourly_totals, ["hour_start", "product_category"], output_dir, interval
        ),
        start_append_sink(
            feed.filter(started_at.isNull()), f"{output_dir}/quarantine", interval
        ),
    )


def start_fraud_scoring(
    spark: SparkSession,
    detector_path: str,
    feed_path: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming payments with a saved pipeline and append fraud probabilities to the ``scores`` Parquet table."""
    scored = load_pipeline(spark, detector_path).transform(
        read_stream(spark, feed_path, "payment_feed")
    )
    probability = F.col("risk_probability")
    scores = scored.select(
        "delivery_id",
        "transaction_id",
        probability.alias("fraud_probability"),
        (probability > DECISION_THRESHOLD).alias("is_flagged"),
    )
    return start_append_sink(scores, f"{output_dir}/scores", interval)


def read_fraud_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scores that ``start_fraud_scoring`` has committed so far."""
    schema = "delivery_id bigint, transaction_id string, fraud_probability double, is_flagged boolean"
    return spark.read.schema(schema).parquet(f"{output_dir}/scores")
