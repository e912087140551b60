"""Queries that run a streaming job until all available input is processed, then return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.plans.fraud import save_fraud_detector
from payrisk.runtime import create_scratch_dir
from payrisk.sources.batch_table import BatchTable
from payrisk.sources.tables import table_path
from payrisk.streaming import payments, requests
from payrisk.streaming.sinks import await_all


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive and return one result per request."""
    scratch_dir = create_scratch_dir(spark, "stream")
    model_path, requests_path = (
        table_path(data_dir, name) for name in ("model_weights", "score_requests")
    )
    requests.start_request_scoring(
        spark, model_path, requests_path, scratch_dir
    ).awaitTermination()
    return requests.read_scoring_results(spark, scratch_dir)


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly scoring metrics: request volume, rejections and predicted risk."""
    scratch_dir = create_scratch_dir(spark, "stream")
    model_path, requests_path = (
        table_path(data_dir, name) for name in ("model_weights", "score_requests")
    )
    requests.start_request_monitor(
        spark, model_path, requests_path, scratch_dir
    ).awaitTermination()
    return BatchTable(spark, f"{scratch_dir}/table").read()


def stream_customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount aggregates and the latest delivery time for each customer in the feed."""
    scratch_dir = create_scratch_dir(spark, "stream")
    payments.start_customer_aggregates(
        spark, table_path(data_dir, "payment_feed"), scratch_dir
    ).awaitTermination()
    return BatchTable(spark, f"{scratch_dir}/table").read()


def stream_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics and risk label over the history and feed combined."""
    scratch_dir = create_scratch_dir(spark, "stream")
    history_path, feed_path = (
        table_path(data_dir, name) for name in ("payments", "payment_feed")
    )
    payments.start_risk_segments(
        spark, history_path, feed_path, scratch_dir
    ).awaitTermination()
    return payments.read_risk_segments(spark, scratch_dir)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and fraud by hour and product category, handling late and duplicate rows."""
    scratch_dir = create_scratch_dir(spark, "stream")
    await_all(
        *payments.start_hourly_activity(
            spark, table_path(data_dir, "payment_feed"), scratch_dir
        )
    )
    return BatchTable(spark, f"{scratch_dir}/table").read()


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's fraud probability from a detector trained on historical payments."""
    scratch_dir = create_scratch_dir(spark, "stream")
    history_path, feed_path = (
        table_path(data_dir, name) for name in ("payments", "payment_feed")
    )
    save_fraud_detector(spark, history_path, f"{scratch_dir}/detector")
    payments.start_fraud_scoring(
        spark, f"{scratch_dir}/detector", feed_path, scratch_dir
    ).awaitTermination()
    return payments.read_fraud_scores(spark, scratch_dir)
