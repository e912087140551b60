"""Test streaming queries with out-of-order input, restarts and a replayed micro-batch."""

import pytest
from pyspark.sql import functions as F

from payrisk.operators.stage import load_pipeline
from payrisk.plans.fraud import save_fraud_detector
from payrisk.queries import scoring_sql, streams, streams_sql
from payrisk.queries.common_sql import clean_payments_sql
from payrisk.sources.batch_table import BatchTable
from payrisk.sources.tables import read_table, table_path
from payrisk.streaming import payments, requests
from payrisk.streaming.sinks import await_all
from tests.awkward import JSON_INJECTION_BODIES
from tests.support import assert_same_rows, make_table, compute_pairwise_auc, run_sql


@pytest.fixture
def run_with_restarts(spark, awkward_dir, tmp_path):
    def run(table_name: str, start_stream, *static_paths: str) -> str:
        source_df = read_table(spark, awkward_dir, table_name)
        input_dir = str(tmp_path / "inbox")
        output_dir = tmp_path / "output"
        batched_df = source_df.withColumn("part", F.monotonically_increasing_id() % 3)
        for batch_id in range(3):
            batched_df.where(F.col("part") == batch_id).drop("part").write.mode(
                "append"
            ).parquet(input_dir)
            queries = start_stream(spark, *static_paths, input_dir, str(output_dir))
            await_all(*(queries if isinstance(queries, tuple) else [queries]))
            if batch_id == 1:
                # Simulate a crash after the batch is written but before it is committed to the checkpoint.
                for commit_file in output_dir.glob("*checkpoint/commits/*1*"):
                    commit_file.unlink()
        return str(output_dir)

    return run


def test_each_request_is_scored_exactly_once(spark, awkward_dir, run_with_restarts):
    model_path = table_path(awkward_dir, "model_weights")
    output_dir = run_with_restarts(
        "score_requests", requests.start_request_scoring, model_path
    )
    assert_same_rows(
        requests.read_scoring_results(spark, output_dir),
        run_sql(awkward_dir, scoring_sql.SCORE_REQUESTS_BATCH),
    )


def test_json_injection_bodies_are_rejected(spark, awkward_dir, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    make_table(
        spark,
        "score_requests",
        [{"request_body": body} for body in JSON_INJECTION_BODIES],
    ).write.parquet(input_dir)
    await_all(
        requests.start_request_scoring(
            spark, table_path(awkward_dir, "model_weights"), input_dir, output_dir
        )
    )
    assert_same_rows(
        requests.read_scoring_results(spark, output_dir).select("status"),
        [("bad_json",)] * 3,
    )


def test_monitor_counts_each_request_exactly_once(
    spark, awkward_dir, run_with_restarts
):
    model_path = table_path(awkward_dir, "model_weights")
    output_dir = run_with_restarts(
        "score_requests", requests.start_request_monitor, model_path
    )
    expected = run_sql(awkward_dir, streams_sql.STREAM_REQUEST_MONITOR)
    assert_same_rows(BatchTable(spark, f"{output_dir}/table").read(), expected)


def test_customer_aggregates_match_batch_result(spark, awkward_dir, run_with_restarts):
    output_dir = run_with_restarts("payment_feed", payments.start_customer_aggregates)
    expected = run_sql(awkward_dir, streams_sql.STREAM_CUSTOMER_AGGREGATES)
    assert_same_rows(BatchTable(spark, f"{output_dir}/table").read(), expected)


def test_risk_segments_combine_historical_and_streamed_payments(
    spark, awkward_dir, run_with_restarts
):
    output_dir = run_with_restarts(
        "payment_feed",
        payments.start_risk_segments,
        table_path(awkward_dir, "payments"),
    )
    assert_same_rows(
        payments.read_risk_segments(spark, output_dir),
        run_sql(awkward_dir, streams_sql.STREAM_RISK_SEGMENTS),
    )


def test_hourly_activity_handles_late_and_redelivered_rows(
    spark, awkward_dir, run_with_restarts
):
    output_dir = run_with_restarts("payment_feed", payments.start_hourly_activity)
    expected = run_sql(awkward_dir, streams_sql.STREAM_HOURLY_ACTIVITY)
    expected_quarantine = run_sql(
        awkward_dir,
        f"SELECT delivery_id FROM {clean_payments_sql('payment_feed')} WHERE started IS NULL",
    )
    assert_same_rows(BatchTable(spark, f"{output_dir}/table").read(), expected)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select("delivery_id"),
        expected_quarantine,
    )


def test_fraud_scores_match_batch_scores_on_unlabelled_data(
    spark, awkward_dir, run_with_restarts, tmp_path
):
    model_path = str(tmp_path / "detector")
    save_fraud_detector(spark, table_path(awkward_dir, "payments"), model_path)

    scores_df = spark.read.parquet(
        run_with_restarts("payment_feed", payments.start_fraud_scoring, model_path)
        + "/scores"
    )

    unlabelled_df = read_table(spark, awkward_dir, "payment_feed").drop("fraud_result")
    batch_df = load_pipeline(spark, model_path).transform(unlabelled_df)
    assert_same_rows(
        scores_df,
        batch_df.selectExpr(
            "delivery_id", "transaction_id", "risk_probability", "prediction = 1"
        ),
    )
    assert (
        scores_df.where("fraud_probability BETWEEN 0 AND 1").count()
        == scores_df.count()
    )


def test_fraud_detector_exceeds_min_auc_on_labelled_feed(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = (
        read_table(spark, data_dir, "payment_feed")
        .select("delivery_id", "fraud_result")
        .dropna()
    )
    scored_pdf = (
        streams.stream_fraud_scoring(spark, data_dir)
        .join(labels_df, "delivery_id")
        .toPandas()
    )
    assert (
        compute_pairwise_auc(scored_pdf.fraud_result, scored_pdf.fraud_probability)
        > 0.7
    )
