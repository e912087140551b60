"""Streaming jobs that score requests and monitor the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.timestamps import utc_hour_start
from payrisk.models.registry import load_model
from payrisk.operators.requests import RESPONSE_COLUMNS, SCORED, STATUSES, score_each
from payrisk.runtime import cached, create_local_df
from payrisk.sources.batch_table import BatchTable
from payrisk.sources.tables import read_stream
from payrisk.streaming.arrivals import deduplicate_stream
from payrisk.streaming.sinks import start_update_sink

_RESPONSE_SCHEMA = (
    "request_id bigint, status string, risk_probability double, prediction int"
)
_REJECT_SCHEMA = "request_id bigint, status string, request_body string"
_HOURLY_COUNT_COLUMNS = (
    "request_count",
    *(f"{status}_count" for status in STATUSES),
    "high_risk_count",
)
_HOURLY_METRICS_SCHEMA = f"hour_start timestamp_ltz, {', '.join(f'{n} bigint' for n in _HOURLY_COUNT_COLUMNS)}, mean_probability double"


def _read_deduplicated_requests(spark: SparkSession, requests_path: str) -> DataFrame:
    return deduplicate_stream(
        read_stream(spark, requests_path, "score_requests"), "request_id"
    )


def start_request_scoring(
    spark: SparkSession,
    model_path: str,
    requests_path: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each incoming request exactly once, appending to the ``responses`` and ``rejects`` tables."""
    model = load_model(spark, model_path)
    requests = _read_deduplicated_requests(spark, requests_path)
    responses = BatchTable.open_or_create(
        create_local_df(spark, [], _RESPONSE_SCHEMA), f"{output_dir}/responses"
    )
    rejects = BatchTable.open_or_create(
        create_local_df(spark, [], _REJECT_SCHEMA), f"{output_dir}/rejects"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> bool:
        with cached(score_each(batch_df, model)) as results:
            wrote_responses = responses.write(
                results.filter(F.col("status") == SCORED), batch_id
            )
            return (
                rejects.write(results.filter(F.col("status") != SCORED), batch_id)
                or wrote_responses
            )

    return start_update_sink(requests, score_batch, output_dir, interval)


def read_scoring_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses and rejects that ``start_request_scoring`` has written so far."""
    responses, rejects = (
        BatchTable(spark, f"{output_dir}/{name}").read()
        for name in ("responses", "rejects")
    )
    return responses.unionByName(rejects, allowMissingColumns=True).select(
        *RESPONSE_COLUMNS
    )


def start_request_monitor(
    spark: SparkSession,
    model_path: str,
    requests_path: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert request volume, rejections and predicted risk per UTC hour of arrival into ``table``."""
    model = load_model(spark, model_path)
    requests = _read_deduplicated_requests(spark, requests_path)
    table = BatchTable.open_or_create(
        create_local_df(spark, [], _HOURLY_METRICS_SCHEMA),
        f"{output_dir}/table",
        ["hour_start"],
    )

    def upsert_hourly_metrics(batch_df: DataFrame, batch_id: int) -> bool:
        batch_metrics = _to_hourly_metrics(score_each(batch_df, model)).withColumn(
            "is_changed", F.lit(True)
        )
        probability_sum = F.sum(F.col("mean_probability") * F.col("scored_count"))
        hourly_metrics = (
            batch_metrics.unionByName(
                table.read(as_of=batch_id - 1), allowMissingColumns=True
            )
            .groupBy("hour_start")
            .agg(
                *(F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS),
                F.try_divide(probability_sum, F.sum("scored_count")).alias(
                    "mean_probability"
                ),
                F.bool_or("is_changed").alias("is_changed"),
            )
        )
        return table.write(hourly_metrics.filter("is_changed"), batch_id)

    return start_update_sink(requests, upsert_hourly_metrics, output_dir, interval)


def _to_hourly_metrics(results: DataFrame) -> DataFrame:
    """Convert each scoring result to a single-request hourly metrics row, ready for aggregation."""
    return results.select(
        utc_hour_start("received_at").alias("hour_start"),
        F.lit(1).alias("request_count"),
        *(
            (F.col("status") == status).cast("int").alias(f"{status}_count")
            for status in STATUSES
        ),
        F.zeroifnull("prediction").alias("high_risk_count"),
        F.col("risk_probability").alias("mean_probability"),
    )
