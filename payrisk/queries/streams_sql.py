"""DuckDB reference SQL for the streaming jobs' output tables after all available input is processed."""

from payrisk.queries.common_sql import AMOUNT_AGGREGATES, clean_payments_sql
from payrisk.queries.customers_sql import (
    CUSTOMER_RFM,
    HISTORY_AND_FEED,
    rfm_sql,
    segments,
)
from payrisk.queries.scoring_sql import SCORE_REQUESTS_BATCH

STREAM_REQUEST_MONITOR = f"""
SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour_start, count(*) AS request_count,
    count(*) FILTER (status = 'scored') AS scored_count, count(*) FILTER (status = 'bad_json') AS bad_json_count,
    count(*) FILTER (status = 'bad_field') AS bad_field_count,
    count(*) FILTER (status = 'null_feature') AS null_feature_count,
    count(*) FILTER (prediction = 1) AS high_risk_count, avg(risk_probability) AS mean_probability
FROM ({SCORE_REQUESTS_BATCH}) JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
GROUP BY ALL"""

STREAM_CUSTOMER_AGGREGATES = f"""
SELECT customer_id, {AMOUNT_AGGREGATES}, max(received_at) AS last_received_at
FROM {clean_payments_sql("payment_feed")} WHERE customer_id IS NOT NULL GROUP BY ALL"""

STREAM_RISK_SEGMENTS = f"SELECT * EXCLUDE (distance) FROM ({segments(rfm_sql(HISTORY_AND_FEED), CUSTOMER_RFM)})"

STREAM_HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', started) AS hour_start, coalesce(product_category, 'missing') AS product_category,
    count(*) AS payment_count, coalesce(sum(amount), 0) AS total_amount,
    count(*) FILTER (fraud_result = 1) AS fraud_count
FROM (SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM {clean_payments_sql("payment_feed")} WHERE started IS NOT NULL)
GROUP BY ALL"""
