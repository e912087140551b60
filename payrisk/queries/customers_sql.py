"""DuckDB reference SQL for the customer queries. K-means queries are omitted because they have no unique result."""

from payrisk.queries.common_sql import (
    AMOUNT_AGGREGATES,
    SNAPSHOT_TIMESTAMP,
    clean_payments_sql,
)
from payrisk.queries.loading_sql import PAYMENTS_UPSERT

HISTORY_AND_FEED = "(FROM payments UNION ALL BY NAME FROM payment_feed)"


def _customer_aggregates_sql(table: str) -> str:
    return f"SELECT customer_id, {AMOUNT_AGGREGATES} FROM {clean_payments_sql(table)} WHERE customer_id IS NOT NULL GROUP BY ALL"


def _rfm_measures_sql(snapshot: str) -> str:
    return f"""floor((epoch({snapshot}) - epoch(max(started))) / 86400)::BIGINT AS recency,
        count(transaction_id) AS frequency, coalesce(sum(amount), 0) AS monetary"""


def rfm_sql(table: str, snapshot: str = SNAPSHOT_TIMESTAMP) -> str:
    return f"""SELECT customer_id, {_rfm_measures_sql(snapshot)}
        FROM {clean_payments_sql(table)} WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def segments(customers: str, baseline: str) -> str:
    """Return SQL that assigns each customer with a non-null recency to the nearest fixed centroid.

    RFM values are standardised using the mean and standard deviation of ``baseline``.
    """
    scaled_features = ", ".join(
        f"coalesce(({c} - (SELECT avg({c}) FROM fit)) / (SELECT nullif(stddev_pop({c}), 0) FROM fit), 0)"
        for c in ("recency", "frequency", "monetary")
    )
    return f"""
    WITH fit AS (FROM ({baseline}) WHERE recency IS NOT NULL),
    points AS (SELECT *, [{scaled_features}] AS point FROM ({customers}) WHERE recency IS NOT NULL)
    SELECT customer_id, recency, frequency, monetary, (list_position(away, list_min(away)) - 1)::INT AS segment,
        list_min(away) AS distance, (segment = 2)::INT AS is_high_risk
    FROM (SELECT *, list_transform([[-0.5, 1, 1], [-0.2, -0.3, -0.3], [1.5, -1, -1]]::DOUBLE[][],
            lambda centre: list_distance(point, centre)) AS away FROM points)"""


CUSTOMER_AGGREGATES = _customer_aggregates_sql("payments")

ATTACH_CUSTOMER_AGGREGATES = f"""
SELECT * FROM (SELECT delivery_id, customer_id FROM payment_feed)
LEFT JOIN ({CUSTOMER_AGGREGATES}) USING (customer_id)"""

POINT_IN_TIME_AGGREGATES = f"""
SELECT * FROM (SELECT row_key, customer_id FROM payments) LEFT JOIN (
    SELECT row_key, coalesce(sum(amount) OVER earlier, 0) AS total_amount, avg(amount) OVER earlier AS avg_amount,
        count(amount) OVER earlier AS trans_count, coalesce(stddev_samp(amount) OVER earlier, 0) AS amount_std,
        min(amount) OVER earlier AS min_amount, max(amount) OVER earlier AS max_amount
    FROM {clean_payments_sql("payments")} WHERE customer_id IS NOT NULL AND started IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY customer_id ORDER BY epoch(started) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) USING (row_key)"""

CUSTOMER_AGGREGATES_MERGE = _customer_aggregates_sql(f"({PAYMENTS_UPSERT})")

CUSTOMER_RFM = rfm_sql("payments")

RFM_MONTHLY_BACKFILL = f"""
WITH dated AS (FROM {clean_payments_sql("payments")} WHERE customer_id IS NOT NULL AND started IS NOT NULL)
SELECT snapshot_date, customer_id, {_rfm_measures_sql("snapshot_date")}
FROM (SELECT DISTINCT last_day(started) + 1 AS snapshot_date FROM dated) JOIN dated ON started < snapshot_date
GROUP BY snapshot_date, customer_id"""

ASSIGN_RFM_SEGMENTS = segments(CUSTOMER_RFM, CUSTOMER_RFM)

ATTACH_RISK_LABEL = f"""
SELECT row_key, customer_id, is_high_risk FROM payments LEFT JOIN ({ASSIGN_RFM_SEGMENTS}) USING (customer_id)"""

_RFM_BEFORE_FEED = rfm_sql("payments", "TIMESTAMP '2025-06-01'")

SEGMENT_MIGRATION = f"""
SELECT coalesce(earlier.segment, -1) AS segment_before, coalesce(later.segment, -1) AS segment_after,
    count(*) AS customer_count
FROM ({rfm_sql(HISTORY_AND_FEED)})
LEFT JOIN ({segments(_RFM_BEFORE_FEED, _RFM_BEFORE_FEED)}) earlier USING (customer_id)
LEFT JOIN ({segments(rfm_sql(HISTORY_AND_FEED), _RFM_BEFORE_FEED)}) later USING (customer_id)
GROUP BY ALL"""

PROXY_LABEL_VS_FRAUD = f"""
SELECT segment, count(DISTINCT customer_id) AS customer_count, count(*) AS row_count,
    count(*) FILTER (fraud_result IN (0, 1)) AS labelled_count, count(*) FILTER (fraud_result = 1) AS fraud_count,
    fraud_count / nullif(labelled_count, 0) AS fraud_rate,
    count(DISTINCT customer_id) FILTER (fraud_result = 1) AS fraud_customer_count
FROM payments JOIN ({ASSIGN_RFM_SEGMENTS}) USING (customer_id) GROUP BY segment"""
