"""DuckDB reference SQL for the feature queries. KNN imputation uses a brute-force neighbour search."""

from payrisk.queries.common_sql import (
    SNAPSHOT_TIMESTAMP,
    clean_payments_sql,
    unpivot_categories_sql,
)
from payrisk.queries.customers_sql import CUSTOMER_AGGREGATES
from payrisk.queries.evidence_sql import rank_woe_encode_sql, value_woe_encode_sql
from payrisk.schema import (
    AGGREGATE_COLUMNS,
    CATEGORY_COLUMNS,
    HEADER_NAMES,
    NUMERIC_COLUMNS,
    SCALED_NAMES,
)

_CLEAN_PAYMENTS = clean_payments_sql("payments")


def _knn_impute_sql(table: str) -> str:
    """Build SQL that cleans ``table``, imputes missing values from ``payments`` and adds ``missing_count``."""
    shared_feature_count = " + ".join(
        f"(gap.{c} - donor.{c} IS NOT NULL)::INT" for c in NUMERIC_COLUMNS
    )
    squared_distance = " + ".join(
        f"coalesce((gap.{c}::DOUBLE - donor.{c}) ** 2, 0)" for c in NUMERIC_COLUMNS
    )
    vector = f"[{', '.join(NUMERIC_COLUMNS)}]"
    joins = "".join(
        f"""
        LEFT JOIN (
            SELECT vector, list_avg(min_by(donor.{c}::DOUBLE, (({squared_distance}) / ({shared_feature_count}), donor.row_key), 5)) AS {c}_fill
            FROM (SELECT DISTINCT vector, {vector[1:-1]} FROM raw WHERE {c} IS NULL) gap
            JOIN donors donor ON donor.{c} IS NOT NULL AND {shared_feature_count} > 0 GROUP BY vector) USING (vector)"""
        for c in NUMERIC_COLUMNS
    )
    imputed_columns = ", ".join(
        f"coalesce({c}, {c}_fill, (SELECT avg({c}) FROM donors)) AS {c}"
        for c in NUMERIC_COLUMNS
    )
    return f"""(
        WITH donors AS {_CLEAN_PAYMENTS}, raw AS (SELECT *, {vector} AS vector FROM {clean_payments_sql(table)})
        SELECT raw.* REPLACE ({imputed_columns}), (4 - list_count(vector))::INT AS missing_count FROM raw {joins})"""


def _standard_scale_sql(training_table: str, *columns: str) -> str:
    return ", ".join(
        f"""({c} - (SELECT if(min({c}) = max({c}), min({c}), avg({c})) FROM {training_table}))
            / (SELECT if(min({c}) = max({c}), 1, stddev_pop({c})) FROM {training_table}) AS {SCALED_NAMES[c]}"""
        for c in columns
    )


_KNOWN_CATEGORIES = ", ".join(
    f"(SELECT list_sort(list(DISTINCT coalesce({c}, 'missing'))) FROM payments) AS known_{c}"
    for c in CATEGORY_COLUMNS
)
_INDICATORS = " || ".join(
    f"list_transform(known_{c}, lambda known: (known = coalesce({c}, 'missing'))::DOUBLE)"
    for c in CATEGORY_COLUMNS
)
_DATE_PARTS = "day(started)::INT AS trans_day, month(started)::INT AS trans_month, year(started)::INT AS trans_year"
_FEATURES = f"""customer_id, {_standard_scale_sql("history", *NUMERIC_COLUMNS[1:])}, {_INDICATORS} AS indicators, {_DATE_PARTS},
    {", ".join(AGGREGATE_COLUMNS)}, amount_woe, trans_hour_woe"""

TEMPORAL_FEATURES = f"SELECT row_key, started AS started_at, trans_hour, {_DATE_PARTS} FROM {_CLEAN_PAYMENTS}"

LOCAL_START_TIMES = f"""
SELECT row_key,
    CASE WHEN started IS NOT NULL THEN 'ok' WHEN transaction_start_time <> '' THEN 'invalid' ELSE 'missing' END
        AS status,
    timezone('Africa/Nairobi', timezone('UTC', started)) AS local_time,
    floor((epoch({SNAPSHOT_TIMESTAMP}) - epoch(started)) / 86400)::BIGINT AS age_days
FROM {_CLEAN_PAYMENTS}"""

KNN_IMPUTE = f"SELECT row_key, {', '.join(NUMERIC_COLUMNS)}, missing_count FROM {_knn_impute_sql('payments')}"

STANDARD_SCALE = f"WITH clean AS {_CLEAN_PAYMENTS} SELECT row_key, {_standard_scale_sql('clean', *NUMERIC_COLUMNS)} FROM clean"

CATEGORY_VOCABULARY = f"""
SELECT column_name, x AS category, row_number() OVER (ORDER BY column_no, x)::INT AS indicator_no,
    {[HEADER_NAMES[c] for c in CATEGORY_COLUMNS]}[column_no] || '_' || x AS indicator_name, count(*) AS row_count
FROM {unpivot_categories_sql("payments")} GROUP BY column_name, column_no, x"""

ONE_HOT_ENCODE_FEED = f"""
SELECT *, (5 - list_sum(indicators))::INT AS unseen_count
FROM (SELECT delivery_id, {_INDICATORS} AS indicators FROM (SELECT *, {_KNOWN_CATEGORIES} FROM payment_feed))"""

UNSEEN_CATEGORIES = f"""
SELECT column_name, x AS category, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
    min(received_at) AS first_received_at
FROM {unpivot_categories_sql("payment_feed", "customer_id, received_at")}
ANTI JOIN {unpivot_categories_sql("payments")} USING (column_name, x) GROUP BY ALL"""

PREPROCESS_COLUMNS = f"""
WITH history AS {_knn_impute_sql("payments")}
SELECT row_key, {_standard_scale_sql("history", *NUMERIC_COLUMNS)}, {_INDICATORS} AS indicators, fraud_result
FROM (SELECT *, {_KNOWN_CATEGORIES} FROM history)"""

FRAUD_FEATURE_TABLE = f"""
WITH history AS {_knn_impute_sql("payments")}
SELECT row_key, {_FEATURES}, fraud_result FROM (SELECT *, {_KNOWN_CATEGORIES} FROM history)
LEFT JOIN ({CUSTOMER_AGGREGATES}) USING (customer_id) JOIN ({rank_woe_encode_sql("history")}) USING (row_key)"""

FEED_FEATURE_TABLE = f"""
WITH history AS {_knn_impute_sql("payments")}, feed AS {_knn_impute_sql("payment_feed")}
SELECT delivery_id, {_FEATURES} FROM (SELECT *, {_KNOWN_CATEGORIES} FROM feed)
LEFT JOIN ({CUSTOMER_AGGREGATES}) USING (customer_id) JOIN ({value_woe_encode_sql("history", "feed")}) USING (delivery_id)"""
