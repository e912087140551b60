"""DuckDB reference SQL for the exact profiling queries."""

from payrisk.queries.common_sql import (
    CATEGORY_COLUMNS_SQL,
    bin_by_baseline_sql,
    clean_payments_sql,
    psi_sql,
    unpivot_sql,
)
from payrisk.schema import PAYMENT_COLUMNS

_MONEY_CTE = f"""
WITH money AS (FROM {unpivot_sql(clean_payments_sql("payments"), "amount, txn_value", keep="row_key, customer_id")}),
names AS (SELECT unnest(['amount', 'txn_value']) AS column_name)"""

_QUARTILES = "quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75"

_FENCES_CTE = f"""{_MONEY_CTE},
fences AS (
    SELECT column_name, {_QUARTILES}, p25 - 1.5 * (p75 - p25) AS lower_fence, p75 + 1.5 * (p75 - p25) AS upper_fence
    FROM names LEFT JOIN money USING (column_name) GROUP BY column_name)"""

_PROFILE_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        count(*) - count({name}) AS missing_count, count({name}) AS value_count,
        100 * missing_count / nullif(row_count, 0) AS missing_pct, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, {_QUARTILES}, max(x) AS max_value
    FROM (SELECT {name}, {"NULL" if data_type == "string" else name}::DOUBLE AS x FROM clean)"""
    for name, _, data_type in PAYMENT_COLUMNS
)

PAYMENT_PROFILE_REPORT = (
    f"WITH clean AS {clean_payments_sql('payments')} {_PROFILE_ROWS}"
)

PREVIEW_PAYMENTS = "SELECT * FROM payments ORDER BY row_key LIMIT 5"

LOG_HISTOGRAM = f"""{_MONEY_CTE},
axes AS (
    SELECT column_name, log10(min(x)) - if(min(x) = max(x), 0.5, 0) AS lo,
        log10(max(x)) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM money WHERE x > 0 GROUP BY column_name),
binned AS (
    SELECT column_name, x, if(x > 0, least(100, floor(round(100 * (log10(x) - lo) / (hi - lo), 9)) + 1), 0) AS bin
    FROM money LEFT JOIN axes USING (column_name))
SELECT column_name, bin::INT AS bin, if(bin > 0, 10 ** (lo + (bin - 1) * (hi - lo) / 100), NULL) AS lower_edge,
    if(bin > 0, 10 ** (lo + bin * (hi - lo) / 100), NULL) AS upper_edge, count(x) AS row_count
FROM (SELECT *, unnest(range(if(lo IS NULL, 1, 101))) AS bin FROM names LEFT JOIN axes USING (column_name))
LEFT JOIN binned USING (column_name, bin) GROUP BY ALL"""

DENSITY_CURVE = f"""{_MONEY_CTE},
logs AS (SELECT column_name, log10(x) AS y FROM money WHERE x > 0),
grid AS (
    SELECT column_name, h, point_no::INT AS point_no, lo + (point_no - 1) * (hi - lo) / 199 AS log_value
    FROM (SELECT column_name, min(y) AS lo, max(y) AS hi, stddev_samp(y) * count(*) ** -0.2 AS h,
              unnest(range(1, 201)) AS point_no
          FROM logs GROUP BY column_name HAVING lo < hi))
SELECT column_name, point_no, log_value, avg(exp(-0.5 * ((log_value - y) / h) ** 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN logs USING (column_name) GROUP BY ALL"""

_COUNTED_COLUMNS = "product_category, channel_id, currency_code, country_code, provider_id, pricing_strategy, fraud_result"

CATEGORY_COUNTS = f"""
SELECT column_name, x AS category, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM {unpivot_sql("payments", _COUNTED_COLUMNS, "{}::VARCHAR")} WHERE x IS NOT NULL GROUP BY column_name, x"""

CORRELATION_MATRIX = f"""{_MONEY_CTE}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_count,
    if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
FROM money a JOIN money b USING (row_key) GROUP BY ALL"""

BOX_STATISTICS = f"""{_FENCES_CTE}
SELECT fences.*, min(x) FILTER (x >= lower_fence) AS lower_whisker, max(x) FILTER (x <= upper_fence) AS upper_whisker,
    count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS outlier_count
FROM fences LEFT JOIN money USING (column_name) GROUP BY ALL"""

OUTLIER_ROWS = f"""{_FENCES_CTE}
SELECT row_key, column_name, customer_id, x AS observed, if(x < lower_fence, 'low', 'high') AS side,
    if(x < lower_fence, lower_fence, upper_fence) AS fence
FROM money JOIN fences USING (column_name) WHERE x NOT BETWEEN lower_fence AND upper_fence"""

HOURLY_COUNTS = f"""
SELECT trans_hour, count(*) AS row_count FROM {clean_payments_sql("payments")} WHERE started IS NOT NULL GROUP BY ALL"""

_HISTORY_AND_FEED = "(SELECT *, false AS is_new FROM payments UNION ALL BY NAME SELECT *, true AS is_new FROM payment_feed)"
_BINNED_MONEY = bin_by_baseline_sql(
    unpivot_sql(
        clean_payments_sql(_HISTORY_AND_FEED), "amount, txn_value", keep="is_new"
    )
)
_BINNED_CATEGORIES = f"SELECT column_name, x, is_new FROM {unpivot_sql(_HISTORY_AND_FEED, CATEGORY_COLUMNS_SQL, '{}', 'is_new')}"

FEED_DRIFT = psi_sql(f"{_BINNED_MONEY} UNION ALL {_BINNED_CATEGORIES}")
