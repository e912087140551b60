"""DuckDB reference SQL for the exact binning and weight-of-evidence queries."""

from payrisk.queries.common_sql import (
    VALUE_BIN,
    clean_payments_sql,
    rank_bin_sql,
    unpivot_sql,
    unpivot_categories_sql,
    value_edges_sql,
    woe_sql,
)

_CLEAN_PAYMENTS = clean_payments_sql("payments")
_RANK = "row_number() OVER (PARTITION BY column_name ORDER BY x NULLS LAST, row_key)"
_WOE_COLUMNS = """
    coalesce(max(woe) FILTER (column_name = 'amount'), 0) AS amount_woe,
    coalesce(max(woe) FILTER (column_name = 'trans_hour'), 0) AS trans_hour_woe"""


def _fit_woe_sql(payments: str) -> str:
    return f"""
    WITH everything AS (FROM {unpivot_sql(payments, "amount, trans_hour", keep="row_key, fraud_result")}),
    kept AS (FROM everything WHERE x IS NOT NULL AND fraud_result IN (0, 1)),
    sizes AS (SELECT column_name, count(*) AS n FROM kept GROUP BY ALL),
    by_rank AS (SELECT *, {rank_bin_sql(_RANK, "n")} AS bin FROM kept JOIN sizes USING (column_name)),
    rank_bins AS {woe_sql("by_rank")},
    limits AS {value_edges_sql("kept")},
    by_value AS (SELECT *, {VALUE_BIN} AS bin FROM kept JOIN limits USING (column_name)),
    value_bins AS {woe_sql("by_value")}"""


def rank_woe_encode_sql(payments: str) -> str:
    return f"""{_fit_woe_sql(payments)}
    SELECT row_key, {_WOE_COLUMNS} FROM (
        SELECT *, if(x IS NOT NULL AND {_RANK} <= n, {rank_bin_sql(_RANK, "n")}, NULL) AS bin
        FROM everything LEFT JOIN sizes USING (column_name))
    LEFT JOIN rank_bins USING (column_name, bin) GROUP BY row_key"""


def value_woe_encode_sql(payments: str, feed: str) -> str:
    return f"""{_fit_woe_sql(payments)}
    SELECT delivery_id, {_WOE_COLUMNS} FROM (
        SELECT *, {VALUE_BIN} AS bin
        FROM {unpivot_sql(feed, "amount, trans_hour", keep="delivery_id")} LEFT JOIN limits USING (column_name))
    LEFT JOIN value_bins USING (column_name, bin) GROUP BY delivery_id"""


def _rank_and_bin_sql(column: str, prefix: str) -> str:
    rank = f"row_number() OVER (ORDER BY {column} NULLS LAST, row_key)"
    return f"""if({column} IS NULL, NULL, {rank}) AS {prefix}_rank,
        if({column} IS NULL, NULL, {rank_bin_sql(rank, f"count({column}) OVER ()")}) AS {prefix}_bin"""


EQUAL_FREQUENCY_BINS = f"""
SELECT row_key, {_rank_and_bin_sql("amount", "amount")}, {_rank_and_bin_sql("trans_hour", "hour")} FROM {_CLEAN_PAYMENTS}"""

WOE_TABLE = f"{_fit_woe_sql(_CLEAN_PAYMENTS)} SELECT column_name AS feature, * EXCLUDE (column_name) FROM rank_bins"

INFORMATION_VALUE = f"""{_fit_woe_sql(_CLEAN_PAYMENTS)}
SELECT column_name AS feature,
    CASE WHEN n IS NULL THEN 'no_rows' WHEN count(bin) = 0 THEN 'one_class' ELSE 'ok' END AS status,
    coalesce(n, 0) AS used_rows, (SELECT count(*) FROM payments) - coalesce(n, 0) AS dropped_rows,
    count(bin)::INT AS bin_count, coalesce(sum(iv_term), 0) AS iv
FROM (SELECT unnest(['amount', 'trans_hour']) AS column_name)
LEFT JOIN sizes USING (column_name) LEFT JOIN rank_bins USING (column_name) GROUP BY column_name, n"""

WOE_ENCODE_RANKS = rank_woe_encode_sql(_CLEAN_PAYMENTS)

WOE_VALUE_BINS = f"""{_fit_woe_sql(_CLEAN_PAYMENTS)}
SELECT column_name AS feature, bin, edges[bin - 1] AS lower_edge, edges[bin] AS upper_edge,
    total_count, good_count, bad_count, woe
FROM value_bins JOIN limits USING (column_name)"""

WOE_ENCODE_FEED = value_woe_encode_sql(
    _CLEAN_PAYMENTS, clean_payments_sql("payment_feed")
)

WOE_CATEGORIES = f"""
WITH binned AS (SELECT *, x AS bin FROM {unpivot_categories_sql("payments", "fraud_result")})
SELECT column_name, bin AS category, total_count, good_count, bad_count, woe, iv_term,
    sum(iv_term) OVER (PARTITION BY column_name) AS column_iv
FROM {woe_sql("binned")}"""
