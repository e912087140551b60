"""Shared DuckDB SQL fragments for the reference queries. Timestamps are timezone-naive and in UTC."""

from __future__ import annotations

CATEGORY_COLUMNS_SQL = (
    "currency_code, provider_id, product_id, product_category, channel_id"
)

AMOUNT_AGGREGATES = """
    coalesce(sum(amount), 0) AS total_amount, avg(amount) AS avg_amount, count(amount) AS trans_count,
    coalesce(stddev_samp(amount), 0) AS amount_std, min(amount) AS min_amount, max(amount) AS max_amount"""

SNAPSHOT_TIMESTAMP = "TIMESTAMP '2025-07-02 02:13:00'"

_START_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"


def clean_payments_sql(table: str) -> str:
    """Return SQL that replaces non-finite monetary values with null and adds ``started`` and ``trans_hour``."""
    return f"""(
    SELECT *, hour(started)::INT AS trans_hour FROM (
        SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount,
                          if(isfinite(txn_value), txn_value, NULL) AS txn_value),
            CASE WHEN regexp_full_match(transaction_start_time, '{_START_TIME_PATTERN}')
                  AND transaction_start_time NOT LIKE '0000%'
            THEN try_strptime(transaction_start_time[:19], '%Y-%m-%dT%H:%M:%S') - to_minutes(coalesce(
                if(transaction_start_time[20] = '-', -1, 1) * (60 * try_cast(transaction_start_time[21:22] AS INT)
                    + try_cast(transaction_start_time[24:25] AS INT)), 0)) END AS started
        FROM {table}))"""


def unpivot_sql(
    source: str, columns: str, template: str = "{}::DOUBLE", keep: str = ""
) -> str:
    """Return SQL that unpivots ``columns`` into ``column_name``, ``column_no`` and ``x``, including nulls."""
    selects = (
        f"SELECT '{name}' AS column_name, {column_no} AS column_no, {template.format(name)} AS x, {keep} FROM source"
        for column_no, name in enumerate(columns.split(", "), 1)
    )
    return f"(WITH source AS (FROM {source}) {' UNION ALL '.join(selects)})"


def unpivot_categories_sql(table: str, keep: str = "") -> str:
    return unpivot_sql(table, CATEGORY_COLUMNS_SQL, "coalesce({}, 'missing')", keep)


def rank_bin_sql(rank: str, count: str) -> str:
    return f"greatest(1, ceil(5 * ({rank} - 1) / greatest({count} - 1, 1)))::INT"


def value_edges_sql(source: str) -> str:
    """Return SQL for the ``edges`` per ``column_name``: the distinct rank-bin maxima of ``x``, except the largest."""
    bin_no = rank_bin_sql(
        "row_number() OVER (PARTITION BY column_name ORDER BY x)", "count(*) OVER own"
    )
    return f"""(
    SELECT column_name, list_sort(list(DISTINCT top))[:-2] AS edges FROM (
        SELECT column_name, max(x) AS top FROM (
            SELECT column_name, x, {bin_no} AS bin
            FROM {source} WHERE x IS NOT NULL WINDOW own AS (PARTITION BY column_name))
        GROUP BY column_name, bin)
    GROUP BY column_name)"""


VALUE_BIN = "if(x IS NULL, NULL, 1 + coalesce(len(list_filter(edges, lambda edge: edge < x)), 0))::INT"


def woe_sql(binned: str, label: str = "fraud_result") -> str:
    """Return SQL for counts, rates, WoE and IV term per ``column_name`` and ``bin``, excluding single-class columns."""
    return f"""(
    SELECT *, if(good_rate > 0 AND bad_rate > 0, ln(good_rate / bad_rate), 0) AS woe,
        (good_rate - bad_rate) * woe AS iv_term
    FROM (
        SELECT *, good_count / nullif(sum(good_count) OVER own, 0) AS good_rate,
            bad_count / nullif(sum(bad_count) OVER own, 0) AS bad_rate
        FROM (SELECT column_name, bin, count(*) AS total_count, count(*) FILTER ({label} = 0) AS good_count,
                count(*) FILTER ({label} = 1) AS bad_count
              FROM {binned} WHERE {label} IN (0, 1) GROUP BY ALL)
        WINDOW own AS (PARTITION BY column_name))
    WHERE good_rate + bad_rate IS NOT NULL)"""


def bin_by_baseline_sql(source: str) -> str:
    """Return SQL for ``column_name``, ``bin`` and ``is_new``, using bin edges from the baseline (``NOT is_new``)."""
    return f"""SELECT column_name, {VALUE_BIN}::VARCHAR AS bin, is_new
        FROM {source} LEFT JOIN {value_edges_sql(f"(FROM {source} WHERE NOT is_new)")} USING (column_name)"""


def psi_sql(binned: str) -> str:
    """Return SQL for the population stability index (PSI) per ``column_name``.

    ``unseen_share`` is the fraction of new rows that fall in bins with no baseline rows.
    """
    return f"""
    SELECT column_name, sum(if(p > 0 AND f > 0, (f - p) * ln(f / p), 0)) AS stability_index,
        sum(if(p = 0, f, 0)) AS unseen_share
    FROM (
        SELECT column_name, old_rows / greatest(sum(old_rows) OVER own, 1) AS p,
            new_rows / greatest(sum(new_rows) OVER own, 1) AS f
        FROM (SELECT column_name, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
              FROM ({binned}) GROUP BY column_name, bin)
        WINDOW own AS (PARTITION BY column_name))
    GROUP BY column_name"""
