"""DuckDB reference SQL for the loading queries."""

from payrisk.schema import HEADER_NAMES, PAYMENT_COLUMNS

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_IS_DECIMAL = f"(regexp_full_match(field, '{_DECIMAL_PATTERN}') AND coalesce(isfinite(try_cast(field AS DOUBLE)), false))"
_IS_INT = (
    r"(regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS INT) IS NOT NULL)"
)
_HEADERS = list(HEADER_NAMES.values())

_PARSED_LINES_CTE = """
WITH split AS (
    SELECT *, CASE WHEN NOT regexp_full_match(line_text, '(("([^"]|"")*"|[^,"][^,]*|),)*"([^"]|"")*')
        THEN list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM export_lines),
files AS (
    SELECT file_name, line_text AS header, coalesce(if(line_text <> '', fields, NULL), []) AS names,
        list_has_all(names, ['CustomerId', 'Amount', 'TransactionStartTime']) AS is_usable
    FROM (SELECT DISTINCT file_name FROM split) LEFT JOIN (FROM split WHERE line_no = 1) USING (file_name)),
records AS (
    SELECT * REPLACE (list_transform(fields, lambda f: if(f IN ('', 'NA', 'NaN', 'null'), NULL, f)) AS fields)
    FROM split JOIN files USING (file_name) WHERE line_text <> '' AND line_text IS DISTINCT FROM header)"""


def _field_sql(header: str) -> str:
    return f"fields[list_position(names, '{header}')]"


def _has_invalid_field_sql(predicate: str, data_type: str) -> str:
    fields = ", ".join(
        _field_sql(column.header)
        for column in PAYMENT_COLUMNS
        if column.data_type == data_type
    )
    return f"len(list_filter([{fields}], lambda field: field IS NOT NULL AND NOT {predicate})) > 0"


_TYPED_FIELDS = ", ".join(
    f"if(status = 'ok', try_cast({_field_sql(header)} AS {data_type}), NULL) AS {name}"
    for name, header, data_type in PAYMENT_COLUMNS
)

INGEST_PAYMENT_EXPORTS = f"""{_PARSED_LINES_CTE}
SELECT file_name, line_no, status, {_TYPED_FIELDS} FROM (
    SELECT *, CASE WHEN NOT is_usable THEN 'missing_column'
        WHEN fields IS NULL OR len(fields) > len(names) THEN 'malformed'
        WHEN {_has_invalid_field_sql(_IS_DECIMAL, "double")} OR {_has_invalid_field_sql(_IS_INT, "int")} THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM records)"""

EXPORT_HEADER_CHECK = f"""{_PARSED_LINES_CTE}
SELECT file_name, len(names)::INT AS column_count,
    list_sort(list_filter({_HEADERS}, lambda h: NOT list_contains(names, h))) AS missing_columns,
    list_sort(list_distinct(list_filter(names, lambda h: NOT list_contains({_HEADERS}, h)))) AS unknown_columns,
    is_usable, (SELECT count(*) FROM records WHERE records.file_name = files.file_name) AS data_lines
FROM files"""

EXPORT_COLUMN_TYPES = rf"""{_PARSED_LINES_CTE},
kinds AS (
    SELECT header_name, CASE WHEN field IS NULL THEN 'null'
        WHEN regexp_full_match(field, '[+-]?\d{{1,18}}') THEN 'integer'
        WHEN {_IS_DECIMAL} THEN 'decimal' ELSE 'text' END AS kind
    FROM (SELECT header_name, fields[list_position(names, header_name)] AS field
          FROM (SELECT *, unnest(list_distinct(names)) AS header_name FROM records WHERE len(fields) <= len(names))))
SELECT header_name, count(*) FILTER (kind = 'null') AS null_count, count(*) FILTER (kind = 'integer') AS integer_count,
    count(*) FILTER (kind = 'decimal') AS decimal_count, count(*) FILTER (kind = 'text') AS text_count,
    CASE WHEN text_count > 0 THEN 'string' WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint'
        ELSE 'double' END AS inferred_type
FROM (SELECT DISTINCT unnest(names) AS header_name FROM files) LEFT JOIN kinds USING (header_name)
GROUP BY header_name"""

_IS_WRITTEN_AS_NULL = {"string": "{} = ''", "double": "isnan({})", "int": "false"}
_CSV_ROUND_TRIP_COLUMNS = ", ".join(
    f"if({_IS_WRITTEN_AS_NULL[data_type].format(name)}, NULL, {name}) AS {name}"
    for name, _, data_type in PAYMENT_COLUMNS
)

PAYMENTS_CSV_COPY = f"SELECT row_key, {_CSV_ROUND_TRIP_COLUMNS} FROM payments"

LATEST_SNAPSHOT_LOAD = """
SELECT * EXCLUDE (modified_at) FROM feature_snapshots
WHERE snapshot_name = (
    SELECT snapshot_name FROM feature_snapshots ORDER BY modified_at DESC, snapshot_name DESC LIMIT 1)"""

PAYMENTS_UPSERT = """
FROM (SELECT * EXCLUDE (row_key), 'payments' AS source_table, row_key AS source_key FROM payments
      UNION ALL SELECT * EXCLUDE (delivery_id, received_at), 'payment_feed', delivery_id FROM payment_feed)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_table = 'payments', source_key DESC) = 1"""
