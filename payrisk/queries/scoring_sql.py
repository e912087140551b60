"""DuckDB reference SQL for the scoring queries, using the stored models."""

from payrisk.queries.common_sql import bin_by_baseline_sql, psi_sql
from payrisk.queries.features_sql import CATEGORY_VOCABULARY, FEED_FEATURE_TABLE
from payrisk.queries.training_sql import FEATURE_SLOTS_CTE
from payrisk.schema import AGGREGATE_COLUMNS, REQUEST_FIELDS, BASELINE_FEATURES

_JSON_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_WEIGHTS = "(FROM model_weights WHERE isfinite(weight))"
_INTERCEPT = (
    f"coalesce((SELECT weight FROM {_WEIGHTS} WHERE feature = '(intercept)'), 0)"
)
_PREDICTION_COLUMNS = """if(status = 'scored', 1 / (1 + exp(least(-z, 709))), NULL) AS risk_probability,
    if(status = 'scored', z > 0, NULL)::INT AS prediction"""

_REQUEST_FIELDS_CTE = f"""
objects AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(request_body)
        THEN if(json_type(request_body) = 'OBJECT', request_body, NULL) END AS body
    FROM score_requests),
members AS (
    SELECT request_id, feature, arg_max(coalesce(member::VARCHAR, 'null'), place) AS written FROM (
        SELECT request_id, unnest(json_keys(body)) AS feature, unnest(json_extract(body, '$.*')) AS member,
            generate_subscripts(json_keys(body), 1) AS place
        FROM objects)
    GROUP BY ALL),
fields AS (
    SELECT request_id, feature, body IS NULL AS is_bad_json,
        CASE WHEN written IS NULL OR written = 'false' THEN 0 WHEN written = 'true' THEN 1
            WHEN regexp_full_match(written, '"?{_JSON_NUMBER_PATTERN}"?') THEN try_cast(trim(written, '"') AS DOUBLE) END AS x,
        NOT coalesce(isfinite(x), written = 'null') AS is_bad
    FROM (SELECT *, unnest({list(REQUEST_FIELDS)}) AS feature FROM objects)
    LEFT JOIN members USING (request_id, feature)),
statuses AS (
    SELECT request_id, CASE WHEN bool_or(is_bad_json) THEN 'bad_json' WHEN bool_or(is_bad) THEN 'bad_field'
        WHEN bool_or(x IS NULL) THEN 'null_feature' ELSE 'scored' END AS status
    FROM fields GROUP BY request_id),
scorable AS (SELECT request_id FROM statuses WHERE status = 'scored')"""

_FIELD_COLUMNS = ", ".join(
    f"max(x) FILTER (feature = '{name}' AND status NOT LIKE 'bad%') AS {name.lower()}"
    for name in REQUEST_FIELDS
)

VALIDATE_REQUESTS = f"""WITH {_REQUEST_FIELDS_CTE}
SELECT request_id, if(status LIKE 'bad%', status, 'valid') AS status,
    coalesce(list(feature ORDER BY feature) FILTER (is_bad), []) AS bad_fields, {_FIELD_COLUMNS}
FROM fields JOIN statuses USING (request_id) GROUP BY request_id, statuses.status"""

ALIGN_REQUEST_FEATURES = f"""WITH {_REQUEST_FIELDS_CTE}
SELECT request_id, list(coalesce(x, 0) ORDER BY slot) AS features
FROM scorable JOIN model_weights ON feature <> '(intercept)' LEFT JOIN fields USING (request_id, feature)
GROUP BY request_id"""

SCORE_REQUESTS_BATCH = f"""WITH {_REQUEST_FIELDS_CTE}
SELECT request_id, status, {_PREDICTION_COLUMNS} FROM statuses JOIN (
    SELECT request_id, {_INTERCEPT} + coalesce(sum(weight * x), 0) AS z
    FROM fields LEFT JOIN {_WEIGHTS} USING (feature) GROUP BY request_id) USING (request_id)"""

SCORE_REQUESTS_FOREST = f"""WITH RECURSIVE {_REQUEST_FIELDS_CTE},
walks AS (
    SELECT request_id, node_id AS root_id, model_nodes.* FROM scorable JOIN model_nodes ON node_depth = 0
    UNION ALL
    SELECT request_id, root_id, child.*
    FROM walks LEFT JOIN fields USING (request_id, feature)
    JOIN model_nodes child ON child.node_id = if(coalesce(x, 0) <= walks.threshold, walks.left_id, walks.right_id)
    WHERE walks.feature IS NOT NULL AND NOT isnan(walks.threshold) AND child.node_depth > walks.node_depth)
SELECT request_id, avg(share) FILTER (isfinite(share)) AS risk_probability, (risk_probability > 0.5)::INT AS prediction
FROM scorable
LEFT JOIN (SELECT request_id, arg_max(risk_share, node_depth) AS share FROM walks GROUP BY request_id, root_id)
USING (request_id) GROUP BY request_id"""

SCORE_CONTRIBUTIONS = f"""WITH {_REQUEST_FIELDS_CTE}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY x * weight DESC, slot)::INT AS reason_rank,
    feature, x AS feature_value, x * weight AS contribution
FROM scorable JOIN fields USING (request_id) JOIN {_WEIGHTS} USING (feature)
WHERE x * weight > 0 QUALIFY reason_rank <= 3"""

REQUEST_FEATURE_DRIFT = f"""{FEATURE_SLOTS_CTE}, {_REQUEST_FIELDS_CTE},
compared AS (
    SELECT feature AS column_name, x, false AS is_new
    FROM (SELECT {list(BASELINE_FEATURES)}[column_name] AS feature, x FROM slots) WHERE feature IN {REQUEST_FIELDS}
    UNION ALL SELECT feature, x, true FROM scorable JOIN fields USING (request_id))
{psi_sql(bin_by_baseline_sql("compared"))}"""

_SHARED_FEATURE_NAMES = [
    "trans_day",
    "trans_month",
    "trans_year",
    *AGGREGATE_COLUMNS,
    "trans_hour_woe",
]

SCORE_FEED_PAYMENTS = f"""
WITH named AS (
    SELECT delivery_id,
        unnest({["Value", "CountryCode", "PricingStrategy", "Amount_woe", *_SHARED_FEATURE_NAMES]}
            || (SELECT list(indicator_name ORDER BY indicator_no) FROM ({CATEGORY_VOCABULARY}))) AS feature,
        unnest([value_scaled, country_scaled, pricing_scaled, amount_woe, {", ".join(_SHARED_FEATURE_NAMES)}] || indicators) AS x
    FROM ({FEED_FEATURE_TABLE}))
SELECT delivery_id, status, {_PREDICTION_COLUMNS} FROM (
    SELECT delivery_id, if(bool_or(x IS NULL), 'null_feature', 'scored') AS status,
        {_INTERCEPT} + coalesce(sum(weight * x), 0) AS z
    FROM named LEFT JOIN {_WEIGHTS} USING (feature) GROUP BY delivery_id)"""
