"""DuckDB reference SQL for the training queries that involve no random sampling or model fitting."""

from payrisk.queries.common_sql import VALUE_BIN, value_edges_sql, woe_sql
from payrisk.queries.loading_sql import LATEST_SNAPSHOT_LOAD

_LABELLED_CTE = (
    f"WITH labelled AS (FROM ({LATEST_SNAPSHOT_LOAD}) WHERE is_high_risk IN (0, 1))"
)

FEATURE_SLOTS_CTE = f"""{_LABELLED_CTE},
slots AS (
    SELECT example_id, is_high_risk, generate_subscripts(features, 1)::INT AS column_name, unnest(features) AS x
    FROM labelled WHERE len(features) = 57 AND len(list_filter(features, lambda f: isfinite(f))) = 57)"""

FEATURE_CORRELATIONS = f"""{FEATURE_SLOTS_CTE},
shifted AS (SELECT * REPLACE (x - min(x) OVER (PARTITION BY column_name) AS x) FROM slots)
SELECT a.column_name AS slot_a, b.column_name AS slot_b,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM shifted a JOIN shifted b ON a.example_id = b.example_id AND a.column_name < b.column_name GROUP BY ALL"""

IV_FEATURE_SELECTION = f"""{FEATURE_SLOTS_CTE},
binned AS (SELECT *, {VALUE_BIN} AS bin FROM slots JOIN {value_edges_sql("slots")} USING (column_name))
SELECT *, row_number() OVER (ORDER BY round(iv, 9) DESC, slot)::INT AS iv_rank, iv >= 0.02 AS is_selected FROM (
    SELECT column_name::INT AS slot, coalesce(sum(iv_term), 0) AS iv
    FROM range(1, 58) every_slot(column_name) LEFT JOIN {woe_sql("binned", "is_high_risk")} USING (column_name)
    GROUP BY ALL)"""

BALANCED_CLASS_WEIGHTS = f"""{_LABELLED_CTE}
SELECT example_id, is_high_risk,
    count(*) OVER () / (count(DISTINCT is_high_risk) OVER () * count(*) OVER (PARTITION BY is_high_risk)) AS weight
FROM labelled"""

STRATIFIED_FOLDS = f"""{_LABELLED_CTE},
dealt AS (
    SELECT is_high_risk, ((row_number() OVER (ORDER BY first_id) - 1) % 10)::INT AS fold
    FROM (SELECT is_high_risk, min(example_id) OVER (PARTITION BY is_high_risk) AS first_id FROM labelled))
SELECT example_id, is_high_risk, fold
FROM (SELECT *, row_number() OVER (PARTITION BY is_high_risk ORDER BY example_id) AS place FROM labelled)
JOIN (SELECT *, row_number() OVER (PARTITION BY is_high_risk ORDER BY fold) AS place FROM dealt)
USING (is_high_risk, place)"""
