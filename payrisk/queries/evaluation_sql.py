"""DuckDB reference SQL for the exact evaluation queries."""

_VALID_SCORES_CTE = "WITH kept AS (FROM holdout_scores WHERE is_high_risk IN (0, 1) AND isfinite(probability))"

CLASSIFICATION_METRICS = f"""{_VALID_SCORES_CTE}
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (
    SELECT session_no, model_family,
        count(*) FILTER (probability > 0.5 AND is_high_risk = 1) AS tp,
        count(*) FILTER (probability > 0.5 AND is_high_risk = 0) AS fp,
        count(*) FILTER (probability <= 0.5 AND is_high_risk = 1) AS fn,
        count(*) FILTER (probability <= 0.5 AND is_high_risk = 0) AS tn
    FROM kept GROUP BY ALL)"""

ROC_AUC = f"""{_VALID_SCORES_CTE}
SELECT session_no, model_family, count(*) FILTER (is_high_risk = 1) AS positive_count,
    count(*) FILTER (is_high_risk = 0) AS negative_count,
    (sum(mid_rank * is_high_risk) - positive_count * (positive_count + 1) / 2)
        / nullif(positive_count * negative_count, 0) AS roc_auc
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank FROM kept
      WINDOW rising AS (PARTITION BY session_no, model_family ORDER BY probability))
GROUP BY session_no, model_family"""

ROC_CURVE = f"""{_VALID_SCORES_CTE}
SELECT DISTINCT session_no, model_family, probability AS threshold,
    (sum(is_high_risk) OVER falling)::BIGINT AS tp, (sum(1 - is_high_risk) OVER falling)::BIGINT AS fp,
    tp / nullif(sum(is_high_risk) OVER model, 0) AS true_positive_rate,
    fp / nullif(sum(1 - is_high_risk) OVER model, 0) AS false_positive_rate, tp / (tp + fp) AS "precision"
FROM kept
WINDOW model AS (PARTITION BY session_no, model_family),
    falling AS (PARTITION BY session_no, model_family ORDER BY probability DESC)"""

BEST_CUTOFFS = f"""
SELECT session_no, model_family, max(gap) AS ks, arg_max(threshold, (gap, threshold)) AS ks_threshold,
    max(score) AS f1, arg_max(threshold, (score, threshold)) AS f1_threshold
FROM (SELECT *, true_positive_rate - false_positive_rate AS gap,
        2 * tp / (tp + fp + max(tp) OVER (PARTITION BY session_no, model_family)) AS score
      FROM ({ROC_CURVE}))
WHERE gap IS NOT NULL GROUP BY ALL"""

CALIBRATION_TABLE = f"""{_VALID_SCORES_CTE}
SELECT session_no, model_family, least(floor(probability * 10) + 1, 10)::INT AS band, count(*) AS row_count,
    avg(probability) AS mean_probability, avg(is_high_risk) AS observed_rate,
    avg((probability - is_high_risk) ** 2) AS brier_score
FROM kept WHERE probability BETWEEN 0 AND 1 GROUP BY ALL"""

BEST_MODEL_PER_SESSION = f"""
WITH winners AS (
    SELECT session_no, model_family AS best_family, f1 AS best_f1 FROM ({CLASSIFICATION_METRICS}) WHERE f1 > 0
    QUALIFY row_number() OVER (PARTITION BY session_no ORDER BY f1 DESC,
        list_position(['LogisticRegression', 'DecisionTree', 'RandomForest'], model_family), model_family) = 1)
SELECT * FROM (SELECT DISTINCT session_no FROM holdout_scores)
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY session_no)::INT AS model_version FROM winners) USING (session_no)"""
