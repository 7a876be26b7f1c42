"""DuckDB SQL equivalents of the `evaluation` plans."""

from routerisk.plans.intake_sql import LEVELS

PREDICTION_CTES = f"""
WITH predictions AS (
    SELECT *, CASE greatest(p_high, p_low, p_medium) WHEN p_high THEN 'High' WHEN p_low THEN 'Low'
                   ELSE 'Medium' END AS predicted_risk
    FROM model_scores WHERE isfinite(p_high) AND isfinite(p_low) AND isfinite(p_medium)
), audited AS (SELECT * FROM predictions WHERE actual_risk IN {LEVELS}),
per_class AS (
    SELECT *, unnest(['High', 'Low', 'Medium']) AS risk_class, unnest([p_high, p_low, p_medium]) AS p FROM audited
)"""

_ALARM_RATES = "fp / nullif(fp + tn, 0) AS false_alarm_rate, fn / nullif(fn + tp, 0) AS missed_incident_rate"

ALARM_METRICS = f"""
    count(*) FILTER (predicted_risk = 'High' AND actual_risk = 'High') AS tp,
    count(*) FILTER (predicted_risk = 'High' AND actual_risk <> 'High') AS fp,
    count(*) FILTER (predicted_risk <> 'High' AND actual_risk = 'High') AS fn,
    count(*) FILTER (predicted_risk <> 'High' AND actual_risk <> 'High') AS tn,
    {_ALARM_RATES}
"""

CONFUSION_MATRIX = f"""{PREDICTION_CTES},
grid AS (
    SELECT *, unnest(['High', 'Medium', 'Low']) AS predicted_risk
    FROM (SELECT DISTINCT model_name, risk_class AS actual_risk FROM per_class)
)
SELECT model_name, actual_risk, predicted_risk, count(txn_id) AS n
FROM grid LEFT JOIN audited USING (model_name, actual_risk, predicted_risk) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""{PREDICTION_CTES},
classes AS (
    SELECT model_name, risk_class AS item,
           coalesce(avg((actual_risk = risk_class)::INT) FILTER (predicted_risk = risk_class), 0) AS "precision",
           coalesce(avg((predicted_risk = risk_class)::INT) FILTER (actual_risk = risk_class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (actual_risk = risk_class) AS support,
           avg((predicted_risk = actual_risk)::INT) AS accuracy
    FROM per_class GROUP BY model_name, risk_class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
"""

WEIGHTED_ROC_AUC = f"""{PREDICTION_CTES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, risk_class ORDER BY p)
              + (count(*) OVER (PARTITION BY model_name, risk_class, p) - 1) / 2 AS mid_rank
    FROM per_class
), classes AS (
    SELECT model_name, risk_class, count(*) FILTER (actual_risk = risk_class) AS support,
           (sum(mid_rank) FILTER (actual_risk = risk_class) - support * (support + 1) / 2)
               / nullif(support * (count(*) - support), 0) AS auc
    FROM ranked GROUP BY model_name, risk_class
)
SELECT *, sum(auc * support) OVER model / sum(support) FILTER (auc IS NOT NULL) OVER model AS weighted_auc
FROM classes WINDOW model AS (PARTITION BY model_name)
"""

MODEL_COMPARISON = f"""{PREDICTION_CTES},
models AS (
    SELECT *, max(roc_auc) OVER () - roc_auc <= 0.005 + 1e-12 AS contender
    FROM (SELECT model_name, count(*) AS n, avg((predicted_risk = actual_risk)::INT) AS accuracy, {ALARM_METRICS}
          FROM audited GROUP BY model_name)
    JOIN (SELECT model_name, max(weighted_auc) AS roc_auc FROM ({WEIGHTED_ROC_AUC}) GROUP BY 1) USING (model_name)
)
SELECT model_name, n, roc_auc, accuracy, false_alarm_rate, missed_incident_rate,
       contender IS TRUE AND 1 = row_number() OVER (
           PARTITION BY contender ORDER BY false_alarm_rate, round(roc_auc, 12) DESC, model_name) AS selected
FROM models
"""

HIGH_RISK_RATES = f"{PREDICTION_CTES} SELECT model_name, {ALARM_METRICS} FROM audited GROUP BY model_name"

HIGH_RISK_RATES_BY_ROUTE = f"""{PREDICTION_CTES}
SELECT model_name, route_id, type, {ALARM_METRICS}
FROM audited WHERE route_id IS NOT NULL AND type IS NOT NULL GROUP BY model_name, route_id, type
"""

ALERT_THRESHOLD_SWEEP = f"""{PREDICTION_CTES}
SELECT *, {_ALARM_RATES} FROM (
    SELECT DISTINCT model_name, dense_rank() OVER raised AS threshold_rank, p_high AS threshold,
           count(*) FILTER (actual_risk = 'High') OVER raised AS tp,
           count(*) FILTER (actual_risk <> 'High') OVER raised AS fp,
           count(*) FILTER (actual_risk = 'High') OVER (PARTITION BY model_name) - tp AS fn,
           count(*) FILTER (actual_risk <> 'High') OVER (PARTITION BY model_name) - fp AS tn
    FROM audited WINDOW raised AS (PARTITION BY model_name ORDER BY p_high DESC)
)
"""

SCORE_CALIBRATION = f"""{PREDICTION_CTES}
SELECT model_name, risk_class, least(greatest(floor(10 * p), 0), 9)::INT AS bin, count(*) AS n,
       avg(p) AS mean_probability, avg((actual_risk = risk_class)::INT) AS actual_share
FROM per_class GROUP BY 1, 2, 3
"""

MODEL_DISAGREEMENT = f"""{PREDICTION_CTES},
once AS (SELECT DISTINCT txn_id, model_name, predicted_risk, actual_risk FROM predictions)
SELECT a.model_name AS model_a, b.model_name AS model_b, a.predicted_risk AS risk_a, b.predicted_risk AS risk_b,
       count(*) AS n, count(*) FILTER (a.predicted_risk = a.actual_risk) AS n_a_right,
       count(*) FILTER (b.predicted_risk = b.actual_risk) AS n_b_right
FROM once a JOIN once b ON a.txn_id = b.txn_id AND a.model_name < b.model_name GROUP BY 1, 2, 3, 4
"""
