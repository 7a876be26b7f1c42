"""DuckDB SQL equivalents of the `forecasting` plans that do not require a model."""

from routerisk.plans.evaluation_sql import PREDICTION_CTES
from routerisk.plans.features_sql import build_feature_ctes, routed_rows_sql
from routerisk.plans.intake_sql import LEVELS
from routerisk.plans.training_sql import LEVEL_COUNTS


def _most_frequent_risk_sql(risk_col: str) -> str:
    n_high, n_medium, n_low = (
        f"count(*) FILTER ({risk_col} = '{level}')"
        for level in ("High", "Medium", "Low")
    )
    return f"CASE greatest({n_high}, {n_medium}, {n_low}) WHEN {n_high} THEN 'High' WHEN {n_medium} THEN 'Medium' ELSE 'Low' END"


_SPIKE_CTES = f"""{PREDICTION_CTES},
placed AS ({routed_rows_sql("(SELECT *, NULL::DOUBLE AS amount FROM predictions)")}),
spiked AS (
    SELECT * FROM placed JOIN (
        SELECT model_name, route_id, time_window,
               count(*) / avg(count(*)) OVER (PARTITION BY model_name, route_id) AS spike
        FROM placed GROUP BY 1, 2, 3
    ) USING (model_name, route_id, time_window)
)"""

_FORECAST_METRICS = f"""
    {_most_frequent_risk_sql("predicted_risk")} AS failure_risk, count(*) AS transaction_count, max(spike) AS volume_spike_ratio,
    100 * avg(timed_out::INT) AS timeout_rate_pct, 100 - timeout_rate_pct AS success_rate_pct
"""

ROUTE_FORECAST = f"""{_SPIKE_CTES}
SELECT model_name, route_id AS route, type AS channel, time_window_label, provider_id AS provider, {_FORECAST_METRICS}
FROM spiked WHERE type IS NOT NULL AND provider_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""

MAIN_PROVIDER_FORECAST = f"""{_SPIKE_CTES}
SELECT model_name, route_id AS route, type AS channel, time_window_label,
       first(provider_id ORDER BY carried DESC, provider_id) AS provider, {_FORECAST_METRICS}
FROM (SELECT *, count(provider_id) OVER (PARTITION BY model_name, route_id, type, time_window, provider_id) AS carried
      FROM spiked WHERE type IS NOT NULL)
GROUP BY 1, 2, 3, 4
"""

REASON_AND_ACTION = f"""{build_feature_ctes()},
signals AS (
    SELECT route_id AS route, type AS channel, time_window_label, provider_id AS provider,
           {_most_frequent_risk_sql("failure_risk")} AS failure_risk, avg(volume_spike_ratio) AS volume_spike_ratio,
           avg(rolling_failure_rate) AS rolling_failure_rate, avg(provider_load_norm) AS provider_load_norm,
           avg(route_fragility) AS route_fragility, avg(timeout_rate) AS timeout_rate
    FROM features WHERE type IS NOT NULL AND provider_id IS NOT NULL AND features.failure_risk IN {LEVELS}
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (advice), advice[1] AS reason, advice[2] AS recommended_action FROM (
    SELECT *, CASE
        WHEN failure_risk = 'Low' THEN ['Normal conditions', 'No action needed']
        WHEN volume_spike_ratio >= 1.5 THEN ['Volume spike on the route', 'Consider shifting traffic to calmer routes']
        WHEN rolling_failure_rate >= 0.6
            THEN ['High rolling failure rate: sustained stress', 'Escalate to the route owner']
        WHEN round(provider_load_norm, 12) >= 0.8 THEN ['Heavy provider load', 'Check the provider''s capacity']
        WHEN route_fragility >= 0.5 THEN ['High route fragility', 'Prepare a fallback route']
        WHEN timeout_rate >= 0.15 THEN ['Elevated timeout rate', 'Check switch and network health']
        ELSE ['No single signal stands out', 'Keep monitoring'] END AS advice
    FROM signals
)
"""

FORECAST_RISK_CHANGES = f"""
SELECT row_no, route, channel, time_window_label, provider, issued_step,
       lag(failure_risk) OVER (PARTITION BY route, channel, time_window_label, provider ORDER BY issued_step, row_no)
           AS previous_risk,
       failure_risk, if(failure_risk = 'High' OR previous_risk = 'Low', 'up', 'down') AS direction
FROM forecast_rows
WHERE route IS NOT NULL AND channel IS NOT NULL AND time_window_label IS NOT NULL AND provider IS NOT NULL
  AND issued_step IS NOT NULL AND failure_risk IN {LEVELS}
QUALIFY previous_risk <> failure_risk
"""

FORECAST_VS_OUTCOMES = f"""
SELECT route_id, forecast_risk, count(*) AS n_payments, {LEVEL_COUNTS}, count(*) FILTER (timed_out) AS n_timeouts
FROM (
    SELECT p.*, coalesce((
        SELECT first(f.failure_risk ORDER BY f.issued_step DESC, f.row_no DESC) FROM forecast_rows f
        WHERE f.route = p.route_id AND f.channel = p.type AND f.provider = p.provider_id
          AND f.time_window_label = p.time_window_label AND f.issued_step < p.step AND f.failure_risk IN {LEVELS}
    ), 'None') AS forecast_risk
    FROM ({routed_rows_sql()}) p
) GROUP BY route_id, forecast_risk
"""
