"""Batch DuckDB SQL equivalents of the `incremental` job outputs after all input has been processed."""

from routerisk.plans.dashboard_sql import ALERT_TEXT
from routerisk.plans.evaluation_sql import ALARM_METRICS, PREDICTION_CTES
from routerisk.plans.features_sql import CELL_LOAD, build_feature_ctes, routed_rows_sql
from routerisk.plans.intake_sql import CHANNELS

_PAYMENT_COLUMNS = "txn_id, step, type, amount, name_orig, name_dest"
_ROUTED_PAYMENT_COLUMNS = (
    f"{_PAYMENT_COLUMNS}, route_id, provider_id, timed_out, failure_risk"
)
_DAY_EXPR = "(step - (step % 24 + 24) % 24) // 24"

CORRECTED_PAYMENTS = f"""
SELECT DISTINCT {_ROUTED_PAYMENT_COLUMNS}, NULL::BIGINT AS last_change_id
FROM routed_payments ANTI JOIN payment_corrections USING (txn_id)
UNION ALL
SELECT {_ROUTED_PAYMENT_COLUMNS}, change_id FROM payment_corrections
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_delete
"""

CORRECTED_CELL_LOAD = CELL_LOAD.replace("routed_payments", f"({CORRECTED_PAYMENTS})")

CURRENT_FORECAST = """
SELECT * EXCLUDE (row_no, issued_step), issued_step, row_no FROM forecast_rows
WHERE route IS NOT NULL AND channel IS NOT NULL AND time_window_label IS NOT NULL AND provider IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY route, channel, time_window_label, provider
                               ORDER BY issued_step DESC NULLS LAST, row_no DESC)
"""

LANDED_PAYMENTS = f"""
SELECT DISTINCT {_PAYMENT_COLUMNS}, {_DAY_EXPR} AS day_no FROM payments
WHERE step IS NOT NULL AND type IN {CHANNELS} AND (amount IS NULL OR isfinite(amount))
"""

ROUTE_STRESS = f"""{build_feature_ctes()}
SELECT route_id, hour_of_day, count(*) AS n_payments, stress_score, band FROM banded GROUP BY ALL
"""

ROUTE_HEALTH = f"""
SELECT route_id, window_start, count(*) AS n_payments, count(*) FILTER (failure_risk = 'High') AS n_high,
       count(*) FILTER (timed_out) AS n_timeouts, avg((NOT timed_out)::INT) AS success_rate,
       count(*) FILTER (received_at >= TIMESTAMP '2025-03-01' + to_hours(window_start + 3)) AS n_late
FROM ({routed_rows_sql()}) GROUP BY route_id, window_start
"""

SLIDING_PROVIDER_LOAD = """
SELECT provider_id, first_step, count(*) AS provider_load, count(DISTINCT route_id) AS n_routes
FROM (SELECT *, unnest([step - 2, step - 1, step]) AS first_step FROM routed_payments
      WHERE route_id IS NOT NULL AND provider_id IS NOT NULL AND step IS NOT NULL)
GROUP BY provider_id, first_step
"""

DISTINCT_ALERTS = f"""
SELECT DISTINCT issued_step, {ALERT_TEXT} AS message
FROM forecast_rows WHERE failure_risk = 'High' AND issued_step IS NOT NULL
"""

DAILY_MODEL_QUALITY = f"""{PREDICTION_CTES}
SELECT model_name, {_DAY_EXPR} AS day_no, avg((predicted_risk = actual_risk)::INT) AS accuracy, {ALARM_METRICS}
FROM audited WHERE step IS NOT NULL GROUP BY 1, 2
"""
