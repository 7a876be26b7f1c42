"""DuckDB reference queries for the `dashboard` module."""

from routerisk.plans.intake_sql import LEVELS
from routerisk.plans.training_sql import LEVEL_COUNTS

ALERT_TEXT = """
concat('Channel: ', channel, ' | Route: ', route, ' | Provider: ', provider, ' | Time Window: ', time_window_label,
       ' | Risk: High', chr(10), 'Reason: ', reason, chr(10), 'Action: ', recommended_action)"""

_RISK_COUNTS = f"{LEVEL_COUNTS}, count(*) AS n_total"

_FILTER_JOIN = """
saved_filters JOIN forecast_rows
  ON list_contains(coalesce(risk_list, ['High', 'Medium']), failure_risk)
 AND (route_list IS NULL OR list_contains(route_list, route))
 AND (channel_list IS NULL OR list_contains(channel_list, channel))
 AND (window_list IS NULL OR list_contains(window_list, time_window_label))"""

_RISK_CROSSTAB_TEMPLATE = f"""
SELECT {{0}}, n_high AS High, n_medium AS Medium, n_low AS Low
FROM (SELECT {{0}}, {LEVEL_COUNTS} FROM forecast_rows WHERE {{0}} IS NOT NULL GROUP BY 1)
"""

DASHBOARD_PANELS = f"""
SELECT 'kpi' AS panel, 'all' AS item, {_RISK_COUNTS} FROM forecast_rows
UNION ALL SELECT 'route', route, {_RISK_COUNTS} FROM forecast_rows WHERE route IS NOT NULL GROUP BY 2
UNION ALL SELECT 'window', time_window_label, {_RISK_COUNTS}
          FROM forecast_rows WHERE time_window_label IS NOT NULL GROUP BY 2
UNION ALL SELECT 'shown', 'default', {_RISK_COUNTS} FROM forecast_rows WHERE failure_risk IN ('High', 'Medium')
"""

FORECAST_AS_LOADED = """
SELECT nullif(COLUMNS('^(route|channel|time_window_label|provider|failure_risk)$'), ''), transaction_count,
       nullif(COLUMNS('_(ratio|pct)$'), 'nan'::DOUBLE), nullif(COLUMNS('^(reason|recommended_action)$'), '')
FROM forecast_rows
"""

RISK_KPIS = f"""
SELECT {_RISK_COUNTS},
       round_even(100 * n_high / nullif(n_total, 0), 0)::INT AS pct_high,
       round_even(100 * n_medium / nullif(n_total, 0), 0)::INT AS pct_medium,
       round_even(100 * n_low / nullif(n_total, 0), 0)::INT AS pct_low
FROM forecast_rows
"""

RISK_BY_ROUTE = _RISK_CROSSTAB_TEMPLATE.format("route")

RISK_BY_WINDOW = _RISK_CROSSTAB_TEMPLATE.format("time_window_label")

FILTER_OPTIONS = """
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY choice))::INT AS sort_position FROM (
    SELECT 'route' AS dimension, route AS choice FROM forecast_rows
    UNION SELECT 'channel', channel FROM forecast_rows
    UNION SELECT 'window', time_window_label FROM forecast_rows
) WHERE choice IS NOT NULL
"""

FILTERED_FORECAST = f"SELECT filter_id, row_no, route, channel, time_window_label, failure_risk FROM {_FILTER_JOIN}"

FORECAST_BY_SEVERITY = f"""
SELECT row_no, row_number() OVER (ORDER BY severity, row_no) - 1 AS sort_position, severity,
       * EXCLUDE (row_no, issued_step, severity)
FROM (SELECT *, list_position(['High', 'Medium', 'Low'], failure_risk) - 1 AS severity
      FROM forecast_rows WHERE failure_risk IN {LEVELS})
"""

ALERT_MESSAGES = f"""
SELECT (row_number() OVER (ORDER BY row_no))::INT AS alert_no, row_no, {ALERT_TEXT} AS message
FROM forecast_rows WHERE failure_risk = 'High' QUALIFY alert_no <= 8
"""

HIGH_RISK_ALERTS = f"""
SELECT filter_id, (row_number() OVER (PARTITION BY filter_id ORDER BY row_no))::INT AS alert_no, row_no,
       {ALERT_TEXT} AS message
FROM {_FILTER_JOIN} WHERE failure_risk = 'High' QUALIFY alert_no <= 8
"""
