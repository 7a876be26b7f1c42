"""DuckDB SQL equivalents of the `features` plans, computed at row level with standard window functions."""

from routerisk.config import MODEL_FEATURES
from routerisk.plans.intake_sql import LEVELS

_TIME_COLUMNS_TEMPLATE = """
    CASE WHEN isfinite(amount) AND amount > -1 THEN ln(1 + amount) END AS log_amount,
    ((step % 24 + 24) % 24)::INT AS hour_of_day,
    hour_of_day // 3 * 3 AS time_window,
    printf('%02d-%02d', time_window, time_window + 2) AS time_window_label,
    (CASE WHEN hour_of_day BETWEEN {0} AND {1} THEN 1.5 WHEN hour_of_day BETWEEN 9 AND 17 THEN 1.2
          WHEN hour_of_day IS NOT NULL THEN 0.7 END)::DOUBLE AS hour_risk_weight,
    (hour_of_day BETWEEN {0} AND {1})::INT AS is_peak_hour
"""
_TIME_COLUMNS = _TIME_COLUMNS_TEMPLATE.format(18, 21)

_MODEL_COLUMNS = ", ".join(
    f"coalesce({name}, 0)::DOUBLE AS {name}" for name in MODEL_FEATURES
)


def routed_rows_sql(
    table: str = "routed_payments", peak: tuple[int, int] = (18, 21)
) -> str:
    """Build a query that selects rows with a non-null route and step, and adds the time columns."""
    return f"""
    SELECT *, {_TIME_COLUMNS_TEMPLATE.format(*peak)},
           (step - hour_of_day) // 24 AS day_no, step - hour_of_day % 3 AS window_start
    FROM {table} WHERE route_id IS NOT NULL AND step IS NOT NULL"""


def build_feature_ctes(
    where: str = "true",
    scope: str = "0",
    weights: tuple[float, ...] = (0.35, 0.25, 0.20, 0.20),
    peak: tuple[int, int] = (18, 21),
    quantiles: tuple[float, float] = (0.5, 0.85),
) -> str:
    """Build a WITH clause that computes all features for rows matching `where`, partitioned by `scope`."""

    def min_max_scale(column: str) -> str:
        min_expr, max_expr = (
            f"{agg}({column}) OVER (PARTITION BY scope)" for agg in ("min", "max")
        )
        return f"CASE WHEN {max_expr} - {min_expr} >= 1e-9 THEN ({column} - {min_expr}) / ({max_expr} - {min_expr}) END"

    return f"""
WITH placed AS (SELECT *, {scope} AS scope FROM ({routed_rows_sql(peak=peak)}) WHERE {where}),
register AS (SELECT route_id, CASE WHEN isfinite(fragility) THEN fragility END AS route_fragility FROM routes),
cells AS (
    SELECT *, {min_max_scale("volume_in_window")} AS vol_norm, {min_max_scale("avg_log_amount_in_window")} AS amt_norm,
           avg(volume_in_window) OVER (PARTITION BY scope, route_id) AS route_avg_volume,
           volume_in_window / route_avg_volume AS volume_spike_ratio
    FROM (SELECT scope, route_id, time_window, count(*) AS volume_in_window,
                 avg(log_amount) AS avg_log_amount_in_window
          FROM placed GROUP BY ALL)
), scored AS (
    SELECT *, {weights[0]} * vol_norm + {weights[1]} * amt_norm + {weights[2]} * hour_risk_weight / 1.5
              + {weights[3]} * route_fragility AS stress_score
    FROM placed JOIN cells USING (scope, route_id, time_window) LEFT JOIN register USING (route_id)
), thresholds AS (
    SELECT scope, quantile_cont(stress_score, {quantiles[0]}) AS q50, quantile_cont(stress_score, {quantiles[1]}) AS q85
    FROM scored GROUP BY scope
), banded AS (
    SELECT *, CASE WHEN stress_score >= q85 - 1e-9 THEN 'High' WHEN stress_score >= q50 - 1e-9 THEN 'Medium'
                   WHEN stress_score IS NOT NULL THEN 'Low' END AS band
    FROM scored JOIN thresholds USING (scope)
), window_stress AS (
    SELECT *, avg(window_stressed) OVER (PARTITION BY scope, route_id ORDER BY time_window ROWS 2 PRECEDING)
              AS rolling_failure_rate
    FROM (SELECT scope, route_id, time_window, avg(stress_score) AS window_avg_stress,
                 coalesce(avg(stress_score) >= max(q85) - 1e-9, false)::INT AS window_stressed
          FROM banded GROUP BY scope, route_id, time_window)
), providers AS (
    SELECT *, {min_max_scale("provider_load")} AS provider_load_norm
    FROM (SELECT scope, provider_id, time_window, count(*) AS provider_load
          FROM placed WHERE provider_id IS NOT NULL GROUP BY ALL)
), channels AS (
    SELECT scope, type, avg(log_amount) AS channel_mean, stddev_samp(log_amount) AS channel_sd
    FROM placed GROUP BY scope, type HAVING count(DISTINCT log_amount) > 1
), features AS (
    SELECT *, (log_amount - channel_mean) / channel_sd AS amount_channel_deviation,
           timed_out::INT::DOUBLE AS timeout_rate, 1 - timed_out::INT::DOUBLE AS success_rate
    FROM banded JOIN window_stress USING (scope, route_id, time_window)
    LEFT JOIN providers USING (scope, provider_id, time_window) LEFT JOIN channels USING (scope, type)
)"""


TIME_FEATURES = f"SELECT txn_id, step, {_TIME_COLUMNS} FROM payments"

CELL_LOAD = f"""{build_feature_ctes()}
SELECT route_id, time_window, volume_in_window, avg_log_amount_in_window, vol_norm, amt_norm FROM cells
"""

STRESS_SCORE = f"""{build_feature_ctes()}
SELECT txn_id, route_id, hour_of_day, route_fragility, stress_score FROM scored
"""

STRESS_THRESHOLDS = f"""{build_feature_ctes()}
SELECT count(stress_score) AS n_scored, max(q50) AS q50, max(q85) AS q85, count(*) FILTER (band = 'High') AS n_high,
       count(*) FILTER (band = 'Medium') AS n_medium, count(*) FILTER (band = 'Low') AS n_low
FROM banded
"""

VOLUME_SPIKE_RATIO = f"""{build_feature_ctes()}
SELECT route_id, time_window, volume_in_window, route_avg_volume, volume_spike_ratio FROM cells
"""

AMOUNT_CHANNEL_DEVIATION = f"""{build_feature_ctes()}
SELECT txn_id, type, log_amount, amount_channel_deviation FROM features
"""

ROLLING_FAILURE_RATE = f"""{build_feature_ctes()}
SELECT route_id, time_window, window_avg_stress, window_stressed, rolling_failure_rate FROM window_stress
"""

PROVIDER_LOAD = f"""{build_feature_ctes()}
SELECT provider_id, time_window, provider_load, provider_load_norm FROM providers
"""

FEATURE_TABLE = f"""{build_feature_ctes()}
SELECT txn_id, step, type, amount, log_amount, route_id, provider_id, hour_of_day, time_window,
       time_window_label, is_peak_hour, hour_risk_weight, route_fragility, volume_in_window,
       avg_log_amount_in_window, vol_norm, amt_norm, timeout_rate, success_rate, stress_score,
       volume_spike_ratio, amount_channel_deviation, rolling_failure_rate, provider_load, provider_load_norm,
       failure_risk
FROM features
"""

FEATURE_CHECKS = build_feature_ctes() + " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature, (SELECT count(*) FROM features WHERE {name} IS NULL) AS n_null, count(*) AS n_pairs,
       CASE WHEN count(DISTINCT {name}) > 1 AND count(DISTINCT stress_score) > 1
            THEN corr({name}, stress_score) END AS correlation
FROM features WHERE {name} IS NOT NULL AND stress_score IS NOT NULL
"""
    for name in (
        "volume_spike_ratio",
        "amount_channel_deviation",
        "rolling_failure_rate",
        "is_peak_hour",
        "provider_load_norm",
    )
)

MODEL_INPUT = f"""{build_feature_ctes()}
SELECT DISTINCT txn_id, {_MODEL_COLUMNS}, list_position(['High', 'Low', 'Medium'], failure_risk) - 1 AS label
FROM features WHERE failure_risk IN {LEVELS}
"""

FROZEN_MODEL_INPUT = f"""{build_feature_ctes(where="step < 576")}
SELECT DISTINCT txn_id, {_MODEL_COLUMNS}
FROM (SELECT *, (log_amount - channel_mean) / channel_sd AS amount_channel_deviation
      FROM (SELECT *, 0 AS scope FROM ({routed_rows_sql()}) WHERE step >= 576)
      LEFT JOIN register USING (route_id)
      LEFT JOIN cells USING (scope, route_id, time_window)
      LEFT JOIN window_stress USING (scope, route_id, time_window)
      LEFT JOIN providers USING (scope, provider_id, time_window)
      LEFT JOIN channels USING (scope, type))
"""

_CTES_BY_SETTING = {
    "default": build_feature_ctes(),
    "fragility_first": build_feature_ctes(weights=(0.25, 0.15, 0.20, 0.40)),
    "early_peak": build_feature_ctes(
        weights=(0.30, 0.20, 0.35, 0.15), peak=(16, 19), quantiles=(0.6, 0.9)
    ),
}
_ROUTE_HOURS_BY_SETTING = " UNION ALL ".join(f"""({ctes}
    SELECT '{name}' AS setting, route_id, hour_of_day, count(*) AS n_payments, is_peak_hour, stress_score,
           q50 AS medium_threshold, q85 AS high_threshold, band, rolling_failure_rate
    FROM features GROUP BY ALL)""" for name, ctes in _CTES_BY_SETTING.items())

STRESS_UNDER_SETTINGS = f"""
SELECT *, band <> max(band) FILTER (setting = 'default') OVER (PARTITION BY route_id, hour_of_day) AS band_changed
FROM ({_ROUTE_HOURS_BY_SETTING})
"""

_UNPIVOT_FEATURES = f"UNPIVOT (value FOR feature IN ({', '.join(MODEL_FEATURES)}))"

FEATURE_DRIFT = f"""
WITH baseline AS (
    SELECT feature, value FROM ({build_feature_ctes(where="step < 576")}
        SELECT DISTINCT txn_id, {_MODEL_COLUMNS} FROM features WHERE failure_risk IN {LEVELS}) {_UNPIVOT_FEATURES}
), later AS (
    SELECT day_no, feature, value FROM ({FROZEN_MODEL_INPUT}) {_UNPIVOT_FEATURES}
    JOIN (SELECT DISTINCT txn_id, step // 24 AS day_no FROM routed_payments) USING (txn_id)
), deciles AS (
    SELECT feature, n, list(sorted[(k * n + 9) // 10]) AS cuts
    FROM (SELECT feature, count(*) AS n, list(value ORDER BY value) AS sorted FROM baseline GROUP BY feature),
         range(1, 10) AS steps(k)
    GROUP BY ALL
), counts AS (
    SELECT day_no, feature, len(list_filter(cuts, lambda cut: value - cut > 1e-9)) AS bin, count(*) AS n_in_bin
    FROM (SELECT -1 AS day_no, * FROM baseline UNION ALL SELECT * FROM later) JOIN deciles USING (feature) GROUP BY ALL
), shares AS (
    SELECT day_no, feature, bin, n_rows, greatest(coalesce(n_in_bin, 0) / n_rows, 0.0001) AS share
    FROM (SELECT day_no, feature, sum(n_in_bin)::BIGINT AS n_rows FROM counts GROUP BY ALL)
    CROSS JOIN range(10) AS bins(bin) LEFT JOIN counts USING (day_no, feature, bin)
)
SELECT a.day_no, feature, b.n_rows AS n_baseline, a.n_rows AS n_new,
       sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares AS a JOIN shares AS b USING (feature, bin) WHERE a.day_no >= 0 AND b.day_no = -1 GROUP BY ALL
"""
