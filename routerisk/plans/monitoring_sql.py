"""DuckDB SQL equivalents of the `monitoring` jobs that produce exact results."""

from routerisk.plans.features_sql import build_feature_ctes, routed_rows_sql
from routerisk.plans.training_sql import LEVEL_COUNTS

DAILY_STRESS = f"""{build_feature_ctes(scope="day_no")}
SELECT scope AS day_no, route_id, time_window, volume_in_window, q85, window_avg_stress, window_stressed,
       rolling_failure_rate
FROM cells JOIN window_stress USING (scope, route_id, time_window) JOIN thresholds USING (scope)
"""

RISK_HOTSPOTS = f"""{build_feature_ctes()}
SELECT route_id, time_window, {LEVEL_COUNTS}, n_high / nullif(n_high + n_medium + n_low, 0) AS high_share,
       avg(stress_score) AS window_avg_stress, (rank() OVER (ORDER BY n_high DESC))::INT AS hotspot_rank
FROM scored GROUP BY route_id, time_window
"""

RISK_SUBTOTALS = f"""
SELECT grouping(route_id, type, provider_id, time_window)::INT AS totalled, route_id, type, provider_id, time_window,
       count(*) AS n_payments, count(*) FILTER (failure_risk = 'High') AS n_high, avg(timed_out::INT) AS timeout_rate
FROM ({routed_rows_sql()}) WHERE type IS NOT NULL AND provider_id IS NOT NULL
GROUP BY CUBE (route_id, type, provider_id, time_window) HAVING count(*) > 0
"""

DATED_VOLUME_SPIKES = f"""
WITH windows AS (SELECT route_id, window_start, count(*) AS volume FROM ({routed_rows_sql()}) GROUP BY ALL)
SELECT w.route_id, w.window_start, w.volume, count(*)::INT AS n_earlier, avg(e.volume) AS usual_volume,
       w.volume / usual_volume AS spike_ratio
FROM windows w JOIN windows e
  ON w.route_id = e.route_id AND w.window_start - e.window_start IN (24, 48, 72, 96, 120, 144, 168)
GROUP BY 1, 2, 3 HAVING w.volume > 2 * usual_volume
"""

SUSTAINED_RISK_EPISODES = f"""
WITH troubled AS (
    SELECT route_id, window_start, count(*) AS n_payments, {LEVEL_COUNTS}
    FROM ({routed_rows_sql()}) GROUP BY route_id, window_start HAVING n_high > n_medium + n_low
), marked AS (
    SELECT *, lag(window_start) OVER (PARTITION BY route_id ORDER BY window_start)
              IS DISTINCT FROM window_start - 3 AS begins
    FROM troubled
)
SELECT route_id, min(window_start) AS first_step, max(window_start) + 2 AS last_step, count(*)::INT AS n_windows,
       sum(n_payments)::BIGINT AS n_payments, sum(n_high)::BIGINT AS n_high
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY route_id ORDER BY window_start) AS episode FROM marked)
GROUP BY route_id, episode HAVING count(*) >= 3
"""

RISING_TIMEOUTS = f"""
WITH windows AS (
    SELECT route_id, window_start, count(*) FILTER (timed_out) AS n_timeouts,
           count(*) FILTER (NOT timed_out) / count(*) AS success_rate
    FROM ({routed_rows_sql()}) WHERE timed_out IS NOT NULL GROUP BY route_id, window_start
)
SELECT w.route_id, w.window_start, w.n_timeouts, p.n_timeouts AS previous_timeouts, w.success_rate,
       p.success_rate AS previous_success_rate
FROM windows w JOIN windows p ON w.route_id = p.route_id AND w.window_start = p.window_start + 3
WHERE w.n_timeouts > p.n_timeouts AND w.success_rate < p.success_rate
"""

PROVIDER_BOTTLENECKS = f"""
SELECT provider_id, day_no, window_start, sum(n)::BIGINT AS provider_load, count(*) AS n_routes,
       first(route_id ORDER BY n DESC, route_id) AS top_route, max(n) / sum(n) AS top_route_share
FROM (SELECT provider_id, day_no, window_start, route_id, count(*) AS n
      FROM ({routed_rows_sql()}) WHERE provider_id IS NOT NULL GROUP BY ALL)
GROUP BY provider_id, day_no, window_start
QUALIFY row_number() OVER (PARTITION BY provider_id, day_no ORDER BY sum(n) DESC, window_start) = 1
"""

TOP_AMOUNT_ANOMALIES = f"""{build_feature_ctes()}
SELECT type, day_no,
       (row_number() OVER (PARTITION BY type, day_no
                           ORDER BY round(abs(amount_channel_deviation), 11) DESC, txn_id))::INT AS anomaly_rank,
       txn_id, route_id, amount, amount_channel_deviation
FROM (SELECT DISTINCT type, day_no, txn_id, route_id, amount, amount_channel_deviation
      FROM features WHERE amount_channel_deviation IS NOT NULL)
QUALIFY anomaly_rank <= 10
"""

RECIPIENT_EXPOSURE = """
WITH once AS (
    SELECT *, count(route_id) FILTER (is_high) OVER (PARTITION BY name_dest, route_id) AS route_high
    FROM (SELECT DISTINCT *, failure_risk = 'High' AS is_high FROM routed_payments WHERE name_dest IS NOT NULL)
)
SELECT name_dest, count(*) AS n_payments, count(*) FILTER (is_high) AS n_high,
       coalesce(sum(amount) FILTER (is_high AND isfinite(amount) AND amount > 0), 0) AS amount_at_risk,
       count(DISTINCT name_orig) FILTER (is_high) AS senders_at_risk,
       first(route_id ORDER BY route_high DESC, route_id) FILTER (route_high > 0) AS riskiest_route
FROM once GROUP BY name_dest
"""

ROUTING_SHARE_DRIFT = """
WITH pairs AS (
    SELECT type, route_id, coalesce(n, 0) AS n_payments, if(isfinite(weight) AND weight > 0, weight, 0) AS planned
    FROM (SELECT type, route_id, count(*) AS n FROM routed_payments
          WHERE type IS NOT NULL AND route_id IS NOT NULL GROUP BY ALL)
    FULL JOIN route_shares USING (type, route_id)
)
SELECT type, route_id, n_payments,
       coalesce(n_payments / nullif(sum(n_payments) OVER (PARTITION BY type), 0), 0) AS actual_share,
       coalesce(planned / nullif(sum(planned) OVER (PARTITION BY type), 0), 0) AS planned_share
FROM pairs
"""

SHARED_PROVIDER_GROUPS = """
WITH RECURSIVE links AS (
    SELECT route_id, provider_id, count(*) AS n FROM routed_payments
    WHERE route_id IS NOT NULL AND provider_id IS NOT NULL GROUP BY ALL
), reach AS (
    SELECT route_id, route_id AS other FROM links
    UNION
    SELECT r.route_id, b.route_id
    FROM reach r JOIN links a ON a.route_id = r.other JOIN links b ON a.provider_id = b.provider_id
)
SELECT r.route_id, min(other) AS group_id, count(DISTINCT other) AS n_routes,
       count(DISTINCT provider_id) AS n_providers, sum(n)::BIGINT AS n_payments
FROM reach r JOIN links l ON l.route_id = r.other GROUP BY r.route_id
"""

LINK_UTILISATION = f"""
WITH placed AS ({routed_rows_sql()}),
links AS (
    SELECT route_id, provider_id, time_window, sum(n)::BIGINT AS n_payments
    FROM (SELECT route_id, provider_id, time_window, 1 AS n FROM placed WHERE provider_id IS NOT NULL
          UNION ALL
          SELECT route_id, link_capacity.provider_id, time_window, 0 FROM placed JOIN link_capacity USING (route_id))
    GROUP BY ALL
), limited AS (
    SELECT links.*, IF(isfinite(capacity_share), capacity_share, NULL) * n_all AS capacity,
           n_payments / nullif(capacity, 0) AS utilisation,
           IF(n_payments > capacity, n_payments - capacity, 0) AS excess
    FROM links LEFT JOIN link_capacity USING (route_id, provider_id), (SELECT count(*) AS n_all FROM placed)
), cells AS (
    SELECT route_id, time_window, sum(excess) AS needed,
           sum(IF(capacity > n_payments, capacity - n_payments, 0)) AS room
    FROM limited GROUP BY ALL
)
SELECT limited.*, IF(room >= needed, excess, excess * room / needed) AS movable
FROM limited JOIN cells USING (route_id, time_window)
"""
