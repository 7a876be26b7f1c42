"""DuckDB SQL equivalents of the `training` jobs that do not require a model."""

from routerisk.plans.features_sql import build_feature_ctes
from routerisk.plans.intake_sql import LEVELS

LEVEL_COUNTS = """
    count(*) FILTER (failure_risk = 'High') AS n_high,
    count(*) FILTER (failure_risk = 'Medium') AS n_medium,
    count(*) FILTER (failure_risk = 'Low') AS n_low
"""

LABEL_DISTRIBUTION = """
WITH classes AS (
    SELECT failure_risk, label, count(txn_id) AS n
    FROM (VALUES ('High', 0), ('Low', 1), ('Medium', 2)) AS c(failure_risk, label)
    LEFT JOIN routed_payments USING (failure_risk) GROUP BY ALL
)
SELECT *, round_even(1000 * n / nullif(sum(n) OVER (), 0), 0) / 10 AS pct,
       sum(n) OVER () / nullif(count(*) FILTER (n > 0) OVER () * n, 0) AS class_weight
FROM classes
"""

STRESS_BAND_BASELINE = f"""{build_feature_ctes()}
SELECT name AS band, {LEVEL_COUNTS}, avg((failure_risk = b.band)::INT) AS accuracy
FROM (VALUES ('High'), ('Medium'), ('Low'), ('all')) AS names(name)
LEFT JOIN (SELECT band, failure_risk FROM banded WHERE band IS NOT NULL AND failure_risk IN {LEVELS}) b
       ON name IN (b.band, 'all')
GROUP BY name
"""
