"""DuckDB SQL equivalents of the `intake` jobs. The input tables must be registered as views."""

CHANNELS = "('TRANSFER', 'CASH_OUT', 'CASH_IN', 'PAYMENT', 'DEBIT')"
LEVELS = "('High', 'Medium', 'Low')"

PARSED_PAYMENT_LINES = rf"""
WITH split AS (
    SELECT line_id, file_id, line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                      FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM payment_lines WHERE line_text <> ''
), texts AS (
    SELECT r.line_id, r.file_id,
           len(r.fields) = len(h.fields)
               AND list_sort([f FOR f IN h.fields IF f IN ('txn_id', 'step', 'type', 'amount', 'nameOrig', 'nameDest')])
                   = ['amount', 'nameDest', 'nameOrig', 'step', 'txn_id', 'type'] AS well_formed,
           r.fields[list_position(h.fields, 'txn_id')] AS txn_id,
           r.fields[list_position(h.fields, 'step')] AS step,
           r.fields[list_position(h.fields, 'type')] AS type,
           r.fields[list_position(h.fields, 'amount')] AS amount,
           r.fields[list_position(h.fields, 'nameOrig')] AS name_orig,
           r.fields[list_position(h.fields, 'nameDest')] AS name_dest
    FROM split r JOIN split h ON r.file_id = h.file_id AND h.is_header AND NOT r.is_header
), checked AS (
    SELECT *, CASE
        WHEN well_formed IS NOT TRUE THEN 'bad_shape'
        WHEN (regexp_full_match(txn_id, '[+-]?[0-9]+') AND try_cast(txn_id AS BIGINT) IS NOT NULL
              AND regexp_full_match(step, '[+-]?[0-9]+') AND try_cast(step AS BIGINT) IS NOT NULL
              AND (amount IS NULL OR regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                     AND isfinite(try_cast(amount AS DOUBLE)))) IS NOT TRUE THEN 'bad_number'
        WHEN type IN {CHANNELS} THEN 'ok' ELSE 'bad_type' END AS status
    FROM texts
)
SELECT line_id, file_id, status, try_cast(txn_id AS BIGINT) AS txn_id, try_cast(step AS BIGINT) AS step, type,
       try_cast(amount AS DOUBLE) AS amount, name_orig, name_dest
FROM checked WHERE status = 'ok'
UNION ALL
SELECT line_id, file_id, status, NULL, NULL, NULL, NULL, NULL, NULL FROM checked WHERE status <> 'ok'
"""

TYPE_COUNTS = """
SELECT type, (row_number() OVER (ORDER BY count(*) DESC, type))::INT AS sort_position, count(*) AS n
FROM payments WHERE type IS NOT NULL GROUP BY type
"""

HOURLY_VOLUME = """
SELECT ((step % 24 + 24) % 24)::INT AS hour_of_day, count(*) AS n FROM payments WHERE step IS NOT NULL GROUP BY 1
"""

AMOUNT_HISTOGRAM = """
WITH scaled AS (
    SELECT 'raw' AS amount_scale, amount AS x FROM payments WHERE isfinite(amount)
    UNION ALL
    SELECT 'log', ln(1 + amount) FROM payments WHERE isfinite(amount) AND amount > -1
), spans AS (
    SELECT amount_scale, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM scaled GROUP BY 1
), bins AS (
    SELECT amount_scale, bin::INT AS bin, lo + bin * ((hi - lo) / 80) AS bin_lo,
           if(bin = 79, hi, lo + (bin + 1) * ((hi - lo) / 80)) AS bin_hi
    FROM (SELECT *, unnest(range(80)) AS bin FROM spans)
)
SELECT b.amount_scale, bin, bin_lo, bin_hi, count(x) AS n
FROM bins b LEFT JOIN scaled s ON b.amount_scale = s.amount_scale AND x >= bin_lo AND (x < bin_hi OR bin = 79)
GROUP BY ALL
"""

PAYMENT_PROFILE = f"""
SELECT 'type' AS section, type AS item, sort_position, n FROM ({TYPE_COUNTS})
UNION ALL SELECT 'hour', hour_of_day::VARCHAR, hour_of_day, n FROM ({HOURLY_VOLUME})
UNION ALL SELECT amount_scale, bin::VARCHAR, bin, n FROM ({AMOUNT_HISTOGRAM})
"""

AMOUNT_BOX_STATS = """
WITH amounts AS (SELECT type, amount FROM payments WHERE type IS NOT NULL AND isfinite(amount)),
quartiles AS (
    SELECT type, count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
           quantile_cont(amount, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
    FROM amounts GROUP BY type
)
SELECT type, n, q1, median, q3,
       least(min(amount) FILTER (amount >= lo), q1) AS whisker_lo,
       greatest(max(amount) FILTER (amount <= hi), q3) AS whisker_hi,
       count(*) FILTER (amount < lo OR amount > hi) AS n_outliers
FROM amounts JOIN quartiles USING (type) GROUP BY type, n, q1, median, q3
"""

PAYMENT_QUALITY = f"""
WITH failures AS (
    SELECT count(*) AS total,
           count(*) - count(DISTINCT txn_id) AS repeated,
           count(*) FILTER (step IS NULL OR step < 0) AS bad_step,
           count(*) FILTER (type IS NULL OR type NOT IN {CHANNELS}) AS bad_type,
           count(*) FILTER (amount IS NULL OR NOT isfinite(amount) OR amount < 0) AS bad_amount,
           count(*) FILTER (r.route_id IS NULL) AS unknown_route,
           count(*) FILTER (r.route_id IS NOT NULL AND isfinite(fragility) IS NOT TRUE) AS unrated_route,
           count(*) FILTER (provider_id IS NULL) AS no_provider,
           count(*) FILTER (failure_risk IS NULL) AS unlabelled,
           count(*) FILTER (failure_risk NOT IN {LEVELS}) AS bad_label
    FROM routed_payments p LEFT JOIN routes r ON p.route_id = r.route_id
)
SELECT check_name, n_failed, n_failed / nullif(total, 0) AS failed_share
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (total)) INTO NAME check_name VALUE n_failed)
"""
