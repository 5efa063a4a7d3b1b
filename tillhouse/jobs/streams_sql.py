"""DuckDB SQL equivalents of the streaming jobs' final results, after all input has been processed."""

from tillhouse.jobs._shared_sql import (
    AUDITED_CTE,
    CORRECTED_FACT_CTE,
    DELIVERY_CTE,
    FACT_CTE,
    SALE_COLUMNS,
    TOTAL_MEASURES,
    VALID_REQUESTS_CTE,
    priced_sales_sql,
    sales_summary_sql,
)

STREAM_CSV_INGEST = f"""WITH {DELIVERY_CTE}
SELECT sale_date, region, {TOTAL_MEASURES} FROM {priced_sales_sql("good_records")} GROUP BY sale_date, region"""

STREAM_SALES_SUMMARY = f"WITH {FACT_CTE} {sales_summary_sql('fact')}"

STREAM_CORRECTIONS_MERGE = f"WITH {CORRECTED_FACT_CTE} SELECT {SALE_COLUMNS}, total, change_id FROM corrected_fact"

STREAM_ACCESS_AUDIT = f"""WITH RECURSIVE {AUDITED_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS hour_start, outcome, count(*) AS num_requests,
    count(*) FILTER (expected <> outcome) AS num_unexpected
FROM audited GROUP BY hour_start, outcome"""

STREAM_REQUEST_SESSIONS = """WITH gaps AS (
    SELECT *, epoch_us(requested_at)
        - epoch_us(lag(requested_at) OVER (PARTITION BY principal ORDER BY requested_at)) AS gap
    FROM (SELECT DISTINCT * FROM read_requests WHERE principal IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30 * 60e6) OVER (PARTITION BY principal ORDER BY requested_at) AS session_no
    FROM gaps)
SELECT principal, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS num_requests,
    count(DISTINCT object_name) AS num_objects
FROM numbered GROUP BY principal, session_no"""

STREAM_GRANT_MERGE = f"""WITH {VALID_REQUESTS_CTE}
SELECT principal, scope, role, min(requested_at) AS granted_at
FROM valid_requests ANTI JOIN layer_grants USING (principal, scope, role) GROUP BY principal, scope, role
UNION SELECT principal, scope, role, NULL FROM layer_grants"""

STREAM_DENIAL_FOLLOWUPS = f"""WITH RECURSIVE {AUDITED_CTE}, {VALID_REQUESTS_CTE}
SELECT grant_request_id, request_id, principal, scope, role, object_name, a.requested_at AS denied_at
FROM valid_requests g JOIN audited a USING (principal)
WHERE outcome = 'denied' AND epoch_us(g.requested_at) - epoch_us(a.requested_at) BETWEEN 0 AND 24 * 3600e6"""
