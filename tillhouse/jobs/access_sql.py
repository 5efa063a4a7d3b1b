"""DuckDB reference queries for the grant, audit and lineage jobs."""

from tillhouse.jobs._shared_sql import (
    AUDITED_CTE,
    DEPENDENCIES_CTE,
    VALID_REQUESTS_CTE,
    outcome,
)

_MERGED_GRANTS = """SELECT principal, scope, role,
    CASE WHEN held.role IS NULL THEN 'added' WHEN wanted.role IS NULL THEN 'untouched' ELSE 'present' END AS status
FROM (SELECT DISTINCT * FROM layer_grants) held FULL JOIN wanted USING (principal, scope, role)"""

ACCESS_SETUP = f"""WITH wanted AS (
    SELECT principal, '*' AS scope, 'JOB_USER' AS role FROM service_accounts WHERE profile IN ('analyst', 'engineer')
    UNION ALL SELECT principal, 'serving', 'READER' FROM service_accounts WHERE profile = 'analyst'
    UNION ALL SELECT principal, 'staging', 'WRITER' FROM service_accounts WHERE profile = 'engineer')
{_MERGED_GRANTS}"""

GRANT_MERGE = f"WITH {VALID_REQUESTS_CTE}, wanted AS (SELECT DISTINCT principal, scope, role FROM valid_requests) {_MERGED_GRANTS}"

ACCOUNT_OFFBOARDING = """
SELECT *, if(principal IN (SELECT principal FROM service_accounts), 'kept', 'revoked') AS status
FROM (SELECT principal, 'grant' AS kind, scope AS target, role AS entitlement FROM layer_grants
      UNION SELECT unnest(grantees), 'policy', table_name, policy_id FROM row_policies)
WHERE principal IS NOT NULL"""

ACCESS_MATRIX = """WITH cells AS (
    SELECT principal, unnest(['staging', 'core', 'serving']) AS layer
    FROM (SELECT principal FROM service_accounts UNION SELECT principal FROM layer_grants)),
roles AS (
    SELECT c.*,
        coalesce((SELECT max(role) FROM layer_grants g
                  WHERE g.principal = c.principal AND scope = layer AND role IN ('READER', 'WRITER')),
                 'NONE') AS layer_role,
        EXISTS (FROM layer_grants g WHERE g.principal = c.principal AND scope = '*'
                AND role = 'JOB_USER') AS can_run_jobs
    FROM cells c)
SELECT *, can_run_jobs AND layer_role <> 'NONE' AS can_read, can_run_jobs AND layer_role = 'WRITER' AS can_write
FROM roles"""

ACCESS_AUDIT = f"""WITH RECURSIVE {AUDITED_CTE}
SELECT request_id, principal, object_name, expected, outcome, outcome = expected AS matches FROM audited"""

ACCESS_AUDIT_AS_OF = f"""WITH RECURSIVE {DEPENDENCIES_CTE}, {VALID_REQUESTS_CTE},
dated AS (
    SELECT *, TIMESTAMPTZ '-infinity' AS granted_at FROM layer_grants
    UNION ALL SELECT principal, scope, role, requested_at FROM valid_requests)
SELECT request_id, {outcome("dated", "g.granted_at <= r.requested_at")} AS outcome_then,
    {outcome("dated")} AS outcome_now
FROM (SELECT DISTINCT * FROM read_requests) r LEFT JOIN needs n ON n.object_name = r.object_name"""

UNUSED_GRANTS = f"""WITH RECURSIVE {AUDITED_CTE},
reasons AS (
    SELECT principal, scope, CASE
        WHEN EXISTS (FROM layer_grants w WHERE w.principal = g.principal AND w.scope = g.scope AND w.role = 'WRITER')
            THEN 'covered_by_writer'
        WHEN NOT EXISTS (FROM audited a WHERE a.principal = g.principal AND outcome = 'allowed'
                         AND list_contains(layers, g.scope)) THEN 'never_used' END AS reason
    FROM layer_grants g WHERE role = 'READER')
SELECT DISTINCT * FROM reasons WHERE reason IS NOT NULL"""

MISSING_GRANTS = f"""WITH RECURSIVE {AUDITED_CTE},
sound AS (FROM audited WHERE expected = 'allowed' AND principal IS NOT NULL AND NOT is_broken AND NOT is_cyclic),
wanted AS (
    SELECT principal, requested_at, '*' AS scope, 'JOB_USER' AS role FROM sound
    UNION ALL SELECT principal, requested_at, unnest(layers), 'READER' FROM sound),
held AS (SELECT * REPLACE (if(role = 'WRITER', 'READER', role) AS role) FROM layer_grants)
SELECT principal, scope, role, count(*) AS num_requests, max(requested_at) AS last_requested_at
FROM wanted ANTI JOIN held USING (principal, scope, role) GROUP BY principal, scope, role"""

VIEW_LINEAGE = f"""WITH RECURSIVE {DEPENDENCIES_CTE},
waves AS (
    SELECT object_name, list(input_name) AS newest, list(input_name) AS seen, 1 AS distance
    FROM steps GROUP BY object_name
    UNION ALL
    SELECT w.object_name, list(DISTINCT s.input_name), w.seen || list(DISTINCT s.input_name), w.distance + 1
    FROM (SELECT *, unnest(newest) AS name FROM waves) w JOIN steps s ON s.object_name = w.name
    WHERE NOT list_contains(w.seen, s.input_name) GROUP BY w.object_name, w.seen, w.distance)
SELECT w.object_name AS view_name, input_name, distance, coalesce(kind, 'missing') AS input_kind, layer AS input_layer
FROM (SELECT *, unnest(newest) AS input_name FROM waves) w
LEFT JOIN catalog_objects c ON c.object_name = w.input_name"""

VIEW_BUILD_ORDER = f"""WITH RECURSIVE {DEPENDENCIES_CTE},
chains AS (
    SELECT object_name, object_name AS tip, 0 AS length FROM needs WHERE NOT is_broken AND NOT is_cyclic
    UNION SELECT c.object_name, s.input_name, c.length + 1 FROM chains c JOIN steps s ON s.object_name = c.tip)
SELECT object_name, CASE WHEN is_broken THEN 'missing_input' WHEN is_cyclic THEN 'cycle' ELSE 'ok' END AS status,
    (SELECT max(length) FROM chains c WHERE c.object_name = n.object_name) AS build_level
FROM needs n"""

TABLE_CHANGE_IMPACT = f"""WITH RECURSIVE {DEPENDENCIES_CTE}
SELECT t.object_name AS table_name, count(DISTINCT n.object_name) - 1 AS num_views,
    count(DISTINCT request_id) AS num_requests, count(DISTINCT principal) AS num_principals
FROM catalog_objects t JOIN needed n ON n.input_name = t.object_name
LEFT JOIN read_requests r ON r.object_name = n.object_name
WHERE t.kind = 'table' GROUP BY t.object_name"""
