"""DuckDB SQL equivalents of the policy jobs that do not require predicate evaluation."""

POLICY_LISTING = """SELECT policy_id, filter_predicate,
    CASE WHEN grantees IS NOT NULL THEN coalesce(array_to_string(grantees, ', '), '') END AS applies_to
FROM row_policies WHERE table_name = 'core.fact_sales'"""

POLICY_GRANT_GAPS = """WITH own AS (FROM row_policies WHERE table_name = 'core.fact_sales'),
named AS (
    SELECT principal, count(DISTINCT policy_id) AS named_by
    FROM (SELECT policy_id, unnest(grantees) AS principal FROM own) WHERE principal IS NOT NULL GROUP BY principal),
held AS (
    SELECT principal, bool_or(scope = '*' AND role = 'JOB_USER') AS runs,
        bool_or(scope = 'core' AND role IN ('READER', 'WRITER')) AS reads
    FROM layer_grants GROUP BY principal),
gaps AS (
    SELECT principal, CASE
        WHEN named_by > 0 AND runs IS NOT TRUE THEN 'no_job_role'
        WHEN named_by > 0 AND reads IS NOT TRUE THEN 'no_layer_grant'
        WHEN named_by IS NULL AND runs AND reads AND EXISTS (FROM own) THEN 'no_policy' END AS gap,
        coalesce(named_by, 0) AS num_policies
    FROM named FULL JOIN held USING (principal))
SELECT * FROM gaps WHERE gap IS NOT NULL"""
