"""DuckDB SQL queries for the expected output of the warehouse jobs."""

from tillhouse.jobs._shared_sql import (
    CORRECTED_FACT_CTE,
    DELIVERY_CTE,
    FACT_CTE,
    SALE_COLUMNS,
    SPLIT_LINES_CTE,
    TOTAL_MEASURES,
    matches_type_sql,
    priced_sales_sql,
    sales_summary_sql,
)

LOADED_FACT_ROWS = f"WITH {DELIVERY_CTE} SELECT {SALE_COLUMNS}, total FROM {priced_sales_sql('accepted_records')}"

WAREHOUSE_BUILD = sales_summary_sql(f"({LOADED_FACT_ROWS})")

GOVERNED_WAREHOUSE_RUN = f"""WITH {DELIVERY_CTE},
probes AS (
    SELECT *, unnest(['staging.sales', 'core.fact_sales', 'serving.sales_summary']) AS object_name
    FROM service_accounts WHERE profile IN ('analyst', 'engineer')),
regions AS (
    SELECT region, count(*) AS num_rows, count(DISTINCT (category, seller)) AS num_groups
    FROM accepted_records GROUP BY region)
SELECT principal, object_name,
    CASE WHEN object_name = if(profile = 'analyst', 'staging.sales', 'serving.sales_summary')
         THEN 'denied' ELSE 'allowed' END AS outcome,
    CASE WHEN outcome = 'denied' THEN NULL
         WHEN profile = 'engineer' THEN (SELECT count(*) FROM accepted_records)
         ELSE coalesce(if(object_name = 'core.fact_sales', num_rows, num_groups), 0) END AS row_count
FROM probes LEFT JOIN regions ON region = home_region"""

FAILED_LOAD_KEEPS_TABLE = f"""WITH {DELIVERY_CTE},
faulty AS (FROM files WHERE NOT header_ok OR num_bad > 0)
SELECT sale_date, count(*) AS num_rows, 'failed' AS load_status
FROM staged_sales WHERE EXISTS (FROM faulty) GROUP BY sale_date
UNION ALL SELECT sale_date, count(*), 'loaded' FROM good_records WHERE NOT EXISTS (FROM faulty) GROUP BY sale_date"""

AUTODETECT_STAGING_LOAD = f"""WITH {SPLIT_LINES_CTE},
headers AS (
    SELECT file_id, fields AS names FROM split_lines
    WHERE line_no = 1 AND list_unique(fields) = len(fields) AND list_has_all(fields, ['sale_date', 'region'])),
records AS (
    SELECT *, fields[list_position(names, 'sale_date')] AS day
    FROM split_lines JOIN headers USING (file_id) WHERE line_no > 1 AND line <> ''),
faulty AS (
    SELECT file_id FROM records
    WHERE len(fields) IS DISTINCT FROM len(names) OR day IS NOT NULL AND NOT {matches_type_sql("day", "DATE")}),
all_names AS (SELECT DISTINCT unnest(names) AS column_name FROM headers ANTI JOIN faulty USING (file_id)),
cells AS (
    SELECT TRY_CAST(day AS DATE) AS sale_date, column_name, fields[list_position(names, column_name)] AS value
    FROM (FROM records ANTI JOIN faulty USING (file_id)), all_names),
types AS (
    SELECT column_name, CASE WHEN bool_and({matches_type_sql("value", "BIGINT")}) THEN 'bigint'
        WHEN bool_and({matches_type_sql("value", "DOUBLE")}) THEN 'double'
        WHEN bool_and({matches_type_sql("value", "DATE")}) THEN 'date' END AS narrowest
    FROM cells WHERE value IS NOT NULL GROUP BY column_name)
SELECT sale_date, column_name, coalesce(narrowest, 'string') AS data_type, count(*) AS num_rows,
    count(value) AS num_values,
    sum(CASE WHEN narrowest IS NULL THEN length(value) ELSE TRY_CAST(value AS DOUBLE) END) AS control_total
FROM cells LEFT JOIN types USING (column_name) GROUP BY ALL"""

GOVERNED_LOAD = f"""WITH {DELIVERY_CTE},
rights AS (
    SELECT p.*, bool_or(scope = '*' AND role = 'JOB_USER') AS runs,
        (runs AND bool_or(scope = 'staging' AND role = 'WRITER')) IS TRUE AS loads,
        (runs AND bool_or(scope = 'core' AND role = 'WRITER')
            AND bool_or(scope = 'staging' AND role IN ('READER', 'WRITER'))) IS TRUE AS builds
    FROM (VALUES ('analyst', 1), ('dormant', 2), ('engineer', 3), ('manager', 4)) p(principal, turn)
    LEFT JOIN layer_grants USING (principal) GROUP BY p.principal, turn),
turns AS (SELECT *, bool_or(loads) OVER (ORDER BY turn) AS is_loaded FROM rights),
attempts AS (
    SELECT principal, 'staging.sales' AS table_name, loads AS is_allowed, is_loaded AS is_new FROM turns
    UNION ALL SELECT principal, 'core.fact_sales', builds, bool_or(builds AND is_loaded) OVER (ORDER BY turn)
    FROM turns),
stock AS (
    SELECT FALSE AS is_new, {TOTAL_MEASURES} FROM {priced_sales_sql("staged_sales")}
    UNION ALL SELECT TRUE, {TOTAL_MEASURES} FROM {priced_sales_sql("accepted_records")})
SELECT principal, table_name, if(is_allowed, 'allowed', 'denied') AS outcome, num_sales AS row_count, total_sold
FROM attempts JOIN stock USING (is_new)"""

WAREHOUSE_RESTART = f"""WITH {FACT_CTE}
SELECT 'staging.sales' AS object_name, count(*) AS row_count, NULL::DECIMAL(28, 2) AS total_sold FROM staged_sales
UNION ALL SELECT 'core.fact_sales', {TOTAL_MEASURES} FROM fact
UNION ALL SELECT 'serving.sales_summary', count(*), sum(total_sold)::DECIMAL(28, 2) FROM ({sales_summary_sql("fact")})
UNION ALL SELECT 'layer_grants', count(*), NULL FROM layer_grants
UNION ALL SELECT 'row_policies', count(*), NULL FROM row_policies"""

ROW_COUNTS = """SELECT unnest(['staging.sales', 'core.fact_sales']) AS object_name, count(*) AS row_count
FROM staged_sales
UNION ALL SELECT 'serving.sales_summary', count(*) FROM (SELECT DISTINCT region, category, seller FROM staged_sales)"""

PARTITIONED_CLUSTERED_WRITE = """SELECT sale_date, region, count(*) AS num_rows, sum(quantity)::BIGINT AS total_quantity
FROM staged_sales GROUP BY sale_date, region"""

LOAD_REPORT = """SELECT unnest(['staging.sales', 'core.fact_sales']) AS table_name, count(*) AS num_rows,
    'sale_date' AS partition_column, 'region' AS cluster_columns, count(DISTINCT [sale_date]) AS num_partitions
FROM staged_sales"""

# These two queries omit the processing time and file counts, which cannot be reproduced in SQL.
FACT_ROWS = f"WITH {FACT_CTE} SELECT * FROM fact"
COMPACTED_DAYS = f"""WITH {DELIVERY_CTE}
SELECT sale_date, count(*) AS num_rows, count(DISTINCT region) AS num_regions FROM good_records GROUP BY sale_date"""

FACT_MERGE_CORRECTIONS = (
    f"WITH {CORRECTED_FACT_CTE} SELECT {SALE_COLUMNS}, total FROM corrected_fact"
)

PERIOD_BACKFILL = f"""WITH {DELIVERY_CTE},
backfilled AS (
    FROM staged_sales WHERE (sale_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30') IS NOT TRUE
    UNION ALL SELECT {SALE_COLUMNS} FROM good_records WHERE sale_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30')
SELECT sale_date, {TOTAL_MEASURES} FROM {priced_sales_sql("backfilled")} GROUP BY sale_date"""

SUMMARY_INCREMENTAL_REFRESH = f"""WITH {FACT_CTE}, {CORRECTED_FACT_CTE},
earlier AS (SELECT *, [region, category, seller] AS key FROM ({sales_summary_sql("fact")})),
later AS (SELECT *, [region, category, seller] AS key FROM ({sales_summary_sql("corrected_fact")}))
SELECT l.* EXCLUDE (key), if(e.key IS NULL, 'created', 'updated') AS status
FROM (FROM later EXCEPT FROM earlier) l LEFT JOIN earlier e ON l.key IS NOT DISTINCT FROM e.key
UNION ALL SELECT region, category, seller, 0, NULL, NULL, 'removed'
FROM earlier e ANTI JOIN later l ON l.key IS NOT DISTINCT FROM e.key"""

_STEPS = ("staged", "removed", "added", "fact")
_STEP_ROWS = ", ".join(
    f"count(*) FILTER (step = '{step}') AS {step}_rows" for step in _STEPS
)
_STEP_AMOUNTS = ", ".join(
    f"coalesce(sum(total) FILTER (step = '{step}'), 0)::DECIMAL(28, 2) AS {step}_amount"
    for step in _STEPS
)
LAYER_RECONCILIATION = f"""WITH {FACT_CTE}, {CORRECTED_FACT_CTE},
moves AS (
    SELECT region, total, 'staged' AS step FROM fact
    UNION ALL SELECT region, total, 'removed' FROM fact SEMI JOIN winners USING (sale_id)
    UNION ALL SELECT region, total, 'added' FROM corrected_fact WHERE change_id IS NOT NULL
    UNION ALL SELECT region, total, 'fact' FROM corrected_fact)
SELECT region, {_STEP_ROWS}, {_STEP_AMOUNTS} FROM moves GROUP BY region"""
