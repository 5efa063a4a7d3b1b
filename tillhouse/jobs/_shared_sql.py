"""Common table expressions shared by the jobs' DuckDB reference queries."""

SALE_COLUMNS = "sale_id, sale_date, region, category, product, quantity, unit_price, discount_pct, seller"
TOTAL_MEASURES = "count(*) AS num_sales, sum(total)::DECIMAL(28, 2) AS total_sold"
SUMMARY_MEASURES = f"""{TOTAL_MEASURES},
    (sign(sum(total)) * ((abs(sum(total) * 200)::HUGEINT + count(total)) // nullif(2 * count(total), 0))
        * 0.01)::DECIMAL(18, 2) AS avg_ticket"""


def priced_sales_sql(source: str) -> str:
    """Build a subquery over ``source`` that rounds the unit price to cents and adds the net total."""
    return f"""(
    SELECT *, TRY_CAST(round(TRY_CAST(
        TRY(quantity::HUGEINT * (unit_price::DECIMAL(30, 2) * 100)::HUGEINT * (100 - discount_pct::HUGEINT))
        AS DECIMAL(21, 0)) * 0.0001, 2) AS DECIMAL(18, 2)) AS total
    FROM (SELECT * REPLACE (TRY_CAST(unit_price::VARCHAR AS DECIMAL(18, 2)) AS unit_price) FROM {source}))"""


def sales_summary_sql(source: str) -> str:
    """Build a query that aggregates the fact rows in ``source`` by region, category and seller."""
    return f"SELECT region, category, seller, {SUMMARY_MEASURES} FROM {source} GROUP BY region, category, seller"


def matches_type_sql(value: str, type_name: str) -> str:
    """Build a predicate that checks whether a CSV value is valid for the given type."""
    pattern = {
        "BIGINT": "-?[0-9]+",
        "DOUBLE": r"-?[0-9]+(\.[0-9]+)?",
        "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }[type_name]
    return (
        f"(regexp_full_match({value}, '{pattern}') AND {value} NOT LIKE '0000-%' "
        f"AND TRY_CAST({value} AS {type_name}) IS NOT NULL)"
    )


def typed_records_sql(source: str) -> str:
    """Build a query that casts CSV fields and adds a rejection ``reason``, null for valid records.

    ``source`` must provide ``header_ok``, ``shape_ok`` and the nine field values in ``v``.
    """
    return f"""
    SELECT file_id, line_no, line_text, TRY_CAST(v[1] AS BIGINT) AS sale_id, TRY_CAST(v[2] AS DATE) AS sale_date,
        v[3] AS region, v[4] AS category, v[5] AS product, TRY_CAST(v[6] AS BIGINT) AS quantity,
        TRY_CAST(v[7] AS DOUBLE) AS unit_price, TRY_CAST(v[8] AS BIGINT) AS discount_pct, v[9] AS seller,
        CASE WHEN header_ok IS NOT TRUE THEN 'header'
             WHEN shape_ok IS NOT TRUE THEN 'shape'
             WHEN v[1] IS NOT NULL AND NOT {matches_type_sql("v[1]", "BIGINT")} THEN 'sale_id'
             WHEN v[2] IS NOT NULL AND NOT {matches_type_sql("v[2]", "DATE")} THEN 'sale_date'
             WHEN v[6] IS NOT NULL AND NOT {matches_type_sql("v[6]", "BIGINT")} THEN 'quantity'
             WHEN v[7] IS NOT NULL AND NOT {matches_type_sql("v[7]", "DOUBLE")} THEN 'unit_price'
             WHEN v[8] IS NOT NULL AND NOT {matches_type_sql("v[8]", "BIGINT")} THEN 'discount_pct' END AS reason
    FROM {source}"""


FACT_CTE = f"fact AS {priced_sales_sql('staged_sales')}"

SPLIT_LINES_CTE = r"""split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM (SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS line
          FROM csv_lines))"""

DELIVERY_CTE = f"""{SPLIT_LINES_CTE},
headed AS (SELECT file_id FROM split_lines WHERE line_no = 1 AND line = '{SALE_COLUMNS.replace(" ", "")}'),
raw_records AS (
    SELECT *, fields AS v, file_id IN (FROM headed) AS header_ok, len(fields) = 9 AS shape_ok
    FROM split_lines WHERE line_no > 1 AND line <> ''),
records AS ({typed_records_sql("raw_records")}),
good_records AS (SELECT file_id, {SALE_COLUMNS} FROM records WHERE reason IS NULL),
files AS (
    SELECT file_id, file_id IN (FROM headed) AS header_ok, count(line_no) AS num_records, count(reason) AS num_bad
    FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN records USING (file_id) GROUP BY file_id),
accepted_records AS (FROM good_records WHERE file_id IN (SELECT file_id FROM files WHERE header_ok AND num_bad = 0))"""

CORRECTED_FACT_CTE = f"""winners AS (
    FROM sale_corrections WHERE sale_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, change_id DESC) = 1),
corrected_sales AS (
    SELECT *, NULL::BIGINT AS change_id FROM staged_sales ANTI JOIN winners USING (sale_id)
    UNION ALL SELECT {SALE_COLUMNS}, change_id FROM winners WHERE change_type = 'upsert'),
corrected_fact AS {priced_sales_sql("corrected_sales")}"""

VALID_REQUESTS_CTE = """valid_requests AS (
    SELECT DISTINCT * FROM grant_requests
    WHERE principal <> '' AND (scope = '*' AND role = 'JOB_USER'
        OR scope IN ('staging', 'core', 'serving') AND role IN ('READER', 'WRITER')))"""

DEPENDENCIES_CTE = """steps AS (
    SELECT DISTINCT *
    FROM (SELECT object_name, unnest(depends_on) AS input_name FROM catalog_objects WHERE kind = 'view')
    WHERE input_name IS NOT NULL),
reached AS (
    FROM steps
    UNION SELECT r.object_name, s.input_name FROM reached r JOIN steps s ON s.object_name = r.input_name),
needed AS (FROM reached UNION SELECT object_name, object_name FROM catalog_objects),
needs AS (
    SELECT n.object_name, list(DISTINCT c.layer) AS layers, bool_or(c.layer IS NULL) AS is_broken,
        bool_or(n.input_name IN (SELECT object_name FROM reached WHERE object_name = input_name)) AS is_cyclic
    FROM needed n LEFT JOIN catalog_objects c ON c.object_name = n.input_name GROUP BY n.object_name)"""


def outcome(grants: str, grant_filter: str = "TRUE") -> str:
    """Build a CASE expression that classifies read request ``r`` as allowed, denied or error.

    Checks the object's read requirements ``n`` against the grants ``g`` that match ``grant_filter``.
    """
    principal_grants = (
        f"FROM {grants} g WHERE g.principal = r.principal AND {grant_filter}"
    )
    return f"""CASE
        WHEN r.principal IS NULL OR r.object_name IS NULL THEN 'error'
        WHEN n.is_broken IS NOT FALSE OR NOT EXISTS ({principal_grants} AND scope = '*' AND role = 'JOB_USER')
            OR len(n.layers) > (SELECT count(DISTINCT scope) {principal_grants} AND scope <> '*'
                                AND role IN ('READER', 'WRITER') AND list_contains(n.layers, scope)) THEN 'denied'
        WHEN n.is_cyclic THEN 'error' ELSE 'allowed' END"""


AUDITED_CTE = f"""{DEPENDENCIES_CTE},
audited AS (
    SELECT r.*, n.layers, n.is_broken, n.is_cyclic, {outcome("layer_grants")} AS outcome
    FROM (SELECT DISTINCT * FROM read_requests) r LEFT JOIN needs n ON n.object_name = r.object_name)"""
