"""DuckDB reference queries for the delivery jobs."""

from tillhouse.jobs._shared_sql import (
    DELIVERY_CTE,
    SALE_COLUMNS,
    SPLIT_LINES_CTE,
    matches_type_sql,
    typed_records_sql,
)

CSV_LOAD = f"WITH {DELIVERY_CTE} SELECT * FROM good_records"

CSV_QUARANTINE = f"WITH {DELIVERY_CTE} SELECT file_id, line_no, line_text, reason FROM records WHERE reason IS NOT NULL"

CSV_FILE_VALIDATION = f"""WITH {DELIVERY_CTE}
SELECT file_id, header_ok, num_records, CASE WHEN header_ok THEN num_bad END AS bad_records,
    header_ok AND num_bad = 0 AS accepted
FROM files"""

CSV_LOAD_BY_HEADER = f"""WITH {SPLIT_LINES_CTE},
headers AS (
    SELECT file_id, fields AS names, string_split('{SALE_COLUMNS}', ', ') AS wanted,
        [name FOR name IN fields IF list_contains(wanted, name)] AS known
    FROM split_lines WHERE line_no = 1),
raw_records AS (
    SELECT *, list_contains(known, 'sale_id') AND len(known) = list_unique(known) AS header_ok,
        len(fields) = len(names) AS shape_ok, [fields[list_position(names, name)] FOR name IN wanted] AS v
    FROM split_lines JOIN headers USING (file_id) WHERE line_no > 1 AND line <> '')
SELECT file_id, {SALE_COLUMNS} FROM ({typed_records_sql("raw_records")}) WHERE reason IS NULL"""

CSV_INFER_SCHEMA = f"""WITH {SPLIT_LINES_CTE},
cells AS (
    SELECT file_id, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INTEGER AS column_no,
        unnest(fields) AS value
    FROM split_lines WHERE line <> '')
SELECT file_id, column_no, h.value AS column_name,
    CASE WHEN count(c.value) = 0 THEN 'string'
         WHEN bool_and({matches_type_sql("c.value", "BIGINT")}) THEN 'bigint'
         WHEN bool_and({matches_type_sql("c.value", "DOUBLE")}) THEN 'double'
         WHEN bool_and({matches_type_sql("c.value", "DATE")}) THEN 'date' ELSE 'string' END AS data_type
FROM (FROM cells WHERE line_no = 1) h
LEFT JOIN (FROM cells WHERE line_no > 1 AND value IS NOT NULL) c USING (file_id, width, column_no)
GROUP BY file_id, column_no, h.value"""

DELIVERY_DIFF = f"""WITH {DELIVERY_CTE},
delivered AS (SELECT {SALE_COLUMNS} FROM good_records),
fates AS (
    SELECT sale_date, 'kept' AS fate FROM (FROM staged_sales INTERSECT ALL FROM delivered)
    UNION ALL SELECT sale_date, 'dropped' FROM (FROM staged_sales EXCEPT ALL FROM delivered)
    UNION ALL SELECT sale_date, 'added' FROM (FROM delivered EXCEPT ALL FROM staged_sales))
SELECT sale_date, count(*) FILTER (fate = 'kept') AS rows_kept, count(*) FILTER (fate = 'dropped') AS rows_dropped,
    count(*) FILTER (fate = 'added') AS rows_added
FROM fates GROUP BY sale_date"""
