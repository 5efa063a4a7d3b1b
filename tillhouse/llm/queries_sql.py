"""DuckDB reference queries that the tests use to verify the exactly reproducible parts of the results."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), windows AS (
    SELECT DISTINCT item_id, len(run) AS width, array_to_string(run, ' ') AS passage
    FROM runs WHERE item_id IS NOT NULL AND (len(run) = 13 OR place = 0)
), passages AS (
    SELECT doc_id, place, width, array_to_string(run[:width], ' ') AS passage
    FROM runs, (SELECT DISTINCT width FROM windows) WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM passages JOIN windows USING (passage, width))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE item_id IS NULL"""

QUALITY_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS passage
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + 3))))) AS repeated
    FROM (FROM windows QUALIFY count(passage) OVER (PARTITION BY doc_id, passage) > 1) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)"""
