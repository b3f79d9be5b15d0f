-- One row per record and declared field, of all pages and all downloads.
WITH account_records AS (
    SELECT response_id, generate_subscripts(records, 1) AS record_position, unnest(records) AS record FROM query_pages
), csv_lines AS (
    SELECT response_id, is_latest, generate_subscripts(lines, 1) - 1 AS record_position, unnest(lines) AS line FROM downloads
), csv_cells AS (
    SELECT *, [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM csv_lines
)
SELECT c.*, response_id, true AS is_latest, record_position::INT AS record_position, record ->> ('$.' || name) AS text
FROM account_records JOIN crm_columns c ON table_name = 'account'
UNION ALL
SELECT c.*, response_id, r.is_latest, r.record_position, r.cells[list_position(header.cells, name)]
FROM csv_cells r JOIN csv_cells header USING (response_id) JOIN crm_columns c ON table_name = 'opportunity'
WHERE header.record_position = 0 AND r.record_position > 0
