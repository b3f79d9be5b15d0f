SELECT schema_name, table_name, count(response_id) AS records_count, count(*) FILTER (marker > start) AS egress_volume,
       records_count - count(marker) AS without_instant,
       CASE WHEN egress_volume = 0 THEN 'SKIP' WHEN egress_volume > 200000 THEN 'BULK' ELSE 'INCREMENTAL' END AS load_mode
FROM starting_cursors
LEFT JOIN (SELECT *, if(table_name = 'account', modified_at, created_at) AS marker FROM crm_records WHERE is_latest)
    USING (table_name)
WHERE schema_name = 'crm' GROUP BY 1, 2
