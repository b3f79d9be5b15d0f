SELECT table_name, name AS column_name, count(response_id) AS records_checked,
       count(*) FILTER (NOT fits AND text IS NULL) AS null_violations,
       count(text) FILTER (NOT fits AND c.type LIKE '%CHAR(%') AS too_long,
       count(text) FILTER (NOT fits AND c.type NOT LIKE '%CHAR(%') AS bad_values
FROM crm_columns c LEFT JOIN (FROM crm_values WHERE is_latest) USING (table_name, name) GROUP BY ALL
