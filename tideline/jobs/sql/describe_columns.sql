SELECT side, table_schema AS schema_name, table_name, column_name AS name, ordinal_position,
       coalesce(
           CASE
               WHEN regexp_full_match(spelling, 'numeric|decimal') THEN format('NUMERIC({},{})', numeric_precision, numeric_scale)
               WHEN regexp_full_match(spelling, '(?s)timestamp.*') THEN 'TIMESTAMP'
               WHEN regexp_full_match(spelling, 'int4?') THEN 'INTEGER'
               WHEN spelling = 'int8' THEN 'BIGINT'
           END,
           if(regexp_full_match(spelling, 'character( varying)?|(var|bp)?char'),
              format('{}({})', if(contains(spelling, 'var'), 'VARCHAR', 'CHAR'), character_maximum_length),
              upper(data_type))
       ) AS type,
       lower(is_nullable) AS nullability
FROM (SELECT *, lower(data_type) AS spelling FROM live_columns)
