WITH described AS (
    SELECT *, coalesce(MAP {
        'varchar': 'character varying', 'char': 'character', 'bpchar': 'character', 'decimal': 'numeric',
        'int2': 'smallint', 'int': 'integer', 'int4': 'integer', 'int8': 'bigint'
    }[lower(data_type)], lower(data_type)) AS kind
    FROM live_columns
    QUALIFY count(DISTINCT side) OVER (PARTITION BY table_schema, table_name) = 2 AND column_name != 'dw_run_timestamp'
), findings AS (
    SELECT table_schema, table_name, column_name,
           unnest([
               if(t.side IS NULL, 'ONLY_SOURCE', NULL),
               if(s.side IS NULL, 'ONLY_TARGET', NULL),
               if(s.side != t.side AND (s.kind, s.character_maximum_length, s.numeric_precision, s.numeric_scale)
                  IS DISTINCT FROM (t.kind, t.character_maximum_length, t.numeric_precision, t.numeric_scale), 'TYPE', NULL),
               if(lower(s.is_nullable) != lower(t.is_nullable), 'NULLABILITY', NULL)
           ]) AS finding,
           s.data_type AS source_type, t.data_type AS target_type
    FROM (FROM described WHERE side = 'source') s
    FULL JOIN (FROM described WHERE side = 'target') t USING (table_schema, table_name, column_name)
)
SELECT * FROM findings WHERE finding IS NOT NULL
