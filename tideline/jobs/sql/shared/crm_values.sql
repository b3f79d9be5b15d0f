-- "value" is the text if it can be read as the declared type.
SELECT *, coalesce(lower(nullability) IN ('no', 'false'), false) AS required,
       CASE
           WHEN type LIKE '%CHAR(%' THEN length(text) <= regexp_extract(type, '\d+')::INT
           WHEN type = 'BOOLEAN' THEN lower(bare) IN ('true', 'false')
           WHEN type = 'DATE' THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND try_cast(bare AS DATE) >= DATE '0001-01-01'
           WHEN type = 'SMALLINT' THEN regexp_full_match(bare, '[+-]?\d+') AND try_cast(bare AS SMALLINT) IS NOT NULL
           WHEN type = 'INTEGER' THEN regexp_full_match(bare, '[+-]?\d+') AND try_cast(bare AS INTEGER) IS NOT NULL
           WHEN NOT regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN false
           WHEN type = 'NUMERIC(5,2)' THEN try_cast(bare AS DECIMAL(18, 2)) BETWEEN -999.99 AND 999.99
           WHEN type = 'NUMERIC(18,2)' THEN abs(try_cast(bare AS DECIMAL(38, 2))) < 10000000000000000
       END AS readable,
       if(readable, if(type LIKE '%CHAR(%', text, bare), NULL) AS value,
       value IS NOT NULL OR (text IS NULL AND NOT required) AS fits,
       try_cast(iso.clock AS TIMESTAMP) - to_minutes(
           coalesce(try_cast(iso.sign || iso.hours AS INT) * 60 + try_cast(iso.sign || iso.minutes AS INT), 0)
       ) AS instant
FROM (
    SELECT *, trim(text, ' ') AS bare,
           regexp_extract(text, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])([01]\d|2[0-3]):?([0-5]\d))$',
                          ['clock', 'sign', 'hours', 'minutes']) AS iso
    FROM crm_texts
)
