SELECT typed.* REPLACE (texts['Name'] AS name),
       TIMESTAMP '2025-05-01 02:00:00' + to_days((unfit_columns != '')::INT) AS dw_run_timestamp
FROM opportunities
WHERE is_latest AND (
    (unfit_columns = '' AND created_at > TIMESTAMP '1970-01-01')
    OR (unfit_columns = 'Name' AND texts['Name'] IS NOT NULL AND created_at IS NOT NULL)
)
QUALIFY row_number() OVER (
    PARTITION BY typed.id, typed.lastmodifieddate ORDER BY unfit_columns, response_id DESC, record_position DESC
) = 1
