SELECT typed.*, modified_at, count(DISTINCT modified_at) OVER (PARTITION BY typed.id) AS versions
FROM accounts WHERE unfit_columns = '' AND modified_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY typed.id ORDER BY modified_at DESC, response_id DESC, record_position DESC) = 1
    AND typed.isdeleted IS NOT TRUE
