SELECT response_id, record_position, typed.*, unfit_columns FROM opportunities WHERE is_latest
