WITH spot AS (
    SELECT from_currency, to_currency, rate_date, arg_max(rate, updated_at) AS spot_rate
    FROM erp_fx_rates WHERE rate_type = 'SPOT' AND from_currency != to_currency GROUP BY ALL
)
SELECT posting_id, posting_date, rate_date, if(document_currency = company_currency, 1, spot_rate)::DECIMAL(18, 8) AS rate,
       amount_company, round(amount_doc::DECIMAL(20, 2) * rate, 2)::DECIMAL(38, 2) AS expected_amount,
       if(rate IS NULL, 'NO_RATE', 'MISMATCH') AS verdict
FROM current_postings
ASOF LEFT JOIN spot ON document_currency = from_currency AND company_currency = to_currency AND posting_date >= rate_date
WHERE rate IS NULL OR abs(amount_company - expected_amount) > 0.01
