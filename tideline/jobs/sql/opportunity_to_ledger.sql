WITH live AS (
    SELECT typed.* FROM opportunities WHERE is_latest AND unfit_columns = '' AND modified_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY typed.id ORDER BY modified_at DESC, response_id DESC, record_position DESC) = 1
        AND typed.isdeleted IS NOT TRUE
)
SELECT id, stagename, currencyisocode, amount, count(DISTINCT order_id) AS order_count, count(posting_id) AS posting_count,
       sum(if(document_currency = currencyisocode, amount_doc, 0)) AS posted_amount,
       count(*) FILTER (document_currency != currencyisocode) AS other_currency_postings,
       amount - posted_amount AS unposted_amount
FROM live LEFT JOIN current_orders ON opportunity_ref = id LEFT JOIN current_postings ON order_ref = order_id
GROUP BY 1, 2, 3, 4
