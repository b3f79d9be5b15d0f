SELECT account_key, count(DISTINCT id) AS crm_accounts, count(DISTINCT customer_id) AS customers,
       CASE WHEN customers = 0 THEN 'ONLY_CRM' WHEN crm_accounts = 0 THEN 'ONLY_OPS' WHEN count(*) > 1 THEN 'SEVERAL'
            WHEN bool_or(billingcountry != country) THEN 'COUNTRY_DIFFERS' ELSE 'MATCHED' END AS verdict
FROM (
    SELECT *, translate(trim(accountnumber, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS account_key
    FROM live_accounts
) FULL JOIN (
    SELECT *, translate(trim(account_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS account_key
    FROM current_customers
) USING (account_key)
GROUP BY 1
