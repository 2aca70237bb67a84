SELECT account, cash_date, arg_max(cash_amount, cash_id) AS cash_amount
FROM (SELECT * REPLACE (upper(trim(account, ' ')) AS account) FROM cash)
WHERE account <> '' AND cash_date IS NOT NULL AND cash_amount IS NOT NULL
GROUP BY account, cash_date
