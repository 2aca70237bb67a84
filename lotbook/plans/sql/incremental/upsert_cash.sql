-- uses: daily_balances, clean_cash
WITH changed AS (
    SELECT upper(account) AS account, cash_date, arg_max(cash_amount, sheet_row) AS cash_amount
    FROM clean_cash
    WHERE account IS NOT NULL AND cash_date IS NOT NULL AND cash_amount IS NOT NULL
    GROUP BY 1, 2
    EXCEPT
    SELECT * FROM daily_balances
)
SELECT *, 'inserted' AS outcome FROM changed ANTI JOIN daily_balances USING (account, cash_date)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN daily_balances USING (account, cash_date)
UNION ALL
SELECT *, 'unchanged' FROM daily_balances ANTI JOIN changed USING (account, cash_date)
