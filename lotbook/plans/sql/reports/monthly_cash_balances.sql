-- uses: daily_balances
WITH calendar AS (
    SELECT account, unnest(generate_series(min(cash_date), DATE '2021-12-31', INTERVAL 1 DAY))::DATE AS each_day
    FROM daily_balances
    GROUP BY account
)
SELECT
    calendar.account,
    last_day(each_day) AS month_end,
    count(*) FILTER (each_day = cash_date) AS entries,
    arg_max(cash_amount, each_day) AS closing_balance,
    closing_balance - lag(closing_balance) OVER (PARTITION BY calendar.account ORDER BY month_end) AS balance_change,
    avg(cash_amount) AS average_balance
FROM calendar ASOF JOIN daily_balances noted ON calendar.account = noted.account AND each_day >= cash_date
GROUP BY 1, 2
