-- uses: complete_trades
SELECT
    account,
    last_day(unnest(generate_series(date_trunc('month', min(trade_date)), DATE '2021-12-31', INTERVAL 1 MONTH)))
        AS month_end
FROM complete_trades
GROUP BY account
