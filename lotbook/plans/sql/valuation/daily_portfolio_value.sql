-- uses: complete_trades, positive_closes, daily_balances
WITH trading_days AS (SELECT bar_date AS value_date FROM positive_closes WHERE symbol = '^GSPC'),
holdings AS (
    SELECT value_date, symbol, sum(net_shares) AS held
    FROM trading_days
    LEFT JOIN (SELECT * FROM complete_trades WHERE account = 'ROTH IRA') ON trade_date <= value_date
    GROUP BY ALL
),
valued AS (
    SELECT
        value_date,
        count(*) FILTER (held <> 0) AS positions,
        count(*) FILTER (held <> 0 AND close_price IS NULL) AS unpriced,
        ifnull(sum(round(held * close_price, 2)), 0) AS market_value
    FROM holdings ASOF LEFT JOIN positive_closes bar ON holdings.symbol = bar.symbol AND value_date >= bar_date
    GROUP BY value_date
)
SELECT valued.*, ifnull(noted.cash_amount, 0) AS cash_amount, market_value + ifnull(noted.cash_amount, 0) AS total_value
FROM valued
ASOF LEFT JOIN (SELECT * FROM daily_balances WHERE account = 'ROTH IRA') noted ON value_date >= cash_date
