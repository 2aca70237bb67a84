-- uses: complete_trades
SELECT
    CASE grouping(account, trade_year, trade_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'account' ELSE 'all'
    END AS level,
    account,
    trade_year,
    trade_month,
    count(*) AS trades,
    count(DISTINCT symbol) AS symbols,
    sum(if(transaction_type = 'buy', amount, 0)) AS bought,
    sum(if(transaction_type = 'reinvestment', amount, 0)) AS reinvested,
    sum(if(is_sale, amount, 0)) AS sold
FROM (
    SELECT
        *, year(trade_date) AS trade_year, month(trade_date) AS trade_month, round(shares * trade_price, 2) AS amount
    FROM complete_trades
)
GROUP BY ROLLUP (account, trade_year, trade_month)
HAVING count(*) > 0
