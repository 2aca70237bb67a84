-- uses: daily_balances, complete_trades
WITH periods AS (
    SELECT account, cash_date, lag(cash_date) OVER by_day AS previous_date,
           cash_amount - lag(cash_amount) OVER by_day AS balance_change
    FROM daily_balances
    WINDOW by_day AS (PARTITION BY account ORDER BY cash_date)
    QUALIFY previous_date IS NOT NULL
)
SELECT *, balance_change + bought - sold AS net_deposit
FROM (
    SELECT periods.*,
           count(trade_id) AS trades,
           ifnull(sum(round(shares * trade_price, 2)) FILTER (NOT is_sale), 0) AS bought,
           ifnull(sum(round(shares * trade_price, 2)) FILTER (is_sale), 0) AS sold
    FROM periods
    LEFT JOIN complete_trades AS trade
        ON trade.account = periods.account AND transaction_type <> 'reinvestment'
        AND trade_date > previous_date AND trade_date <= cash_date
    GROUP BY ALL
)
