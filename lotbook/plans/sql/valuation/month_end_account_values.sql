-- uses: account_months, complete_trades, positive_closes
WITH holdings AS (
    SELECT account, month_end, symbol, sum(net_shares) AS held, sum(round(net_shares * trade_price, 2)) AS invested
    FROM account_months JOIN complete_trades USING (account)
    WHERE trade_date <= month_end
    GROUP BY ALL
)
SELECT
    account,
    month_end,
    count(*) FILTER (held <> 0) AS positions,
    ifnull(sum(round(held * close_price, 2)), 0) AS market_value,
    sum(invested) AS net_invested
FROM holdings ASOF LEFT JOIN positive_closes bar ON holdings.symbol = bar.symbol AND month_end >= bar_date
GROUP BY account, month_end
