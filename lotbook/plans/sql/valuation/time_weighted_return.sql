-- uses: month_end_account_values, complete_trades, index_returns
WITH flows AS (
    SELECT
        account,
        last_day(trade_date) AS month_end,
        sum(flow) AS net_flow,
        sum(flow * (last_day(trade_date) - trade_date)) AS flow_days
    FROM complete_trades
    GROUP BY 1, 2
),
monthly AS (
    SELECT
        account,
        month_end,
        lag(market_value) OVER by_month AS opening,
        (opening * day(month_end) + ifnull(flow_days, 0)) / day(month_end) AS capital,
        market_value - opening - ifnull(net_flow, 0) AS gain,
        ifnull(adj_close / lag(adj_close) OVER by_month, 1) AS index_factor
    FROM month_end_account_values
    LEFT JOIN flows USING (account, month_end)
    ASOF LEFT JOIN index_returns ON month_end >= bar_date
    WINDOW by_month AS (PARTITION BY account ORDER BY month_end)
)
SELECT
    account,
    year(month_end) AS return_year,
    count(*) AS months,
    product(1 + gain / capital) AS growth,
    product(index_factor) AS benchmark_growth
FROM monthly
WHERE opening >= 100 AND capital >= 100
GROUP BY ALL
