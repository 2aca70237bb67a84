-- uses: complete_trades
SELECT
    date_trunc('quarter', trade_date)::DATE AS quarter_start,
    symbol,
    count(*) AS trades,
    (sum(count(*)) OVER (PARTITION BY quarter_start))::BIGINT AS quarter_trades
FROM complete_trades
GROUP BY 1, 2
QUALIFY trades * 100 >= quarter_trades
