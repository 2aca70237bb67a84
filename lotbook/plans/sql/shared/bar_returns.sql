-- uses: daily_bars
SELECT
    symbol,
    bar_date,
    adj_close,
    lag(bar_date) OVER history AS previous_date,
    adj_close / lag(adj_close) OVER history - 1 AS daily_return
FROM daily_bars
WHERE adj_close > 0
WINDOW history AS (PARTITION BY symbol ORDER BY bar_date)
