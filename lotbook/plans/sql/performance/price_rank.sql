-- uses: loaded_bars
SELECT
    prices_id,
    symbol,
    bar_date,
    adj_close,
    rank() OVER (PARTITION BY symbol ORDER BY bar_date DESC NULLS LAST, prices_id DESC) AS recency
FROM loaded_bars
WHERE symbol IS NOT NULL
