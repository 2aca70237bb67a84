-- uses: latest_deliveries
SELECT
    symbol,
    bar_date,
    lag(bar_date) OVER history AS previous_date,
    close_price / lag(close_price) OVER history AS ratio,
    if(ratio > 1, 'up', 'down') AS direction
FROM latest_deliveries
WHERE close_price > 0 AND isfinite(close_price)
WINDOW history AS (PARTITION BY symbol ORDER BY bar_date)
QUALIFY ratio > 1.05::DOUBLE OR ratio < 0.95::DOUBLE
