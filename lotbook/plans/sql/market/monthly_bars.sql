-- uses: daily_bars
SELECT
    symbol,
    date_trunc('month', bar_date)::DATE AS month_start,
    count(*) AS bars,
    any_value(open_price ORDER BY bar_date) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    any_value(close_price ORDER BY bar_date DESC) AS close_price,
    any_value(adj_close ORDER BY bar_date DESC) AS adj_close,
    sum(volume)::BIGINT AS volume
FROM daily_bars
GROUP BY 1, 2
