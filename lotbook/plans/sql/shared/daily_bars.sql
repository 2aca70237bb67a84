-- uses: loaded_bars
SELECT *
FROM loaded_bars
WHERE symbol IS NOT NULL AND bar_date IS NOT NULL
QUALIFY prices_id = max(prices_id) OVER (PARTITION BY symbol, bar_date)
