-- uses: delivered_bars
SELECT DISTINCT ON (symbol, bar_date) * FROM delivered_bars ORDER BY fetched_at DESC, delivery_id DESC
