-- uses: delivered_bars
SELECT
    delivery_id,
    symbol,
    bar_date,
    if(isfinite(open_price), open_price, NULL) AS open_price,
    if(isfinite(high_price), high_price, NULL) AS high_price,
    if(isfinite(low_price), low_price, NULL) AS low_price,
    if(isfinite(close_price), close_price, NULL) AS close_price,
    if(isfinite(adj_close), adj_close, NULL) AS adj_close,
    volume,
    fetched_at,
    is_index
FROM (
    SELECT *, false AS is_index FROM delivered_bars
    UNION ALL BY NAME
    SELECT *, '^GSPC' AS symbol, true AS is_index FROM index_feed
)
