-- Reads "arrived", which the using query names.
SELECT DISTINCT ON (symbol, bar_date)
    symbol,
    bar_date,
    try_cast(open_price::VARCHAR AS DECIMAL(12, 4)) AS open_price,
    try_cast(high_price::VARCHAR AS DECIMAL(12, 4)) AS high_price,
    try_cast(low_price::VARCHAR AS DECIMAL(12, 4)) AS low_price,
    try_cast(close_price::VARCHAR AS DECIMAL(12, 4)) AS close_price,
    try_cast(adj_close::VARCHAR AS DECIMAL(12, 4)) AS adj_close,
    volume
FROM arrived
WHERE greatest(0, abs(open_price), abs(high_price), abs(low_price), abs(close_price), abs(adj_close))
    < 99999999.99995::DOUBLE
ORDER BY fetched_at DESC, delivery_id DESC, is_index DESC
