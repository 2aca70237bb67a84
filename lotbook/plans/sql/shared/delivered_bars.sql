SELECT * REPLACE (upper(trim(symbol, ' ')) AS symbol) FROM price_feed WHERE trim(symbol, ' ') <> ''
