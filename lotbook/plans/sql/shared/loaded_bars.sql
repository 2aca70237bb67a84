SELECT * REPLACE (nullif(upper(trim(symbol, ' ')), '') AS symbol) FROM prices
