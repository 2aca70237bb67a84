-- uses: open_holdings, latest_price
SELECT account, symbol, shares, round(shares * adj_close, 2) AS market_value
FROM open_holdings LEFT JOIN latest_price USING (symbol)
WHERE symbol IS NOT NULL
