-- uses: bar_returns, index_returns
SELECT bar.symbol, bar.daily_return AS own, index_returns.daily_return AS market
FROM bar_returns bar JOIN index_returns USING (bar_date, previous_date)
WHERE bar.symbol <> '^GSPC'
