-- uses: daily_bars
SELECT bar_date, adj_close FROM daily_bars WHERE symbol = '^GSPC'
