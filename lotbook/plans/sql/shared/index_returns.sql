-- uses: bar_returns
SELECT * FROM bar_returns WHERE symbol = '^GSPC'
