-- uses: price_rank
SELECT symbol, bar_date, adj_close FROM price_rank WHERE recency = 1
