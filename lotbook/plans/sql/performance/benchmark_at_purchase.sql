-- uses: lot_purchases, benchmark_series
SELECT account, symbol, purchase_date, purchase_price, adj_close AS sp500_cost_basis
FROM lot_purchases LEFT JOIN benchmark_series ON bar_date = purchase_date
