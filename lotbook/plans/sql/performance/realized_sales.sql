-- uses: sale_rows, benchmark_series
SELECT
    trade_id,
    account,
    symbol,
    shares,
    (shares * purchase_price)::DECIMAL(22, 2) AS real_cost_basis,
    (shares * sell_price)::DECIMAL(22, 2) AS real_returns,
    ((sell_date - purchase_date) / 365.2425)::DECIMAL(18, 6)::DECIMAL(12, 2) AS real_years_held,
    (SELECT adj_close FROM benchmark_series WHERE bar_date = purchase_date) AS real_sp_basis,
    (SELECT adj_close FROM benchmark_series WHERE bar_date = sell_date) AS real_sp_return
FROM sale_rows
WHERE account IS NOT NULL
