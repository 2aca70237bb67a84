-- uses: refreshed_portfolio, clean_cash, refreshed_prices
SELECT 'portfolio' AS table_name, trade_id AS id, account, symbol, purchase_date AS row_date, shares AS amount
FROM refreshed_portfolio
UNION ALL
SELECT 'cash', row_number() OVER (ORDER BY sheet_row), account, NULL, cash_date, cash_amount FROM clean_cash
UNION ALL
SELECT 'prices', prices_id, NULL, symbol, bar_date, adj_close FROM refreshed_prices
