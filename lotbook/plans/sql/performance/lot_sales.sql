-- uses: sale_rows
SELECT account, symbol, purchase_date, purchase_price, sum(shares)::DECIMAL(22, 4) AS shares_sold
FROM sale_rows
WHERE account IS NOT NULL
GROUP BY ALL
