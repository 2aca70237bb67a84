-- uses: purchase_rows
SELECT account, symbol, purchase_date, purchase_price, sum(shares)::DECIMAL(22, 4) AS shares_purchased
FROM purchase_rows
WHERE account IS NOT NULL
GROUP BY ALL
