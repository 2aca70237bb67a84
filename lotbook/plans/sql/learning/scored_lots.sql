-- uses: complete_trades
SELECT
    account,
    symbol,
    purchase_date,
    purchase_price,
    count(*) FILTER (is_sale AND sell_date - purchase_date BETWEEN 0 AND 180) > 0 AS sold_soon
FROM complete_trades
WHERE purchase_date BETWEEN '2021-01-01' AND '2021-06-30'
GROUP BY ALL
HAVING count(*) FILTER (NOT is_sale) > 0
