-- uses: complete_trades
SELECT
    account,
    year(sell_date) AS sale_year,
    if(sell_date > purchase_date + INTERVAL 1 YEAR, 'long', 'short') AS term,
    count(*) AS sale_count,
    sum(received) AS proceeds,
    sum(paid) AS cost_basis,
    sum(greatest(received - paid, 0)) AS gains,
    sum(least(received - paid, 0)) AS losses
FROM (
    SELECT *, round(shares * sell_price, 2) AS received, round(shares * purchase_price, 2) AS paid
    FROM complete_trades
    WHERE is_sale
)
GROUP BY ALL
