-- uses: purchase_rows, sale_rows, benchmark_series
SELECT
    trade_date,
    if(bar_date IS NULL, 'no_bar', 'no_price') AS reason,
    count(*) FILTER (need = 'purchase') AS purchases,
    count(*) FILTER (need = 'bought') AS sales_bought,
    count(*) FILTER (need = 'sold') AS sales_sold
FROM (
    SELECT purchase_date AS trade_date, 'purchase' AS need FROM purchase_rows
    UNION ALL SELECT purchase_date, 'bought' FROM sale_rows
    UNION ALL SELECT sell_date, 'sold' FROM sale_rows
)
LEFT JOIN benchmark_series ON bar_date = trade_date
WHERE trade_date IS NOT NULL AND (adj_close IS NULL OR adj_close <= 0)
GROUP BY ALL
