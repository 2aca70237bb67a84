-- uses: purchase_rows, sale_rows
SELECT
    *,
    if(is_sale, -shares, shares) AS net_shares,
    if(transaction_type = 'reinvestment', 0, net_shares * trade_price) AS flow
FROM (
    SELECT *, false AS is_sale, purchase_date AS trade_date, purchase_price AS trade_price FROM purchase_rows
    UNION ALL
    SELECT *, true, sell_date, sell_price FROM sale_rows
)
WHERE account IS NOT NULL AND symbol IS NOT NULL AND shares > 0
    AND purchase_date IS NOT NULL AND purchase_price IS NOT NULL
    AND trade_date IS NOT NULL AND trade_price IS NOT NULL
