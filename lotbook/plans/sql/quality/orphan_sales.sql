-- uses: purchase_rows, sale_rows
SELECT DISTINCT ON (orphan.trade_id)
    orphan.trade_id,
    orphan.account,
    orphan.symbol,
    orphan.purchase_date,
    orphan.purchase_price,
    orphan.shares,
    lot.purchase_date AS suggested_date,
    lot.purchase_price AS suggested_price
FROM (SELECT * FROM sale_rows ANTI JOIN purchase_rows USING (account, symbol, purchase_date, purchase_price)) orphan
LEFT JOIN purchase_rows lot
    ON lot.account = orphan.account AND lot.symbol = orphan.symbol
    AND lot.purchase_date - orphan.purchase_date IS NOT NULL
    AND lot.purchase_price - orphan.purchase_price IS NOT NULL
ORDER BY
    abs(lot.purchase_date - orphan.purchase_date),
    abs(lot.purchase_price - orphan.purchase_price),
    lot.purchase_date,
    lot.purchase_price
