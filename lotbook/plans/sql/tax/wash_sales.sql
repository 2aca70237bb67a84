-- uses: complete_trades
SELECT
    sale.trade_id,
    account,
    symbol,
    sale.sell_date,
    round(sale.shares * fall, 2) AS loss,
    count(*) AS replacements,
    sum(purchase.shares) AS replacement_shares,
    round(least(sale.shares, sum(purchase.shares)) * fall, 2) AS washed_loss
FROM (SELECT *, purchase_price - sell_price AS fall FROM complete_trades WHERE is_sale) sale
JOIN complete_trades purchase USING (account, symbol)
WHERE fall > 0 AND NOT purchase.is_sale AND abs(purchase.purchase_date - sale.sell_date) <= 30
    AND (purchase.purchase_date <> sale.purchase_date OR purchase.purchase_price <> sale.purchase_price)
GROUP BY sale.trade_id, account, symbol, sale.sell_date, sale.shares, fall
