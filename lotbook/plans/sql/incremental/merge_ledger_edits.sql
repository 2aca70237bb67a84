-- uses: trade_versions
SELECT trade_id, transaction_type, account, symbol, purchase_date, shares, purchase_price, sell_date, sell_price
FROM trade_versions
WHERE valid_to IS NULL AND NOT deleted
