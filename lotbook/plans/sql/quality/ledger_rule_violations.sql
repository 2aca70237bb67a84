-- uses: ledger, purchase_rows, sale_rows
SELECT trade_id, 'unknown_type' AS rule
FROM ledger WHERE ifnull(transaction_type, '') NOT IN ('buy', 'sell', 'reinvestment')
UNION ALL
SELECT trade_id, 'missing_field'
FROM ledger
WHERE account IS NULL OR symbol IS NULL OR purchase_date IS NULL OR shares IS NULL OR purchase_price IS NULL
UNION ALL
SELECT trade_id, 'nonpositive_shares' FROM ledger WHERE shares <= 0
UNION ALL
SELECT trade_id, 'nonpositive_price' FROM ledger WHERE purchase_price <= 0 OR sell_price <= 0
UNION ALL
SELECT trade_id, 'incomplete_sale' FROM sale_rows WHERE sell_date IS NULL OR sell_price IS NULL
UNION ALL
SELECT trade_id, 'sale_before_purchase' FROM ledger WHERE sell_date < purchase_date
UNION ALL
SELECT trade_id, 'sale_fields_on_purchase' FROM purchase_rows WHERE sell_date IS NOT NULL OR sell_price IS NOT NULL
