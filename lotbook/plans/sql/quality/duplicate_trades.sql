-- uses: ledger
SELECT trade_id, min(trade_id) OVER alike AS original_id, count(*) OVER alike AS copies, account, symbol, shares
FROM ledger
WHERE concat(transaction_type, account, symbol, purchase_date, shares, purchase_price, sell_date, sell_price) <> ''
WINDOW alike AS (
    PARTITION BY transaction_type, account, symbol, purchase_date, shares, purchase_price, sell_date, sell_price
)
QUALIFY trade_id > original_id
