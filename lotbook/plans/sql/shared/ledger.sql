SELECT
    trade_id,
    nullif(lower(trim(transaction_type, ' ')), '') AS transaction_type,
    nullif(upper(trim(account, ' ')), '') AS account,
    nullif(upper(trim(symbol, ' ')), '') AS symbol,
    purchase_date,
    shares::DECIMAL(22, 4) AS shares,
    purchase_price,
    sell_date,
    sell_price
FROM portfolio
