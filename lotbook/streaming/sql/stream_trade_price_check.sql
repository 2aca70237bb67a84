-- uses: delivered_bars
WITH entered AS (
    SELECT
        edit_id,
        trade_id,
        upper(trim(symbol, ' ')) AS symbol,
        lower(trim(transaction_type, ' ')) AS kind,
        if(kind = 'sell', sell_date, purchase_date) AS bar_date,
        if(kind = 'sell', sell_price, purchase_price) AS price
    FROM ledger_edits
    WHERE lower(trim(edit_kind, ' ')) = 'insert' AND kind IN ('buy', 'reinvestment', 'sell')
)
SELECT DISTINCT
    edit_id,
    delivery_id,
    trade_id,
    symbol,
    bar_date,
    price / ((low_price + high_price) / 2) AS ratio,
    ratio > 1.25 OR ratio < 0.8 AS suspect
FROM entered JOIN delivered_bars USING (symbol, bar_date)
WHERE price IS NOT NULL AND 0 < low_price AND low_price <= high_price AND isfinite(high_price)
