-- uses: ledger, loaded_bars
SELECT
    fact_name,
    source_id,
    account,
    symbol,
    fact_date,
    year(fact_date) AS fact_year,
    quarter(fact_date) AS fact_quarter,
    amount
FROM (
    SELECT 'trade', trade_id, account, symbol, if(transaction_type = 'sell', sell_date, purchase_date), shares
    FROM ledger
    UNION ALL
    SELECT 'cash', cash_id, nullif(upper(trim(account, ' ')), ''), NULL, cash_date, cash_amount FROM cash
    UNION ALL
    SELECT 'price', prices_id, NULL, symbol, bar_date, adj_close FROM loaded_bars
) facts (fact_name, source_id, account, symbol, fact_date, amount)
