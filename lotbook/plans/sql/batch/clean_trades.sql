-- uses: judged_cells
SELECT
    sheet_row,
    lower(max(as_text) FILTER (column_name = 'transaction_type')) AS transaction_type,
    max(as_text) FILTER (column_name = 'account') AS account,
    upper(max(as_text) FILTER (column_name = 'symbol')) AS symbol,
    max(as_date) FILTER (column_name = 'purchase_date') AS purchase_date,
    max(as_number) FILTER (column_name = 'shares') AS shares,
    max(as_number) FILTER (column_name = 'purchase_price') AS purchase_price,
    max(as_date) FILTER (column_name = 'sell_date') AS sell_date,
    max(as_number) FILTER (column_name = 'sell_price') AS sell_price
FROM judged_cells
WHERE tab = 'raw_portfolio'
GROUP BY sheet_row
HAVING count(reason) = 0
