-- uses: judged_cells
SELECT
    sheet_row,
    max(as_date) FILTER (column_name = 'cash_date') AS cash_date,
    max(as_text) FILTER (column_name = 'account') AS account,
    max(as_number) FILTER (column_name = 'cash_amount') AS cash_amount
FROM judged_cells
WHERE tab = 'raw_cash'
GROUP BY sheet_row
HAVING count(reason) = 0
