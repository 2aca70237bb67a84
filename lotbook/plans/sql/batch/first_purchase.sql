-- uses: judged_cells
SELECT
    upper(trim(symbol, ' ')) AS symbol,
    min(as_date) AS first_purchase_date,
    strftime(min(as_date), '%Y-%m-%d') AS start_text
FROM judged_cells JOIN raw_portfolio USING (sheet_row)
WHERE column_name = 'purchase_date' AND year(as_date) >= 1 AND trim(symbol, ' ') <> ''
GROUP BY 1
