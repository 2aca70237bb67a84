-- uses: clean_trades
SELECT raw.sheet_row, clean.sheet_row IS NOT NULL AS accepted, clean.* EXCLUDE (sheet_row)
FROM raw_portfolio raw LEFT JOIN clean_trades clean ON clean.sheet_row = raw.sheet_row
