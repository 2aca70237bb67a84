-- uses: clean_trades
SELECT row_number() OVER (ORDER BY sheet_row) AS trade_id, * EXCLUDE (sheet_row) FROM clean_trades
