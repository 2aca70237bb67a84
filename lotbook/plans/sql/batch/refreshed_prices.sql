-- uses: clean_prices
SELECT row_number() OVER (ORDER BY symbol, bar_date) AS prices_id, * FROM clean_prices
