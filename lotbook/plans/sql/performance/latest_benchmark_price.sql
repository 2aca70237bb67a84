-- uses: benchmark_series
SELECT bar_date, adj_close AS sp500_price
FROM (SELECT max(bar_date) AS bar_date FROM prices) NATURAL LEFT JOIN benchmark_series
