-- uses: paired_returns, benchmark_beta
SELECT symbol, avg(abs(ln(1 + own))) AS mean_move, ifnull(any_value(correlation), 0) AS correlation
FROM paired_returns JOIN benchmark_beta USING (symbol)
GROUP BY symbol
