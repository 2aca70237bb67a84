-- uses: allocation_weights, bar_returns
WITH held AS (
    SELECT account, a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM allocation_weights a JOIN allocation_weights b USING (account)
    WHERE a.value_rank <= 10 AND b.value_rank <= 10 AND a.symbol < b.symbol
),
measured AS (
    SELECT symbol_a, symbol_b, count(*) AS shared, corr(a.daily_return, b.daily_return) AS pearson
    FROM (SELECT DISTINCT symbol_a, symbol_b FROM held)
    JOIN bar_returns a ON a.symbol = symbol_a
    JOIN bar_returns b ON b.symbol = symbol_b AND b.bar_date = a.bar_date AND b.previous_date = a.previous_date
    GROUP BY ALL
)
SELECT held.*, ifnull(shared, 0) AS pairs, if(shared >= 20 AND isfinite(pearson), pearson, NULL) AS correlation
FROM held LEFT JOIN measured USING (symbol_a, symbol_b)
