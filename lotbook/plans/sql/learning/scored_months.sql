-- uses: bar_returns
WITH moves AS (
    SELECT symbol, date_trunc('month', bar_date)::DATE AS month_start, avg(abs(ln(1 + daily_return))) AS mean_move
    FROM bar_returns
    GROUP BY 1, 2
    HAVING count(daily_return) >= 10
)
SELECT later.symbol, later.month_start, earlier.mean_move AS previous_move, later.mean_move AS actual_move
FROM moves later
JOIN moves earlier ON earlier.symbol = later.symbol AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
WHERE year(later.month_start) = 2021
